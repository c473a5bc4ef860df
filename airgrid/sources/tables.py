"""Declared schemas of the network's tables and readers that enforce them.

A table named ``name`` lives at ``<root>/<name>.parquet`` (one file or a
folder of files).  Every reader passes the declared schema to Spark, so no
job infers types, and a stored file whose columns disagree with the
declaration fails before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from airgrid.config import MEASURES
from airgrid.functions.values import nan_to_null

_TYPES = {
    "STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(),
    "DOUBLE": DoubleType(), "TIMESTAMP": TimestampType(), "DATE": DateType(),
}


def _schema(ddl: str) -> StructType:
    """A flat schema from 'name TYPE, ...' text (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)


READINGS_SCHEMA = _schema(
    "ts TIMESTAMP, station_id STRING, zone STRING, region STRING, population_density INT, "
    "pm25 DOUBLE, pm10 DOUBLE, no2 DOUBLE, ozone DOUBLE, temperature DOUBLE, humidity DOUBLE, "
    "hour INT, month INT, day_of_week INT, date DATE"
)
STATIONS_SCHEMA = _schema(
    "station_id STRING, location_id BIGINT, name STRING, zone STRING, region STRING, "
    "population_density INT, latitude DOUBLE, longitude DOUBLE, installed_at TIMESTAMP"
)
REGIONS_SCHEMA = _schema("region STRING, population_density INT")
SENSOR_SCHEMA = _schema("sensor_id BIGINT, parameter STRING, parameter_id STRING")
LOCATIONS_SCHEMA = StructType([
    StructField("location_id", LongType()),
    StructField("name", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("sensors", ArrayType(SENSOR_SCHEMA)),
    StructField("listed_at", TimestampType()),
])
PAGES_SCHEMA = _schema("sensor_id BIGINT, page INT, status INT, fetched_at TIMESTAMP, body STRING")
FEED_SCHEMA = _schema(
    "sensor_id BIGINT, location_id BIGINT, parameter STRING, ts TIMESTAMP, value DOUBLE, "
    "received_at TIMESTAMP"
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "regions": REGIONS_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "measurement_pages": PAGES_SCHEMA,
    "sensor_feed": FEED_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table's columns differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_schema(found: StructType, declared: StructType, path: str) -> None:
    got = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        changed = sorted(k for k in set(want) & set(got) if want[k] != got[k])
        raise SchemaMismatch(
            f"{path}: columns differ from the declared schema "
            f"(missing {missing}, unexpected {extra}, other type {changed})")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing if the files disagree.

    The check reads file footers only (no data); the scan then uses the
    declared schema, so column pruning and filter pushdown work as usual.
    """
    _check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return read_parquet(spark, table_path(root, name), SCHEMAS[name])


def conform_measures(df: DataFrame, measures=MEASURES) -> DataFrame:
    """NaN becomes NULL in the measure columns, once, at the boundary."""
    present = [m for m in measures if m in df.columns]
    return df.withColumns({m: nan_to_null(m) for m in present})


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """The stored readings with NaN measures as NULL; -999 and all else unchanged."""
    return conform_measures(read_table(spark, root, "readings"))


def read_readings_path(spark: SparkSession, path: str) -> DataFrame:
    return conform_measures(read_parquet(spark, path, READINGS_SCHEMA))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The pushed feed as stored (NaN values kept; feed operators decide)."""
    return read_table(spark, root, "sensor_feed")


def readings_columns() -> list[str]:
    return [f.name for f in READINGS_SCHEMA.fields]


def select_readings(df: DataFrame) -> DataFrame:
    """Project to the 15 readings columns in their declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in READINGS_SCHEMA.fields])

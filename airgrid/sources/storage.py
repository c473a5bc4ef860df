"""Stored tables: overwrite-and-read-back sinks for readings and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airgrid.sources.tables import (
    READINGS_SCHEMA,
    STATIONS_SCHEMA,
    conform_measures,
    read_parquet,
    select_readings,
)


#: Rows of a month that one task sorts and writes, so that its memory does not grow with the table.
ROWS_PER_FILE = 500_000


def by_month(df: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """``df`` dealt by month, large months to several tasks.

    ``counted`` is a stored table with at least as many rows in each month.  It tells among how
    many tasks the stations of a month are dealt; without it, Spark splits months by their size
    in bytes.
    """
    if counted is None:
        return df.hint("rebalance", "month")
    largest = counted.groupBy("month").count().agg(F.max("count")).first()[0] or 0
    parts = max(1, -(-largest // ROWS_PER_FILE))
    part = F.pmod(F.hash("station_id"), F.lit(parts))
    return df.repartitionById(12 * parts, F.col("month") * parts + part)


def write_readings(df: DataFrame, path: str, compression: str = "zstd",
                   counted: DataFrame | None = None) -> None:
    """Overwrite ``path`` with readings as compressed Parquet partitioned by month.

    Rows are dealt by month (see ``by_month``) and sorted within each task, so
    that files carry tight station and time statistics for later pruning.
    """
    (by_month(select_readings(df), counted).sortWithinPartitions("month", "station_id", "ts")
     .write.mode("overwrite").option("compression", compression)
     .partitionBy("month").parquet(path))


def read_stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a readings table written by ``write_readings`` (month is a partition column)."""
    return select_readings(conform_measures(read_parquet(spark, path, READINGS_SCHEMA)))


def write_stations(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Overwrite ``path`` with the station dimension."""
    (df.select(*[f.name for f in STATIONS_SCHEMA.fields])
     .write.mode("overwrite").option("compression", compression).parquet(path))


def read_stored_stations(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, STATIONS_SCHEMA)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                compression: str = "zstd") -> None:
    """Overwrite ``path`` with ``df`` (optionally partitioned)."""
    w = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_parquet_frame(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table this library wrote; give the ``schema`` where it may have no rows."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str = "zstd") -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows stored.

    The count is read back from the committed files, so it stays exact even
    when tasks were retried after a lost executor.
    """
    write_table(df, path, partition_by, compression)
    return df.sparkSession.read.parquet(path).count()


def write_readings_counted(df: DataFrame, path: str, compression: str = "zstd") -> int:
    """``write_readings`` that also returns the number of rows stored."""
    write_readings(df, path, compression)
    return df.sparkSession.read.parquet(path).count()

"""Feed ingest: location listings and archived measurement pages to hourly tables.

Archived pages are JSON text.  Each body is parsed once into Spark's VARIANT
type (``try_parse_json``), which keeps JSON types: a number and a quoted
number stay distinguishable, and HTML or cut-off bodies parse to NULL and
are set aside instead of failing the job.  All steps are joins, windows and
aggregations over whole tables; nothing is fetched or looped per sensor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.config import MEASURES, PAGE_CAP, YEAR
from airgrid.functions.calendar import MICROS_PER_HOUR, utc_hour_start, year_bounds
from airgrid.functions.parameters import raw_parameter_text, resolve_measure
from airgrid.functions.values import parse_number_text
from airgrid.operators.ordering import spread

#: Pages that one task parses; each holds up to 1,000 results.
PAGES_PER_TASK = 200
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def scan_locations(locations: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` distinct location ids in ascending order, with their position.

    This is a top-n report: ``limit`` is the feature, and the window that
    numbers the kept ids sees at most ``n`` rows.
    """
    ids = locations.select("location_id").distinct().orderBy("location_id").limit(n)
    w = Window.orderBy("location_id")
    return ids.select("location_id", F.row_number().over(w).cast("int").alias("position"))


def explode_sensors(locations: DataFrame) -> DataFrame:
    """Distinct (location, sensor, raw parameter fields); empty or NULL lists give nothing."""
    s = locations.select("location_id", F.explode("sensors").alias("s"))
    return s.select("location_id", F.col("s.sensor_id").alias("sensor_id"),
                    F.col("s.parameter").alias("parameter"),
                    F.col("s.parameter_id").alias("parameter_id")).distinct()


def normalize_parameters(sensors: DataFrame) -> DataFrame:
    """Distinct (location, sensor, measure) for sensors whose parameter resolves."""
    text = raw_parameter_text(F.col("parameter"), F.col("parameter_id"))
    return (sensors.select("location_id", "sensor_id", resolve_measure(text).alias("measure"))
            .filter(F.col("measure").isNotNull()).distinct())


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``_results``: the results array of a readable body, else NULL.

    The parser ignores text after a value, so the body is parsed as the only element of an
    array; a body with more after its object is then unreadable.
    """
    body = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    alone = F.try_variant_get(body, "$[1]", "variant").isNull()
    results = F.try_variant_get(body, "$[0].results", "array<variant>")
    return pages.withColumn("_results", F.when(alone, results))


def _value_number(e: Column) -> Column:
    v = F.variant_get(e, "$.value", "variant")
    is_number = F.schema_of_variant(v).rlike(_NUMERIC_TYPES)
    return F.when(is_number, F.try_variant_get(e, "$.value", "double"))


def _value_coerced(e: Column) -> Column:
    v = F.variant_get(e, "$.value", "variant")
    kind = F.schema_of_variant(v)
    return (F.when(kind.rlike(_NUMERIC_TYPES), F.try_variant_get(e, "$.value", "double"))
            .when(kind == "STRING", parse_number_text(F.try_variant_get(e, "$.value", "string"))))


def _datetime_from(e: Column) -> Column:
    d = F.variant_get(e, "$.period.datetimeFrom", "variant")
    kind = F.schema_of_variant(d)
    return (F.when(kind.startswith("OBJECT"),
                   F.try_variant_get(e, "$.period.datetimeFrom.utc", "string"))
            .when(kind == "STRING", F.try_variant_get(e, "$.period.datetimeFrom", "string")))


def parse_instant(text: Column) -> Column:
    """ISO 8601 date-time with a zone suffix (Z or +hh:mm) as a UTC instant, else NULL."""
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT))


def result_rows(pages: DataFrame) -> DataFrame:
    """One row per element of every readable body: (sensor_id, page, position, _e)."""
    p = parsed_pages(pages).filter(F.col("_results").isNotNull())
    return p.select("sensor_id", "page", F.posexplode("_results").alias("position", "_e"))


def scan_measurement_pages(pages: DataFrame) -> DataFrame:
    """Flattened results: JSON-number value (strings and nulls give NULL) and time text."""
    return scan_with_corrupt_pages(pages).filter("not corrupt").select(
        "sensor_id", "page", "position", "value", "datetime_from")


def scan_with_corrupt_pages(pages: DataFrame) -> DataFrame:
    """Flattened results, and one row with ``corrupt`` set for each unreadable body."""
    p = parsed_pages(pages).select("sensor_id", "page", "status", F.isnull("_results").alias("corrupt"),
                                   F.posexplode_outer("_results").alias("position", "_e"))
    return p.filter(F.col("corrupt") | F.col("position").isNotNull()).select(
        "sensor_id", "page", "status", "corrupt", F.col("position").cast("int").alias("position"),
        _value_number(F.col("_e")).alias("value"), _datetime_from(F.col("_e")).alias("datetime_from"))


def coerce_numeric(pages: DataFrame) -> DataFrame:
    """Result values as numbers: JSON numbers as is, numeric text parsed, else NULL."""
    r = result_rows(pages)
    return r.select("sensor_id", "page", F.col("position").cast("int").alias("position"),
                    _value_coerced(F.col("_e")).alias("value"))


def extract_timestamps(pages: DataFrame) -> DataFrame:
    """Result period starts as UTC instants (NULL when absent or unreadable)."""
    r = result_rows(pages)
    return r.select("sensor_id", "page", F.col("position").cast("int").alias("position"),
                    parse_instant(_datetime_from(F.col("_e"))).alias("ts"))


def page_audit(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Whether the ingest accepts each page: pages 1..p all present and good, p <= cap.

    A page is good with status 200 and at least one result.  ``dense_rank``
    over a sensor's pages equals the page number exactly when no page number
    below it is missing; a running minimum carries the first bad page
    forward.  The window holds one sensor's pages (a few per sensor).
    """
    return _audited(parsed_pages(pages), cap).select(
        "sensor_id", "page", "status", F.col("n_results").cast("int").alias("n_results"), "accepted")


def _audited(parsed: DataFrame, cap: int) -> DataFrame:
    p = parsed.withColumn("n_results", F.size("_results"))
    p = p.withColumn("n_results", F.when(F.col("_results").isNotNull(), F.col("n_results")))
    good = ((F.col("status") == 200) & F.coalesce(F.col("n_results") >= 1, F.lit(False))).cast("int")
    w = Window.partitionBy("sensor_id").orderBy("page")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumns({"_good_so_far": F.min(good).over(running),
                       "_rank": F.dense_rank().over(w)})
    accepted = ((F.col("page") <= cap) & (F.col("_rank") == F.col("page"))
                & (F.col("_good_so_far") == 1))
    return p.withColumn("accepted", accepted)


def long_measurements(locations: DataFrame, pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """One row per result of an accepted page, per resolved (location, sensor, measure).

    The sensor table is one row per sensor and location; Spark broadcasts it
    when its measured size allows, and adaptive execution splits a very busy
    sensor's results otherwise.
    """
    # Pages are dealt by sensor before they are parsed, so the audit needs no other shuffle.
    first = parsed_pages(spread(pages.filter(F.col("page") <= cap), "sensor_id", rows=PAGES_PER_TASK))
    results = _audited(first, cap).filter("accepted").select(
        "sensor_id", "page", F.posexplode("_results").alias("position", "_e"))
    values = results.select(
        "sensor_id", "page", F.col("position").cast("int").alias("position"),
        parse_instant(_datetime_from(F.col("_e"))).alias("ts"),
        _value_coerced(F.col("_e")).alias("value"))
    sensors = normalize_parameters(explode_sensors(locations))
    return values.join(sensors, "sensor_id").select(
        "location_id", "sensor_id", "measure", "page", "position", "ts", "value")


def location_coverage(locations: DataFrame, pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Per listed location: resolved sensors, long-table results, and whether it is skipped."""
    ids = locations.select("location_id").distinct()
    resolved = (normalize_parameters(explode_sensors(locations)).groupBy("location_id")
                .agg(F.count_distinct("sensor_id").alias("_s")))
    results = (long_measurements(locations, pages, cap).groupBy("location_id")
               .agg(F.count(F.lit(1)).alias("_r")))
    out = ids.join(resolved, "location_id", "left").join(results, "location_id", "left")
    r = F.coalesce(F.col("_r"), F.lit(0))
    return out.select("location_id", F.coalesce(F.col("_s"), F.lit(0)).alias("resolved_sensors"),
                      r.alias("results"), (r == 0).alias("skipped"))


def pivot_measurements(long: DataFrame) -> DataFrame:
    """Long to wide per (location, exact ts): each measure the mean of its values there."""
    rows = long.filter(F.col("ts").isNotNull() & F.col("value").isNotNull())
    return (rows.groupBy("location_id", "ts").pivot("measure", list(MEASURES)).avg("value")
            .select("location_id", "ts", *MEASURES))


def resample_hourly(wide: DataFrame, year: int = YEAR, key: str = "location_id") -> DataFrame:
    """Hourly means on a complete hourly grid per key, from its first to last hour, in ``year``.

    An hour's value is the mean of the instant rows inside it (a mean of
    per-instant means); hours without rows are kept with NULL measures.  The
    grid is clamped to the year before it is generated, so one stray
    timestamp cannot inflate it.
    """
    start, end = year_bounds(year)
    hour = utc_hour_start("ts")
    hourly = wide.groupBy(key, hour.alias("ts")).agg(*[F.avg(m).alias(m) for m in MEASURES])
    last_hour = F.timestamp_micros(F.unix_micros(end) - F.lit(MICROS_PER_HOUR))
    bounds = (wide.groupBy(key).agg(F.min(hour).alias("_first"), F.max(hour).alias("_last"))
              .select(key, F.greatest("_first", start).alias("_first"),
                      F.least("_last", last_hour).alias("_last"))
              .filter(F.col("_first") <= F.col("_last")))
    grid = bounds.select(key, F.explode(F.sequence("_first", "_last",
                                                   F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    return grid.join(hourly, [key, "ts"], "left").select(key, "ts", *MEASURES)


def attach_stations(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Feed rows with the attributes of each station standing for their location."""
    st = stations.filter(F.col("location_id").isNotNull()).select(
        "location_id", "station_id", "zone", "region", "population_density")
    return feed.join(st, "location_id").select(
        "sensor_id", "location_id", "parameter", "ts", "value", "received_at",
        "station_id", "zone", "region", "population_density")


def region_density(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Each station's population density looked up from the fixed regions table."""
    lookup = F.broadcast(regions.select("region", "population_density"))
    return (stations.select("station_id", "region").join(lookup, "region", "left")
            .select("station_id", "region", "population_density"))


# DuckDB check statements over the tables registered under their own names.
_WS = "' ' || chr(9) || chr(10) || chr(13)"
_MEASURE_CASE = "CASE {t} " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in
    (("pm25", "pm25"), ("pm10", "pm10"), ("no2", "no2"), ("o3", "ozone"),
     ("temperature", "temperature"), ("relativehumidity", "humidity"))) + " END"

SENSORS_SQL_CTE = """
sx AS (SELECT location_id, unnest(sensors) AS s FROM locations),
sensors AS (SELECT DISTINCT location_id, s.sensor_id AS sensor_id, s.parameter AS parameter,
                   s.parameter_id AS parameter_id FROM sx)"""

RESOLVED_SQL_CTE = SENSORS_SQL_CTE + f""",
st AS (SELECT location_id, sensor_id, coalesce(parameter, parameter_id) AS t FROM sensors),
so AS (SELECT location_id, sensor_id,
              CASE WHEN starts_with(ltrim(t), '{{') THEN
                CASE WHEN json_valid(t) THEN coalesce(nullif(json_extract_string(t, '$.name'), ''),
                                                      nullif(json_extract_string(t, '$.param'), '')) END
              ELSE t END AS t FROM st),
sl AS (SELECT location_id, sensor_id, lower(trim(t, {_WS})) AS t FROM so),
resolved AS (SELECT DISTINCT location_id, sensor_id,
                coalesce({_MEASURE_CASE.format(t="t")},
                         {_MEASURE_CASE.format(t="replace(replace(t, '.', ''), '_', '')")}) AS measure
             FROM sl WHERE measure IS NOT NULL)"""

RESULTS_SQL_CTE = """
pg AS (SELECT sensor_id, page, status, body,
              CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                   THEN json_array_length(body, '$.results') END AS n_results
       FROM measurement_pages),
el AS (SELECT sensor_id, page, CAST(i AS INTEGER) AS position,
              json_extract(body, '$.results[' || i || ']') AS e
       FROM pg, generate_series(0, CAST(coalesce(n_results, 0) AS BIGINT) - 1) g(i) WHERE n_results IS NOT NULL),
res AS (SELECT sensor_id, page, position,
          CASE WHEN json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN CAST(json_extract(e, '$.value') AS DOUBLE) END AS num,
          CASE WHEN json_type(e, '$.value') = 'VARCHAR' THEN trim(json_extract_string(e, '$.value'), """ + _WS + """) END AS txt,
          CASE WHEN json_type(e, '$.period.datetimeFrom') = 'OBJECT'
                 THEN json_extract_string(e, '$.period.datetimeFrom.utc')
               WHEN json_type(e, '$.period.datetimeFrom') = 'VARCHAR'
                 THEN json_extract_string(e, '$.period.datetimeFrom') END AS datetime_from
        FROM el),
res2 AS (SELECT *,
          coalesce(num, CASE
            WHEN regexp_full_match(txt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(txt AS DOUBLE)
            WHEN regexp_full_match(lower(txt), '[+-]?(inf|infinity)') THEN
              CASE WHEN starts_with(txt, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) AS value,
          CASE WHEN regexp_full_match(datetime_from,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
               THEN TRY_CAST(datetime_from AS TIMESTAMPTZ) END AS ts
         FROM res)"""

AUDIT_SQL_CTE = """
au AS (SELECT *,
         min(CASE WHEN status = 200 AND coalesce(n_results >= 1, false) THEN 1 ELSE 0 END)
           OVER (PARTITION BY sensor_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS g,
         dense_rank() OVER (PARTITION BY sensor_id ORDER BY page) AS dr
       FROM pg),
audit AS (SELECT sensor_id, page, status, CAST(n_results AS INTEGER) AS n_results,
                 page <= 20 AND dr = page AND g = 1 AS accepted FROM au)"""

LONG_SQL_CTE = f"""{RESOLVED_SQL_CTE},{RESULTS_SQL_CTE},{AUDIT_SQL_CTE},
lm AS (SELECT rv.location_id, rv.sensor_id, rv.measure, x.page, x.position, x.ts, x.value
       FROM res2 x JOIN audit a ON a.sensor_id = x.sensor_id AND a.page = x.page AND a.accepted
       JOIN resolved rv ON rv.sensor_id = x.sensor_id)"""

SCAN_LOCATIONS_SQL = """
SELECT location_id, CAST(row_number() OVER (ORDER BY location_id) AS INTEGER) AS position
FROM (SELECT DISTINCT location_id FROM locations ORDER BY location_id LIMIT 100)
"""
EXPLODE_SENSORS_SQL = f"WITH {SENSORS_SQL_CTE} SELECT * FROM sensors"
NORMALIZE_PARAMETERS_SQL = f"WITH {RESOLVED_SQL_CTE} SELECT location_id, sensor_id, measure FROM resolved"
SCAN_MEASUREMENT_PAGES_SQL = (f"WITH {RESULTS_SQL_CTE} "
                              "SELECT sensor_id, page, position, num AS value, datetime_from FROM res2")
COERCE_NUMERIC_SQL = f"WITH {RESULTS_SQL_CTE} SELECT sensor_id, page, position, value FROM res2"
EXTRACT_TIMESTAMPS_SQL = f"WITH {RESULTS_SQL_CTE} SELECT sensor_id, page, position, ts FROM res2"
PAGE_AUDIT_SQL = f"WITH {RESULTS_SQL_CTE},{AUDIT_SQL_CTE} SELECT * FROM audit"
LONG_MEASUREMENTS_SQL = f"WITH {LONG_SQL_CTE} SELECT * FROM lm"
LOCATION_COVERAGE_SQL = f"""WITH {LONG_SQL_CTE},
ids AS (SELECT DISTINCT location_id FROM locations),
rs AS (SELECT location_id, count(DISTINCT sensor_id) AS s FROM resolved GROUP BY location_id),
rc AS (SELECT location_id, count(*) AS r FROM lm GROUP BY location_id)
SELECT ids.location_id, coalesce(rs.s, 0) AS resolved_sensors, coalesce(rc.r, 0) AS results,
       coalesce(rc.r, 0) = 0 AS skipped
FROM ids LEFT JOIN rs USING (location_id) LEFT JOIN rc USING (location_id)
"""
_PIVOT_SQL_CTE = f"""{LONG_SQL_CTE},
pv AS (SELECT location_id, ts,
       {", ".join(f"avg(CASE WHEN measure = '{m}' THEN value END) AS {m}" for m in MEASURES)}
       FROM lm WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY location_id, ts)"""
PIVOT_MEASUREMENTS_SQL = f"WITH {_PIVOT_SQL_CTE} SELECT * FROM pv"
RESAMPLE_HOURLY_SQL = f"""WITH {_PIVOT_SQL_CTE},
ph AS (SELECT *, date_trunc('hour', timezone('UTC', ts)) AS h FROM pv),
hr AS (SELECT location_id, h, {", ".join(f"avg({m}) AS {m}" for m in MEASURES)} FROM ph GROUP BY ALL),
bd AS (SELECT location_id, greatest(min(h), TIMESTAMP '2025-01-01 00:00:00') AS f,
              least(max(h), TIMESTAMP '2025-12-31 23:00:00') AS l FROM ph GROUP BY location_id),
gr AS (SELECT location_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS h FROM bd WHERE f <= l)
SELECT gr.location_id, timezone('UTC', gr.h) AS ts, {", ".join(f"hr.{m}" for m in MEASURES)}
FROM gr LEFT JOIN hr USING (location_id, h)
"""
ATTACH_STATIONS_SQL = """
SELECT f.sensor_id, f.location_id, f.parameter, f.ts, f.value, f.received_at,
       s.station_id, s.zone, s.region, s.population_density
FROM sensor_feed f JOIN stations s ON s.location_id = f.location_id
"""
REGION_DENSITY_SQL = """
SELECT s.station_id, s.region, r.population_density
FROM stations s LEFT JOIN regions r ON r.region = s.region
"""

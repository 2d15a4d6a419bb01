"""Station readings from raw weather lines (``weather_lines``).

A line is ``STATION,DAY,KIND,VALUE,...``, split on commas with no quoting or trimming.
It parses when it has at least four fields and VALUE is a plain decimal number.
Kinds are matched exactly as written, so ``tmin`` and `` TMIN`` are not ``TMIN``.
Readings stay in the units stored (tenths), unscaled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.exact import exact_sums, nearest_double
from kestrel.functions.fields import field, is_decimal_text, split_on
from kestrel.functions.numbers import format_label
from kestrel.operators.aggregate import max_by_key
from kestrel.operators.analyses import station_minimum
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import new_work_dir

READING_COLUMNS = ["line_no", "station", "day", "kind", "reading"]


def parse_weather(lines: DataFrame) -> DataFrame:
    """All lines with ``parsed`` (bool) and the typed fields (NULL when not parsed)."""
    parts = F.col("_parts")
    ok = (F.size(parts) >= 4) & is_decimal_text(F.get(parts, 3))
    return (
        lines.withColumn("_parts", split_on("value", ","))
        .withColumn("parsed", ok)
        .select(
            "line_no", "value", "parsed",
            F.get(parts, 0).alias("station"), F.get(parts, 1).alias("day"), F.get(parts, 2).alias("kind"),
            F.when(F.col("parsed"), F.get(parts, 3).cast("double")).alias("reading"),
        )
    )


def skip_reason() -> Column:
    return (
        F.when(F.size(split_on("value", ",")) < 4, F.lit("fewer than four fields"))
        .otherwise(F.lit("value is not a decimal number"))
    )


def readings(lines: DataFrame) -> DataFrame:
    """Parsed lines only, as typed readings."""
    return parse_weather(lines).where("parsed").select(*READING_COLUMNS)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(read_table(spark, data_dir, "weather_lines"))


def weather_readings(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed readings; lines that do not parse are written to a quarantine table
    ``(line_no, value, reason)`` under the job's work folder."""
    parsed = parse_weather(read_table(spark, data_dir, "weather_lines"))
    quarantine_dir = quarantine_dir or new_work_dir(spark, "weather-quarantine")
    write_table(parsed.where(~F.col("parsed")).select("line_no", "value", skip_reason().alias("reason")), quarantine_dir)
    return parsed.where("parsed").select(*READING_COLUMNS)


_PARSED_SQL = """
WITH p AS (SELECT line_no, string_split(value, ',') AS f FROM weather_lines),
r AS (SELECT line_no, f[1] AS station, f[2] AS day, f[3] AS kind, CAST(f[4] AS DOUBLE) AS reading
      FROM p WHERE len(f) >= 4 AND regexp_full_match(f[4], '-?[0-9]+(\\.[0-9]+)?'))
"""

WEATHER_READINGS_SQL = _PARSED_SQL + "SELECT * FROM r"


def station_minimum_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN reading per station; stations without one are absent."""
    low = station_minimum(_readings(spark, data_dir), "station", "kind", "reading", "TMIN")
    return low.withColumnRenamed("min_value", "min_reading")


STATION_MINIMUM_TEMPERATURE_SQL = _PARSED_SQL + "SELECT station, min(reading) AS min_reading FROM r WHERE kind = 'TMIN' GROUP BY station"


def station_maximum_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX reading per station."""
    r = _readings(spark, data_dir).where(F.col("kind") == "TMAX")
    return max_by_key(r, "station", "reading", "max_reading")


STATION_MAXIMUM_TEMPERATURE_SQL = _PARSED_SQL + "SELECT station, max(reading) AS max_reading FROM r WHERE kind = 'TMAX' GROUP BY station"


def station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct stations and readings among parsed lines, and skipped lines."""
    parsed = parse_weather(read_table(spark, data_dir, "weather_lines", columns=["line_no", "value"]))
    return parsed.agg(
        F.count_distinct(F.when(F.col("parsed"), F.col("station"))).alias("stations"),
        F.count(F.when(F.col("parsed"), 1)).alias("readings"),
        F.count(F.when(~F.col("parsed"), 1)).alias("skipped"),
    )


STATION_COUNT_SQL = _PARSED_SQL + """
SELECT count(DISTINCT station) AS stations, count(*) AS readings,
       (SELECT count(*) FROM weather_lines) - count(*) AS skipped FROM r
"""


def station_precipitation_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of PRCP readings per station."""
    lines = parse_weather(read_table(spark, data_dir, "weather_lines")).where("parsed AND kind = 'PRCP'")
    # summed exactly from the text, so the total does not depend on the order of the rows
    sums = lines.groupBy("station").agg(*exact_sums(field("value", ",", 3)), F.count(F.lit(1)).alias("n"))
    return sums.select("station", nearest_double().alias("total"), "n")


STATION_PRECIPITATION_TOTAL_SQL = _PARSED_SQL + """
SELECT station, CAST(sum(CAST(reading AS DECIMAL(38, 12))) AS DOUBLE) AS total, count(*) AS n
FROM r WHERE kind = 'PRCP' GROUP BY station
"""


def weather_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings per kind text exactly as written."""
    return _readings(spark, data_dir).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))


WEATHER_KIND_COUNTS_SQL = _PARSED_SQL + "SELECT kind, count(*) AS n FROM r GROUP BY kind"


def station_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, day) with both kinds: highest TMAX, lowest TMIN and their spread."""
    r = _readings(spark, data_dir).where(F.col("kind").isin("TMAX", "TMIN"))
    both = r.groupBy("station", "day").agg(
        F.max(F.when(F.col("kind") == "TMAX", F.col("reading"))).alias("tmax"),
        F.min(F.when(F.col("kind") == "TMIN", F.col("reading"))).alias("tmin"),
    ).where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    return both.withColumn("spread", F.col("tmax") - F.col("tmin"))


STATION_DAILY_RANGE_SQL = _PARSED_SQL + """
SELECT station, day, max(reading) FILTER (WHERE kind = 'TMAX') AS tmax,
       min(reading) FILTER (WHERE kind = 'TMIN') AS tmin,
       max(reading) FILTER (WHERE kind = 'TMAX') - min(reading) FILTER (WHERE kind = 'TMIN') AS spread
FROM r GROUP BY station, day
HAVING count(*) FILTER (WHERE kind = 'TMAX') > 0 AND count(*) FILTER (WHERE kind = 'TMIN') > 0
"""


def station_monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month (``YYYYMM`` from the day text): the lowest TMIN and highest
    TMAX readings, and how many of each; a month lacking one kind has NULL for it."""
    r = _readings(spark, data_dir).where(F.col("kind").isin("TMAX", "TMIN"))
    return r.groupBy("station", F.substring("day", 1, 6).alias("month")).agg(
        F.min(F.when(F.col("kind") == "TMIN", F.col("reading"))).alias("tmin"),
        F.count(F.when(F.col("kind") == "TMIN", 1)).alias("tmin_n"),
        F.max(F.when(F.col("kind") == "TMAX", F.col("reading"))).alias("tmax"),
        F.count(F.when(F.col("kind") == "TMAX", 1)).alias("tmax_n"),
    )


STATION_MONTHLY_EXTREMES_SQL = _PARSED_SQL + """
SELECT station, substr(day, 1, 6) AS month,
       min(reading) FILTER (WHERE kind = 'TMIN') AS tmin, count(*) FILTER (WHERE kind = 'TMIN') AS tmin_n,
       max(reading) FILTER (WHERE kind = 'TMAX') AS tmax, count(*) FILTER (WHERE kind = 'TMAX') AS tmax_n
FROM r WHERE kind IN ('TMAX', 'TMIN') GROUP BY 1, 2
"""


def station_temperature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a station went above all its earlier TMAX or below all its earlier
    TMIN readings, with a printable label (station, reading as written, unit)."""
    text = field("value", ",", 3)
    rows = parse_weather(read_table(spark, data_dir, "weather_lines")).where("parsed AND kind IN ('TMAX', 'TMIN')")
    # cold records are heat records of the negated readings; of equal readings the first line counts
    sign = F.when(F.col("kind") == "TMAX", 1.0).otherwise(-1.0)
    best = F.max(F.struct((F.col("reading") * sign).alias("height"), (-F.col("line_no")).alias("line"), "reading", text.alias("text")))
    days = rows.groupBy("station", "kind", "day").agg(best.alias("d")).select("station", "kind", "day", "d.*")
    before = F.max("height").over(
        Window.partitionBy("station", "kind").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        days.withColumn("before", before).where("before IS NULL OR height > before")
        .select("station", "kind", "day", "reading", format_label(F.col("station"), " ", F.col("text"), "ºC").alias("label"))
    )


STATION_TEMPERATURE_RECORDS_SQL = _PARSED_SQL.replace("CAST(f[4] AS DOUBLE) AS reading", "CAST(f[4] AS DOUBLE) AS reading, f[4] AS written") + """,
d AS (SELECT station, kind, day,
             CASE kind WHEN 'TMAX' THEN max(reading) ELSE min(reading) END AS reading,
             CASE kind WHEN 'TMAX' THEN arg_min(written, (-reading, line_no)) ELSE arg_min(written, (reading, line_no)) END AS written
      FROM r WHERE kind IN ('TMAX', 'TMIN') GROUP BY station, kind, day),
b AS (SELECT *, max(reading) OVER w AS high, min(reading) OVER w AS low FROM d
      WINDOW w AS (PARTITION BY station, kind ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT station, kind, day, reading, station || ' ' || written || 'ºC' AS label
FROM b WHERE high IS NULL OR (kind = 'TMAX' AND reading > high) OR (kind = 'TMIN' AND reading < low)
"""

"""Time parsing and calendar fields.

Raw times arrive as ISO text in UTC (``2025-08-20T09:30:00.000Z``) or the literal ``NaT``.
Parsing uses ``try_cast`` so a missing or malformed time becomes NULL instead of failing the
job under ANSI mode.  Real timestamp columns (naive or zoned) are accepted as well.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secmdm.rules import DEFAULT_RULES, Rules


def parse_time(df: DataFrame, name: str) -> Column:
    """The column as a UTC timestamp; unparseable text, ``NaT`` and times without a date give NULL."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.col(name).cast("timestamp")
    text = F.col(name).cast("string")
    return F.when(text.rlike(r"^\s*[+-]?\d{4,}-\d"), text.try_cast("timestamp"))


def week_start(d: Column) -> Column:
    """Monday 00:00 of the week of a date or timestamp, as a timestamp."""
    return F.date_trunc("week", d.cast("timestamp"))


def with_calendar(df: DataFrame, ts: str) -> DataFrame:
    """Adds ``date`` (UTC date of ``ts``) and ``week_start`` (its Monday) to ``df``."""
    return df.withColumn("date", F.to_date(F.col(ts))).withColumn("week_start", week_start(F.col("date")))


def date_range(spark: SparkSession, start: date, end: date, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def date_spine(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reporting calendar: day of week (Sunday = 1), weekend flag, Monday week and month start."""
    days = date_range(spark, rules.calendar_start, rules.calendar_end)
    return days.select(
        "date",
        F.dayofweek("date").alias("dow"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
        week_start(F.col("date")).alias("week_start"),
        F.date_trunc("month", F.col("date").cast("timestamp")).alias("month"),
    )


def in_range(c: Column | str, start: date, end: date) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.between(F.lit(start), F.lit(end))


def rows_of_dates(stored: DataFrame, dates: DataFrame) -> DataFrame:
    """The rows of ``stored`` on the distinct ``dates``, NULL being one.

    The dates are few and sent to every task, so the stored rows are not shuffled to meet them.
    """
    dates = F.broadcast(dates.select(F.col("date").alias("_d")).distinct())
    return stored.join(dates, stored.date.eqNullSafe(dates._d), "left_semi")

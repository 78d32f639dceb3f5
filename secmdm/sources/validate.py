"""Checks on raw tables before they are standardised.

Each check is one aggregate per table; rows with unreadable times are copied to a
quarantine table and never removed from the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmdm.functions.calendar import parse_time
from secmdm.schemas import RAW_SCHEMAS, RAW_TIME_COLUMNS
from secmdm.sources.catalog import DEFAULT_DATABASE, replace_table


def bad_time(df: DataFrame, column: str) -> F.Column:
    """NULL, ``NaT`` or text that does not parse as an ISO time."""
    return parse_time(df, column).isNull()


def check_table(df: DataFrame, name: str, time_column: str) -> DataFrame:
    """bad_time, null_key and repeated_row counts for one table, with its row count."""
    first = df.columns[0]
    key_missing = F.col(first).isNull() | (F.trim(F.col(first).cast("string")) == "")
    base = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(bad_time(df, time_column)).alias("bad_time"),
        F.count_if(key_missing).alias("null_key"),
    )
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row")
    )
    wide = base.crossJoin(copies)
    long = wide.select(
        "total_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failing_rows"))
            for c in ("bad_time", "null_key", "repeated_row")
        ])).alias("c"),
    )
    return long.select(F.lit(name).alias("table_name"), "c.check_name", "c.failing_rows",
                       F.col("total_rows").cast("bigint").alias("total_rows"))


def quarantine(df: DataFrame, time_column: str) -> DataFrame:
    return df.where(bad_time(df, time_column))


def validate_raw_tables(tables: dict[str, DataFrame], database: str = DEFAULT_DATABASE) -> DataFrame:
    """Counts failing rows per table and check, and writes ``quarantine_<table>`` tables."""
    out = None
    for name, df in tables.items():
        col = RAW_TIME_COLUMNS[name]
        replace_table(quarantine(df, col), database, f"quarantine_{name}",
                      comment=f"Rows of {name} whose {col} is missing or unreadable, unchanged.")
        part = check_table(df, name, col)
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect) for the check counts.

def _check_sql(table: str, time_column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.check_name, c.failing_rows, t.total_rows FROM
  (SELECT CAST(count(*) AS BIGINT) AS total_rows,
     CAST(count(*) FILTER (WHERE TRY_CAST({time_column} AS TIMESTAMPTZ) IS NULL) AS BIGINT) AS bad_time,
     CAST(count(*) FILTER (WHERE {RAW_FIRST_COLUMNS[table]} IS NULL OR trim({RAW_FIRST_COLUMNS[table]}) = '') AS BIGINT)
       AS null_key,
     CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_row
   FROM {table}) t,
  LATERAL (VALUES ('bad_time', t.bad_time), ('null_key', t.null_key), ('repeated_row', t.repeated_row))
    c(check_name, failing_rows)
"""


RAW_FIRST_COLUMNS = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

VALIDATE_RAW_TABLES_SQL = "\nUNION ALL\n".join(_check_sql(t, c) for t, c in RAW_TIME_COLUMNS.items())

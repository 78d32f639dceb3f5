"""Named tables in the session catalog: namespace, replace, describe, register raw feeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmdm.schemas import RAW_SCHEMAS, RAW_TABLES, TABLE_COMMENTS
from secmdm.sources.raw import raw_location, raw_name, read_raw

DEFAULT_DATABASE = "security_master"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri


def qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def comment_table(spark: SparkSession, table: str, text: str) -> None:
    """Attaches a description; an overwrite drops it, so call this after every write."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {table} IS '{escaped}'")


def replace_table(
    df: DataFrame,
    database: str,
    name: str,
    comment: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Creates or replaces a Parquet table from a query and re-attaches its description.

    Each replacement goes to a fresh folder and the table is then pointed at it, so frames that
    read the earlier version stay readable.  Earlier folders are left to the storage's retention.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    table = qualified(database, name)
    location = database_location(spark, database).rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    text = comment if comment is not None else TABLE_COMMENTS.get(name)
    if text:
        comment_table(spark, table, text)
    return table


def table_description(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Comment").collect()
    return rows[0]["data_type"] if rows else None


def register_raw(spark: SparkSession, base: str, name: str, database: str = DEFAULT_DATABASE) -> str:
    """Replaces the named raw table from the landed files under ``base``; failures raise."""
    name = raw_name(name)
    df = read_raw(spark, raw_location(spark, base, name), RAW_SCHEMAS[name])
    return replace_table(df, database, name)


def register_raw_tables(spark: SparkSession, base: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Registers all five raw tables and reports the rows each registered table holds."""
    counts = []
    for name in RAW_TABLES:
        table = register_raw(spark, base, name, database)
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB dialect): the rows each registered raw table holds.

REGISTER_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in RAW_TABLES
)

"""Continuous versions of the master and holdings jobs on Structured Streaming.

Vendor files arrive in a folder and are read as a file stream with the declared raw schema.
Progress lives in a checkpoint folder, so a stopped query resumes where it left off.

The silver master cannot be produced row by row: ``id_combo_cnt`` depends on every row of a
date, issuer and class, and late rows change earlier dates.  The ``foreachBatch`` sink
therefore keeps two tables.  A row table, partitioned by micro-batch id, is overwritten
per batch, so a replayed batch replaces its own rows instead of adding them twice.  The
silver table, partitioned by date, is rebuilt only for the dates the batch touched, from
the row table.  The quality table is kept the same way.

Holdings exposure is a plain streaming aggregation whose state is one row per (date, region,
sub-product).  Alerts and de-duplicated deliveries use streaming de-duplication on
``ingest_id``, whose state holds every id seen; the RocksDB state store keeps that state on
disk so it can grow past executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from secmdm.functions.calendar import rows_of_dates
from secmdm.operators import quality, silver
from secmdm.operators.quality import K
from secmdm.rules import DEFAULT_RULES, Rules
from secmdm.schemas import RAW_SCHEMAS
from secmdm.session import partition_overwrite, pin_utc
from secmdm.sources.catalog import DEFAULT_DATABASE, ensure_database, qualified, replace_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def raw_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table arriving as Parquet files in ``source_dir``, with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}")


def _overwrite_partitions(df: DataFrame, database: str, name: str, *partitions: str) -> None:
    """Creates the partitioned table on first use, else overwrites only ``df``'s partitions."""
    spark = df.sparkSession
    if not _table_exists(spark, database, name):
        replace_table(df, database, name, partition_by=[*partitions])
        return
    table = qualified(database, name)
    with partition_overwrite(spark):
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


class MasterBatchWriter:
    """``foreachBatch`` sink that keeps the silver master (and optionally daily quality) current."""

    def __init__(self, database: str = DEFAULT_DATABASE, rows_table: str = "stream_master_rows",
                 silver_table: str = "silver_security_master_ingest", quality_table: str | None = None,
                 rules: Rules = DEFAULT_RULES):
        self.database = database
        self.rows_table = rows_table
        self.silver_table = silver_table
        self.quality_table = quality_table
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pin_utc(spark)
        ensure_database(spark, self.database)
        rows = silver.master_rows(batch, self.rules).withColumn("_batch", F.lit(batch_id).cast("long"))
        _overwrite_partitions(rows, self.database, self.rows_table, "date", "_batch")
        stored = spark.table(qualified(self.database, self.rows_table))
        day_rows = rows_of_dates(stored, rows).drop("_batch")
        rebuilt = silver.with_combo_counts(day_rows.select(*silver.MASTER_ROW_COLUMNS))
        _overwrite_partitions(rebuilt, self.database, self.silver_table, "date")
        if self.quality_table:
            silver_now = spark.table(qualified(self.database, self.silver_table))
            _overwrite_partitions(quality.quality_daily(rows_of_dates(silver_now, rows)), self.database, self.quality_table, "date")


def start_silver_master_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                               writer: MasterBatchWriter | None = None, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the continuous silver master build over files arriving in ``source_dir``."""
    pin_utc(spark)
    stream = raw_stream(spark, source_dir, "raw_security_master_ingest", max_files_per_trigger)
    w = stream.writeStream.foreachBatch(writer or MasterBatchWriter()).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_quality_daily_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                               database: str = DEFAULT_DATABASE, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps silver master and daily quality current; late rows update their own date."""
    writer = MasterBatchWriter(database, rows_table="stream_quality_rows", silver_table="stream_quality_silver",
                               quality_table="stream_quality_daily")
    return start_silver_master_stream(spark, source_dir, checkpoint_dir, writer, available_now, max_files_per_trigger)


def unresolved_exposure(holdings: DataFrame) -> DataFrame:
    """Daily unresolved exposure per date, region and sub-product (batch or streaming input)."""
    unresolved = F.col("golden_resolved") == F.lit(False)
    return holdings.groupBy(*K).agg(
        F.sum(F.when(unresolved, F.coalesce(F.col("exposure_usd"), F.lit(0.0))).otherwise(F.lit(0.0))).alias(
            "unresolved_usd"),
        F.count_if(unresolved).alias("unresolved_rows"),
        F.count(F.lit(1)).alias("rows"),
    )


def start_unresolved_exposure_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                                     database: str = DEFAULT_DATABASE, table: str = "stream_unresolved_exposure",
                                     available_now: bool = True,
                                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Streaming aggregate with checkpointed state; each trigger replaces the result table."""
    pin_utc(spark)
    holdings = silver.silver_holdings(raw_stream(spark, source_dir, "raw_holdings_report", max_files_per_trigger))
    agg = unresolved_exposure(holdings)

    def publish(df: DataFrame, batch_id: int) -> None:
        replace_table(df, database, table, comment="Running daily unresolved holdings exposure.")

    w = agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


ALERT_COLUMNS = ("ingest_id", "ingest_time", "source_record_hash", "bloomberg_ticker", "issuer_name", "region", "date")


def start_mapping_issue_alerts(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Appends one alert per flagged delivery; re-delivered copies raise no second alert."""
    pin_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    rows = silver.master_rows(raw_stream(spark, source_dir, "raw_security_master_ingest", max_files_per_trigger))
    alerts = rows.where(F.col("adr_mapping_issue_flag")).dropDuplicates(["ingest_id"]).select(*ALERT_COLUMNS)
    w = alerts.writeStream.format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint_dir)
    w = w.outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_dedup_deliveries(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Appends each delivery once by ``ingest_id``, however late its copies arrive."""
    pin_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    raw = raw_stream(spark, source_dir, "raw_security_master_ingest", max_files_per_trigger)
    out = raw.dropDuplicates(["ingest_id"])
    w = out.writeStream.format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint_dir)
    w = w.outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# Reference SQL (DuckDB dialect) for the de-duplicated deliveries.

DEDUP_DELIVERIES_SQL = "SELECT DISTINCT * FROM raw_security_master_ingest"

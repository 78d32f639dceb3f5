"""Reading and landing raw feeds as Parquet.

A raw table lives either as a folder of part files (``base/raw_NAME/``) or as a single file
(``base/raw_NAME.parquet``).  Reads always use the declared schema, never inference, and
only pick up files ending in ``.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secmdm.schemas import RAW_SCHEMAS, RAW_TABLES

#: Session setting: deal the rows of raw scans out to so many tasks.  Unset, scans keep the splits
#: of their files; set it where a table is one small file that a single task would read and clean.
SCAN_TASKS = "spark.secmdm.scanTasks"

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def raw_name(name: str) -> str:
    """Adds the ``raw_`` prefix once."""
    return name if name.startswith("raw_") else f"raw_{name}"


def raw_location(spark: SparkSession, base: str, name: str) -> str:
    """Folder ``base/raw_NAME`` if it exists, else the single file ``base/raw_NAME.parquet``."""
    stem = f"{base.rstrip('/')}/{raw_name(name)}"
    if path_exists(spark, stem):
        return stem
    return stem + ".parquet"


def read_raw(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scans Parquet parts under ``path`` (``*.parquet`` only) with a declared schema."""
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)


def read_raw_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A raw table under ``base``, with its declared schema."""
    name = raw_name(name)
    df = read_raw(spark, raw_location(spark, base, name), RAW_SCHEMAS[name])
    tasks = spark.conf.get(SCAN_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def timestamps_to_iso(df: DataFrame) -> DataFrame:
    """Every datetime column as UTC ISO text floored to milliseconds; a missing time as ``NaT``.

    String columns pass unchanged.  Formatting follows the session zone, which the jobs pin
    to UTC.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            iso = F.date_format(F.col(f.name).cast("timestamp"), ISO_MILLIS)
            cols.append(F.coalesce(iso, F.lit("NaT")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def timestamps_to_millis(df: DataFrame) -> DataFrame:
    """Opt-in encoding: real naive timestamps floored to milliseconds, zone dropped (UTC)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_trunc("millisecond", F.col(f.name)).cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_raw(df: DataFrame, base: str, name: str, num_files: int = 5) -> str:
    """Writes ``df`` to ``base/raw_NAME`` as ``num_files`` part files, or one if it has fewer rows.

    Times are encoded as ISO text; the folder's previous part files are replaced.  Returns the
    folder path.  Where the input comes in enough pieces, a part file takes over several of them
    whole, without a shuffle; else rows are dealt out.  Counting the rows of the pieces, which
    decides this, is one extra pass over ``df``.
    """
    folder = f"{base.rstrip('/')}/{raw_name(name)}"
    out = timestamps_to_iso(df)
    merged = out.coalesce(num_files)
    sizes = [r["count"] for r in merged.groupBy(F.spark_partition_id().alias("part")).count().collect()]
    rows = sum(sizes)
    if len(sizes) == num_files and max(sizes) <= 2 * rows / num_files:
        merged.write.mode("overwrite").parquet(folder)
        if len(df.sparkSession.read.schema(out.schema).parquet(folder).inputFiles()) == num_files:
            return folder
    parts = max(1, num_files if rows >= num_files else 1)
    # Numbered by one task, even a few rows reach every part; numbered by many tasks they may miss some.
    numbered = (out.coalesce(1) if rows < 1000 * parts else out).withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    numbered.repartitionById(parts, F.col("_part")).drop("_part").write.mode("overwrite").parquet(folder)
    return folder


def land_raw_files(spark: SparkSession, tables: dict[str, DataFrame], base: str, num_files: int = 5) -> DataFrame:
    """Lands each table as a Parquet folder and reports folder, rows and part files written.

    The report is read back from the written files, so it states what is on storage.
    """
    reports = []
    for name, df in tables.items():
        folder = write_raw(df, base, name, num_files)
        written = spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)
        reports.append((raw_name(name), written.count(), len(written.inputFiles())))
    return spark.createDataFrame(reports, "folder string, rows_written long, files_written long")


# Reference SQL (DuckDB dialect): what landing five part files per table writes.

LAND_RAW_FILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS folder, CAST(count(*) AS BIGINT) AS rows_written, "
    f"CAST(CASE WHEN count(*) >= 5 THEN 5 ELSE 1 END AS BIGINT) AS files_written FROM {name}"
    for name in RAW_TABLES
)

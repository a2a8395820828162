"""Sinks: JSON-lines folders, catalog tables and keyed message outputs.

Folders are published by writing a complete new version and then adding a
pointer file that sorts after the earlier ones, so readers see the old or the
new version, never a mix. Nothing is overwritten or deleted; older versions
are left for the storage's own retention.
Tables live in the session catalog with an explicit location; appends create
the table on first use, and replacing a table's contents switches its
location to a freshly written folder in one catalog operation.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.encode import JSON_OPTIONS

POINTER = "_CURRENT"
# Most rows in one JSON-lines file, about 250 MB of trades.
FILE_ROWS = 1_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file atomically: a temporary sibling renamed into place."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise RuntimeError(f"could not commit {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists", file_rows: int = FILE_ROWS) -> None:
    """Write rows as JSON lines in the wire formats, at most ``file_rows`` to a file.

    The rows are spread over one writer per core, so that a small result, which
    adaptive execution would merge into one file, has several as well.
    """
    writers = max(2, df.sparkSession.sparkContext.defaultParallelism)
    df.repartition(writers).write.mode(mode).options(**JSON_OPTIONS).option("maxRecordsPerFile", file_rows).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with an explicit schema (no inference) in the wire formats."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)


def publish_jsonl(df: DataFrame, folder: str) -> str:
    """Publish ``df`` as the current JSON-lines version of ``folder``; returns the version path.

    The version is written completely first; then a new pointer file, named so
    that it sorts after every earlier one, commits it. Nothing is overwritten or
    deleted, so a reader sees either the previous version or the new one.
    """
    version = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    write_jsonl(df, version)
    point_to(df.sparkSession, folder, version)
    return version


def point_to(spark: SparkSession, folder: str, text: str) -> None:
    """Add a pointer file holding one line of text; it sorts after the earlier ones."""
    stamp = f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    _write_text(spark, f"{folder.rstrip('/')}/{POINTER}-{stamp}", text)


def read_published_jsonl(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read the current version of a published folder."""
    return read_jsonl(spark, current_version(spark, folder), schema)


def _pointers(spark: SparkSession, folder: str) -> list[str]:
    fs, pattern = _fs(spark, f"{folder.rstrip('/')}/{POINTER}-*")
    return sorted(
        (st.getPath().toString() for st in (fs.globStatus(pattern) or []) if not st.getPath().getName().endswith(".tmp")),
        key=lambda p: p.rsplit("/", 1)[-1],
    )


def published(spark: SparkSession, folder: str) -> bool:
    """Whether a pointer file has made anything in ``folder`` visible."""
    return bool(_pointers(spark, folder))


def current_version(spark: SparkSession, folder: str) -> str:
    """What the newest pointer file says: for a published folder, its version folder."""
    names = _pointers(spark, folder)
    if not names:
        raise FileNotFoundError(f"nothing published in {folder}")
    return _read_text(spark, names[-1]).strip()


def require_key(df: DataFrame, key: str = "trade_id") -> DataFrame:
    """Fail the write when a required key is null."""
    checked = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"{key} is required"))).otherwise(F.col(key))
    return df.withColumn(key, checked)


def append_table(
    df: DataFrame, table: str, location: str, partition_by: list[str] | None = None
) -> None:
    """Append to a catalog table, creating it (at ``location``) on first use."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.select(*spark.table(table).columns).write.insertInto(table)
        return
    writer = df.write.format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def attach_folder(spark: SparkSession, table: str, schema: T.StructType, folder: str, location: str, **key: str) -> None:
    """Append a written Parquet folder to a catalog table, created at ``location`` on first use.

    The folder becomes the table's partition ``key``. Attaching the same key again
    changes nothing, so a repeated batch adds no row twice, and readers see all of
    the folder's rows at once.
    """
    columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), *(f"`{k}` string" for k in key)])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(key)}) LOCATION '{location}'")
    values = ", ".join(f"`{k}` = '{v}'" for k, v in key.items())
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({values}) LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def bucket_spec(spark: SparkSession, table: str) -> tuple[int, list[str]] | None:
    """(number of buckets, bucket columns) of a catalog table, or None when it is not bucketed."""
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if "Num Buckets" not in info:
        return None
    cols = [c.strip(" `[]") for c in info.get("Bucket Columns", "").strip("[]").split(",") if c.strip(" `[]")]
    return int(info["Num Buckets"]), cols


def create_bucketed_table(df: DataFrame, table: str, location: str, buckets: int, key: str = "trade_id") -> None:
    """Create ``table`` at ``location`` bucketed and sorted by ``key``.

    Joins on ``key`` with a table bucketed this way shuffle only the other side.
    """
    df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", location).saveAsTable(table)


def replace_table(df: DataFrame, table: str, root: str) -> str:
    """Replace a table's contents atomically: write a new folder, then switch the location.

    A bucketed table keeps its bucketing: the new folder is written with the
    same bucket layout before the switch. Returns the new location. The
    previous folder is left in place.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    spec = bucket_spec(spark, table) if spark.catalog.tableExists(table) else None
    if spec is not None:
        staging = f"{table}_v{uuid.uuid4().hex[:8]}"
        df.write.format("parquet").bucketBy(spec[0], *spec[1]).sortBy(*spec[1]).option("path", location).saveAsTable(
            staging
        )
        # The staging entry only named the new folder; the folder itself stays.
        spark.sql(f"DROP TABLE {staging}")
    else:
        df.write.format("parquet").save(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return location


def publish_keyed(df: DataFrame, target: str, fmt: str = "parquet", **options) -> None:
    """Write (key, value) messages to a keyed sink: a broker format (for example
    ``kafka`` with its options) or a folder format."""
    writer = df.select("key", "value").write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("errorifexists").save(target)

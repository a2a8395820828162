"""Reading tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeweave.session import fresh_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: Spark's setting that removes a query's shuffle files once it has ended.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to the shared folder and read them from there.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before, and later joins see a plain table that Spark can split. What was
    shuffled to make the rows is not needed again and leaves the executors' disks.
    """
    spark = rows.sparkSession
    path, before = fresh_dir(spark, name), spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)

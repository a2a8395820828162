"""Landed JSON-lines files read straight from storage, one row per physical line.

``spark.read.text`` splits files into blocks read in parallel; a line's number
is not known inside a block. It is recovered exactly and without putting a
whole file into one task: lines are counted per (file, block), the counts are
summed over the earlier blocks of the same file (a window over one row per
block), and each line adds its position inside its block (a window bounded
by the block size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import use_utc


def number_lines(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Exact per-file line numbers for rows of ``_path``, ``_block``, ``_pos``
    (increasing with the position inside a block) and ``line``."""
    blocks = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_path", "_block").orderBy("_pos")
    numbered = raw.join(offsets, ["_path", "_block"]).select(
        "_path", (F.col("_offset") + F.row_number().over(inside)).alias("line_no"), "line"
    )
    name = F.col("_path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)).otherwise(name)
    return numbered.select(name.alias("file_name"), F.col("line_no").cast("long"), "line")


def with_locations(lines: DataFrame) -> DataFrame:
    """Tag rows of a text scan (or text stream) with their file and block."""
    return lines.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def with_positions(located: DataFrame) -> DataFrame:
    """Add each row's position inside its block.

    Must sit directly on the (batch) scan, so that the position follows the
    file order.
    """
    return located.withColumn("_pos", F.monotonically_increasing_id())


def read_landed_files(spark: SparkSession, path: str, root: str | None = None, line_sep: str = "\n") -> DataFrame:
    """(file_name, line_no, line) for every line of the files under ``path``.

    Lines are split on ``line_sep`` only, so a carriage return before it stays
    in the line (the record decoder trims it as white space). The line reader
    drops a UTF-8 byte-order mark at the very start of a file, so that first
    line is judged without it. ``file_name`` is the file's path relative to
    ``root`` when given (for example
    ``landing/events/dt=2026-03-02/hr=00/batch-000.jsonl``).
    """
    use_utc(spark)
    scan = spark.read.option("lineSep", line_sep).option("recursiveFileLookup", "true").text(path)
    return number_lines(with_positions(with_locations(scan)), root)

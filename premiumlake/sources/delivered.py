"""Delivered feed files read straight from a folder.

A delivered file is text in code page 1252 with CRLF line ends, a header line
and ``;``-separated fields without quoting.  Reading it as raw lines (file
name, line number, arrival, bytes) gives exactly the rows the file contract
checks and the loads work on, so files from a folder and lines kept in a
table go through the same jobs.

A batch reads files of any size in splits, many tasks to a file.  A stream
takes each arriving file whole, which Spark allows up to 2 GB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.sources.tables import checkpoint_dir

LINE_COLUMNS = ("file_name", "line_no", "arrived_at", "line")
# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def lines_of_files(files: DataFrame) -> DataFrame:
    """Raw lines of binary-file rows (path, modificationTime, content).

    Bytes map one to one onto ISO-8859-1 characters, so splitting the text on
    line ends and encoding each piece back gives each line's original bytes.
    A final line end does not start an empty line.
    """
    text = F.decode("content", "ISO-8859-1")
    body = F.regexp_replace(text, r"(\r\n|\n)$", "")
    parts = files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("arrived_at"),
        F.posexplode(F.split(body, r"\r\n|\n", -1)).alias("pos", "text"))
    return parts.select(
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "arrived_at",
        F.encode("text", "ISO-8859-1").alias("line"))


def read_feed_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Raw lines of every file in ``folder`` whose name matches ``pattern`` (no recursion).

    A line's number is its place in its split plus the lines of the file's
    earlier splits.  The lines are checkpointed first, so that both come from the
    same splits.
    """
    checkpoint_dir(spark)
    lines = (spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
             .select("_metadata.file_name", F.col("_metadata.file_modification_time").alias("arrived_at"),
                     F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("at"), F.col("value").cast("binary").alias("line"))
             .checkpoint())
    splits = lines.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split")) - F.col("lines")
    numbered = lines.join(splits.select("file_name", "split", "first", earlier.alias("earlier")), ["file_name", "split"])
    return numbered.select(
        "file_name", (F.col("earlier") + F.col("at") - F.col("first") + 1).alias("line_no"), "arrived_at",
        F.expr("if(endswith(line, X'0D'), substring(line, 1, length(line) - 1), line)").alias("line"))


def stream_feed_files(spark: SparkSession, folder: str, pattern: str = "*.csv",
                      files_per_batch: int = 1) -> DataFrame:
    """Raw lines of files as they arrive in ``folder``, oldest first."""
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", pattern)
             .option("maxFilesPerTrigger", files_per_batch)
             .option("latestFirst", "false")
             .load(folder))
    return lines_of_files(files)

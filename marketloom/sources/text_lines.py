"""Read text files as numbered lines, in parallel within each file."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.runtime import materialize


def read_numbered_lines(
    spark: SparkSession, path: str | list[str], line_ending: str | None = None
) -> DataFrame:
    """Read the files at ``path`` as ``file_name, line_no, line_text``, with lines numbered from 1.

    Tasks read blocks of a file independently. A line's number is its position in its block plus the
    line count of the preceding blocks, so the window processes only one row per block. If
    ``line_ending`` is not given, LF, CR and CRLF all end a line.
    """
    block_key = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path, lineSep=line_ending).select(
            *[f"_metadata.{field}" for field in ("file_name", *block_key)],
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets = (
        lines.groupBy(*block_key)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last"))
        .select(
            *block_key,
            (F.sum("lines").over(file_window) - F.col("last")).alias("offset"),
        )
    )
    line_number = (F.col("serial") + F.col("offset")).alias("line_no")
    return lines.join(offsets, block_key).select("file_name", line_number, "line_text")

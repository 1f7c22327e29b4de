"""Training-export lines: the line table and plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line", StringType()),
    ]
)


def read_listing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported lines table (Parquet) with its declared schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def write_lines_as_files(lines: DataFrame, path: str) -> None:
    """Write each ``source_file``'s lines, in ``line_id`` order, as one text file.

    Files land under ``path/source_file=<name>/``; each line is followed by a
    newline.  The target folder must not exist yet.
    """
    (
        lines.repartition("source_file")
        .sortWithinPartitions("source_file", "line_id")
        .select("source_file", "line")
        .write.mode("errorifexists")
        .partitionBy("source_file")
        .text(path)
    )


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line: source_file, line_no, line.

    Lines end at ``\\n``; a carriage return just before it belongs to the line
    end and is removed.  Headers, blank and repeated lines all stay.  The file
    name is the ``source_file`` unless the folder layout carries a
    ``source_file=`` partition.

    Large files are split across tasks.  A line's number is its position in
    its split plus the line count of the file's earlier splits.  Splits are counted
    first; only these counts are shuffled, and the text stays where it was read.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    if "source_file" in raw.columns:
        # Declare the partition column so a name like "007" is not read as a number.
        raw = spark.read.schema("value STRING, source_file STRING").option("lineSep", "\n").text(path)
        label = F.col("source_file")
    else:
        label = F.col("_metadata.file_name")
    rows = raw.select(
        label.alias("source_file"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    # Positions rise along a split, and both readings see the same splits.
    blocks = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_lines"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_file", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    return rows.join(starts, ["_file", "_block"]).select(
        "source_file", (F.col("_pos") + F.col("_start")).cast("bigint").alias("line_no"), "line"
    )

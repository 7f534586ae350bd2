"""Reading and writing files on storage with Spark's own readers and writers.

The landed-file jobs usually read files already captured in the ``landed_files`` table;
these readers give the same row shapes straight from files on storage, so the cleaning
and refinement steps run unchanged on either source:

* ``read_contact_files``: tab-separated files with a header -> (file_id, landed_at,
  line_no, fields), as ``wrangling.contact_lines`` produces;
* ``read_movie_files``: multi-line JSON documents ``{"movie": [...]}`` -> (file_id,
  file_name, landed_at, idx, col), as ``refinement.movie_records`` produces.

Files are split by Spark's readers across tasks; ``file_id`` is a hash of the path and
``landed_at`` the file's modification time, both from the reader's file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def _file_keys() -> list:
    return [F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at")]


def number_rows_in_files(df: DataFrame, file_col: str = "file_id", name: str = "line_no") -> DataFrame:
    """0-based position of each row within its file, in read order, without a per-file window.

    Splits of one file are read by different tasks, each in file order, and one task may
    read several small files one after another. Every row gets (split, position in the
    split) from ``monotonically_increasing_id``; per (file, split) the row count and first
    position — one small row per split — give each split's starting offset within its
    file and each row's offset within the split.
    """
    local_bits = 33
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_split", F.shiftright("_mid", local_bits)) \
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << local_bits) - 1)))
    counts = tagged.groupBy(file_col, "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(file_col).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file_col, "_split", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(offsets, [file_col, "_split"]) \
        .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("int")) \
        .drop("_mid", "_split", "_local", "_offset", "_first")


def read_contact_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Data lines of tab-separated contact files, fields as read (padding kept).

    As for landed files, the first line is the header, empty lines are skipped, and lines of only
    white space count. ``line_no`` is the line's position among its file's data lines.
    """
    lines = spark.read.option("lineSep", "\n").text(paths) \
        .select(*_file_keys(), F.regexp_replace("value", "\r$", "").alias("line")).filter("line != ''")
    return number_rows_in_files(lines).filter("line_no > 0") \
        .select("file_id", "landed_at", (F.col("line_no") - 1).alias("line_no"), F.split("line", "\t").alias("fields"))


def read_movie_files(spark: SparkSession, paths: str | list[str], record: StructType) -> DataFrame:
    """Records of multi-line JSON documents ``{"movie": [record, ...]}`` with their positions.

    Unparsable documents give no records (permissive mode with NULL envelopes dropped).
    """
    schema = StructType([StructField("movie", ArrayType(record))])
    docs = spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(paths)
    keyed = docs.select(*_file_keys(), F.col("_metadata.file_path").alias("file_name"), "movie") \
        .filter(F.col("movie").isNotNull())
    return keyed.select("file_id", "file_name", "landed_at", F.posexplode("movie").alias("idx", "col"))


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV output (a folder of part files) with a header, no index, white space kept.

    Every field is quoted, so line breaks of any kind inside one survive; NULL is written as empty.
    """
    df.write.mode("errorifexists").option("header", True).option("quoteAll", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)


def write_json_records(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """JSON records (one object per line) keeping NULL fields; optionally one folder per key."""
    w = df.write.mode("errorifexists").option("ignoreNullFields", False)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)

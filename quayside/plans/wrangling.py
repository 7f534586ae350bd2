"""File jobs over landed files: contact cleaning, positional JSON shards, feed validation.

Landed files arrive whole in ``landed_files.content``. Splitting a file into lines or
records happens inside the task that reads its row; everything after that (cleaning,
numbering, validation, writing) is distributed over lines or records.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json as jf
from quayside.functions.text import empty_as_null, strip_all, title_runs
from quayside.operators.ranking import with_positions
from quayside.plans.model import conform
from quayside.plans.refinement import movie_records
from quayside.session import new_run_dir
from quayside.sources.files import write_csv, write_json_records
from quayside.sources import tables

# Header of a contact file, in order.
CONTACT_HEADER = ["FirstName", "LastName", "Email", "Phone", "Address"]
CONTACT_SCHEMA = "first_name string, last_name string, email string, phone string, address string"
CONTACT_COLUMNS = ["first_name", "last_name", "email", "phone", "address"]


# --------------------------------------------------------------------------- contacts

def _data_lines(content) -> F.Column:
    """A file's data lines: every line after the header that is not empty."""
    lines = F.split(content, r"\r?\n")
    return F.filter(F.slice(lines, 2, 1 << 30), lambda x: x != "")


def contact_lines(files: DataFrame) -> DataFrame:
    """Data lines of tab-separated contact files: file keys, 0-based data-row position, fields.

    The header is dropped and empty lines are skipped before numbering, inside the task
    that holds the file, so positions need no window or shuffle.
    """
    data = files.select("file_id", "landed_at", F.posexplode(_data_lines(F.col("content"))).alias("line_no", "line"))
    return data.select("file_id", "landed_at", "line_no", F.split("line", "\t").alias("fields"))


def clean_contacts(lines: DataFrame) -> DataFrame:
    """Trim every field of surrounding white space, title-case names, drop phone hyphens.

    Empty fields become NULL. Each row keeps its own values.
    """
    f = [empty_as_null(strip_all(F.get(F.col("fields"), i))).alias(c) for i, c in enumerate(CONTACT_COLUMNS)]
    raw = lines.select("file_id", "landed_at", "line_no", *f)
    return raw.withColumns({
        "first_name": title_runs("first_name"),
        "last_name": title_runs("last_name"),
        "phone": empty_as_null(F.replace(F.col("phone"), F.lit("-"), F.lit(""))),
    })


def contact_files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landed_files(spark, folder).filter(F.col("feed") == "contact_tsv")


def contacts_clean_merge(spark: SparkSession, folder: str) -> DataFrame:
    """All landed contact files cleaned and appended into one CSV output, duplicates kept."""
    cleaned = clean_contacts(contact_lines(contact_files(spark, folder))).select(*CONTACT_COLUMNS)
    out = f"{new_run_dir(spark, 'contacts_clean_merge')}/contacts.csv"
    write_csv(cleaned, out)
    written = spark.read.schema(CONTACT_SCHEMA).option("header", True).option("multiLine", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
    return written.select(*(empty_as_null(F.col(c)).alias(c) for c in CONTACT_COLUMNS))


def contacts_positional_phone_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The positional merge: later files take the first file's cleaned phones by row position.

    Files are ordered by landing time and id. Row i of every later file gets the phone
    of row i of the first file (NULL past its end); the first file keeps its own.
    """
    files = contact_files(spark, folder)
    first = files.agg(F.min(F.struct("landed_at", "file_id")).alias("f")).first().f
    cleaned = clean_contacts(contact_lines(files)).withColumn("row_pos", F.col("line_no"))
    if first is None:
        return conform(cleaned, CONTACT_SCHEMA)
    is_first = F.col("file_id") == F.lit(first.file_id)
    first_phones = cleaned.filter(is_first).select("row_pos", F.col("phone").alias("first_phone"))
    out = cleaned.join(first_phones, "row_pos", "left").withColumn(
        "phone", F.when(is_first, F.col("phone")).otherwise(F.col("first_phone")))
    path = f"{new_run_dir(spark, 'contacts_positional_phone_copy')}/contacts.csv"
    write_csv(out.select(*CONTACT_COLUMNS), path)
    return conform(out, CONTACT_SCHEMA)


# --------------------------------------------------------------------------- shards

def positioned_movie_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed movie record with its 0-based position (landing time, file id, index)."""
    recs = movie_records(tables.landed_files(spark, folder))
    return with_positions(recs, [F.col("landed_at"), F.col("file_id"), F.col("idx")], name="position", start=0)


def assign_shards(positioned: DataFrame, n_records: int, n_shards: int = 8) -> DataFrame:
    """Shard ``floor(position / ceil(n / n_shards))``: contiguous, disjoint and complete."""
    size = max(1, math.ceil(n_records / n_shards))
    return positioned.withColumn("shard", F.floor(F.col("position") / F.lit(size)).cast("int"))


def json_shard_export(spark: SparkSession, folder: str, n_shards: int = 8) -> DataFrame:
    """Split the landed movie records into ``n_shards`` positional shards; write each as JSON.

    Each shard is one JSON-records output (``shard=k`` folder, one object per line) with
    NULL fields kept. Returns (shard, position, record JSON) per record.
    """
    positioned = positioned_movie_records(spark, folder)
    n = positioned.count()
    sharded = assign_shards(positioned, n, n_shards)
    out = f"{new_run_dir(spark, 'json_shard_export')}/shards"
    write_json_records(sharded.select("shard", "col.*"), out, partition_by=["shard"])
    record = F.to_json("col", {"ignoreNullFields": "false"})
    return conform(sharded.select("shard", "position", record.alias("record")),
                   "shard int, position bigint, record string")


# --------------------------------------------------------------------------- validation

def validate_landed_files(landed: DataFrame) -> DataFrame:
    """Per landed file: format check for its feed, record count, repeat flag and reason.

    A file repeats when an earlier landing (smaller landed_at, then file_id) has the same
    feed, name and content. Content is compared through its SHA-256 and length; the
    first landing per digest is a small aggregate joined back, so a file delivered many
    times never gathers its copies (or their texts) in one task.
    """
    landed = landed.withColumn("_doc", F.when(F.col("feed") != "contact_tsv", jf.document(
        "content", "movie array<string>, PurchaseOrders array<string>")))
    movie_arr, po_arr = F.col("_doc.movie"), F.col("_doc.PurchaseOrders")

    lines = F.split("content", r"\r?\n")
    header = F.transform(F.split(F.get(lines, 0), "\t"), lambda x: strip_all(x))
    data = _data_lines(F.col("content"))
    tsv_ok = (header == F.array(*[F.lit(h) for h in CONTACT_HEADER])) & \
        F.forall(data, lambda x: F.size(F.split(x, "\t")) == 5)

    feed = F.col("feed")
    valid = (F.when(feed == "movie_json", movie_arr.isNotNull())
             .when(feed == "purchase_order_json", po_arr.isNotNull())
             .when(feed == "contact_tsv", F.coalesce(tsv_ok, F.lit(False)))
             .otherwise(F.lit(False)))
    count = (F.when(feed == "movie_json", F.size(movie_arr))
             .when(feed == "purchase_order_json", F.size(po_arr))
             .when(feed == "contact_tsv", F.size(data)))
    reason = (F.when(~feed.isin("movie_json", "purchase_order_json", "contact_tsv"), F.lit("unknown feed"))
              .when(feed == "contact_tsv", F.lit("not a tab-separated contact file"))
              .when(F.col("_doc").isNull(), F.lit("not a JSON object"))
              .otherwise(F.lit("missing record array")))
    checked = landed.select("file_id", "feed", "file_name", "landed_at",
                            F.sha2("content", 256).alias("_sha"), F.length("content").alias("_len"),
                            valid.alias("is_valid"), count.alias("_n"), reason.alias("_reason"))
    digest = ["feed", "file_name", "_sha", "_len"]
    firsts = checked.groupBy(*digest).agg(F.min(F.struct("landed_at", "file_id")).alias("_first"))
    return checked.join(firsts, digest) \
        .withColumn("is_repeat", F.struct("landed_at", "file_id") != F.col("_first")) \
        .withColumn("n_records", F.when(F.col("is_valid"), F.col("_n")).cast("bigint")) \
        .withColumn("reason", F.when(~F.col("is_valid"), F.col("_reason"))) \
        .drop("_n", "_reason", "_sha", "_len", "_first")


def landed_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every landed file; quarantine failures with a reason; pass the rest on.

    Invalid files are written to a quarantine table (with their reason); valid,
    non-repeated files are written to the accepted table that loads read from.
    """
    files = tables.landed_files(spark, folder)
    checked = validate_landed_files(files)
    root = new_run_dir(spark, "landed_file_validation")
    verdicts = checked.select("file_id", "is_valid", "is_repeat", "reason")
    with_content = files.join(verdicts, "file_id")
    with_content.filter(~F.col("is_valid")).select("file_id", "feed", "file_name", "landed_at", "reason", "content") \
        .write.parquet(f"{root}/quarantine")
    with_content.filter(F.col("is_valid") & ~F.col("is_repeat")) \
        .select("file_id", "feed", "file_name", "landed_at", "content").write.parquet(f"{root}/accepted")
    return conform(checked, "file_id bigint, feed string, file_name string, is_valid boolean, n_records bigint, "
                            "is_repeat boolean")

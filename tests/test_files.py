"""File sources and sinks: the same results from files on storage as from landed rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from quayside.plans import refinement, wrangling
from quayside.session import new_run_dir
from quayside.sources import files


def _dump_landed(spark, folder: str, feed: str, out: str, suffix: str) -> dict:
    """Write each landed file of ``feed`` to ``out`` under its own name; return path -> file_id."""
    rows = spark.read.parquet(os.path.join(folder, "landed_files.parquet")).filter(F.col("feed") == feed).collect()
    paths = {}
    for r in rows:
        path = os.path.join(out, f"{r.file_id}{suffix}")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r.content)
        paths[path] = r.file_id
    return paths


def test_contact_files_equal_landed_contacts(spark, sf001, scratch_dir):
    _dump_landed(spark, sf001, "contact_tsv", scratch_dir, ".txt")
    from_files = wrangling.clean_contacts(files.read_contact_files(spark, scratch_dir))
    got = Counter(tuple(r) for r in from_files.select(*wrangling.CONTACT_COLUMNS).collect())
    want = Counter(tuple(r) for r in wrangling.contacts_clean_merge(spark, sf001).collect())
    assert got == want


def test_contact_positions_follow_file_order(spark, sf001, scratch_dir):
    paths = _dump_landed(spark, sf001, "contact_tsv", scratch_dir, ".txt")
    lines = files.read_contact_files(spark, list(paths)).select("line_no", F.col("fields")[2].alias("email"))
    landed = wrangling.contact_lines(spark.read.parquet(os.path.join(sf001, "landed_files.parquet"))
                                     .filter("feed = 'contact_tsv'")).select("line_no", F.col("fields")[2].alias("email"))
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, landed.collect()))


def test_small_splits_keep_positions(spark, sf001, scratch_dir):
    paths = _dump_landed(spark, sf001, "contact_tsv", scratch_dir, ".txt")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        n = files.read_contact_files(spark, list(paths)).groupBy("file_id") \
            .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi"),
                 F.count_distinct("line_no").alias("d")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert n and all(r.lo == 0 and r.hi == r.n - 1 and r.d == r.n for r in n)


def test_movie_files_run_like_landed_rows(spark, sf001, scratch_dir):
    paths = _dump_landed(spark, sf001, "movie_json", scratch_dir, ".json")
    records = files.read_movie_files(spark, list(paths), refinement.MOVIE_RECORD)
    from_files = refinement.MovieRefinement(spark, new_run_dir(spark, "f")).run(records)
    from_rows = refinement.movie_bronze_silver_run(spark, sf001)
    key = lambda df: sorted(map(repr, df.collect()))
    assert key(from_files) == key(from_rows)


def test_json_records_round_trip(spark, sf001, scratch_dir):
    records = refinement.movie_records(spark.read.parquet(os.path.join(sf001, "landed_files.parquet"))).select("col.*")
    out = os.path.join(scratch_dir, "records")
    files.write_json_records(records, out)
    back = spark.read.schema(records.schema).json(out)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, records.collect()))
    text = open(os.path.join(out, [f for f in os.listdir(out) if f.endswith(".json")][0]), encoding="utf-8").readline()
    assert '"UpdatedBy":null' in text or '"UpdatedBy":' in text


def test_contact_lines_of_white_space_quotes_and_line_breaks(spark, scratch_dir):
    content = 'FirstName\tLastName\tEmail\tPhone\tAddress\r\n\r\n\t\t\t\t\r\n \n"Ann\t"Lee"\ta@x.example\t1-2\t\n'
    with open(os.path.join(scratch_dir, "list.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write(content)
    landed = spark.createDataFrame([(1, content)], "file_id bigint, content string").withColumn("landed_at", F.lit(None))
    columns = ["line_no", "fields"]
    got = files.read_contact_files(spark, scratch_dir).select(*columns).orderBy("line_no").collect()
    assert got == wrangling.contact_lines(landed).select(*columns).orderBy("line_no").collect()
    assert len(got) == 3

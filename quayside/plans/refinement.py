"""Movie refinement: landed JSON files -> bronze -> genre lookup and silver, with quarantine.

Stages (each a DataFrame function):

* ``movie_records``        - every record of every readable ``movie_json`` file, with its
  file and array position;
* ``bronze_rows``          - records stamped with source, ingest time, status ``new`` and date;
* ``silver_transform``     - flattened records, genre ids gathered per movie id, exact
  duplicates removed, budget floored at 1,000,000;
* ``split_clean_quarantine`` - runtime > 0 is clean, runtime <= 0 is quarantined, NULL neither;
* ``genre_lookup``         - distinct (id, name) genre pairs without empty names;
* ``mark_status``          - sets the status of every bronze row whose record is in a batch.

``MovieRefinement`` runs them in order against versioned tables and records each finished
step in a progress folder, so a stopped run resumes at the next step: bronze is never
ingested twice, and silver and lookup states only become current once fully written.
All outputs of a run derive from one fixed bronze version.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from quayside.functions import json as jf
from quayside.session import cut_lineage, new_run_dir
from quayside.sources import tables
from quayside.sources.store import LoadTable, folder_names

# Movie record fields in file order, with their types.
_RECORD_SCALARS = [
    ("Id", LongType()), ("Title", StringType()), ("BackdropUrl", StringType()), ("Budget", DoubleType()),
    ("CreatedBy", StringType()), ("CreatedDate", StringType()), ("ImdbUrl", StringType()),
    ("OriginalLanguage", StringType()), ("Overview", StringType()), ("PosterUrl", StringType()),
    ("Price", DoubleType()), ("ReleaseDate", StringType()), ("Revenue", DoubleType()), ("RunTime", LongType()),
    ("Tagline", StringType()), ("TmdbUrl", StringType()), ("UpdatedBy", StringType()), ("UpdatedDate", StringType()),
]
GENRE = StructType([StructField("id", LongType()), StructField("name", StringType())])
MOVIE_RECORD = StructType([StructField(n, t) for n, t in _RECORD_SCALARS] + [StructField("genres", ArrayType(GENRE))])
RECORD_FIELDS = [n for n, _ in _RECORD_SCALARS]
SILVER_SCHEMA = StructType([StructField(n, t) for n, t in _RECORD_SCALARS]
                           + [StructField("genres_id", ArrayType(LongType()))])
BRONZE_SCHEMA = StructType([
    StructField("datasource", StringType()), StructField("ingesttime", TimestampType()),
    StructField("col", MOVIE_RECORD), StructField("status", StringType()), StructField("ingestdate", DateType())])
LOOKUP_SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])
MIN_BUDGET = 1000000.0


# --------------------------------------------------------------------------- stages

def movie_records(landed: DataFrame) -> DataFrame:
    """Typed records of readable movie files with their position keys."""
    doc = jf.document("content", f"movie array<{MOVIE_RECORD.simpleString()}>")
    return landed.filter(F.col("feed") == "movie_json") \
        .select("file_id", "file_name", "landed_at", F.posexplode(doc["movie"]).alias("idx", "col"))


def bronze_rows(records: DataFrame, ingest_time=None) -> DataFrame:
    """Stamp records with source name, ingest time, status ``new`` and ingest date."""
    now = ingest_time if ingest_time is not None else F.current_timestamp()
    return records.select(F.col("file_name").alias("datasource"), now.alias("ingesttime"), "col",
                          F.lit("new").alias("status"), F.to_date(now).alias("ingestdate"))


def silver_transform(bronze: DataFrame) -> DataFrame:
    """Drop exact duplicates; flatten records; gather genre ids per movie id; floor budget.

    ``genres_id`` is the set of genre ids over all records in ``bronze`` with the same
    ``Id`` (NULL when none has a genre). Duplicates are judged on the whole record, so
    two different records with one id both survive, each with the union of ids. The
    record itself is kept in ``col`` for matching back to bronze.
    """
    recs = bronze.select("col")
    ids = recs.select(F.col("col.Id").alias("_mid"), F.explode("col.genres").alias("g")) \
        .groupBy("_mid").agg(F.collect_set("g.id").alias("genres_id"))
    flat = recs.distinct().select("col", *[F.col(f"col.{c}").alias(c) for c in RECORD_FIELDS])
    joined = flat.join(ids, flat["Id"].eqNullSafe(ids["_mid"]), "left").drop("_mid")
    return joined.withColumn("Budget", F.when(F.col("Budget") <= MIN_BUDGET, F.lit(MIN_BUDGET))
                             .otherwise(F.col("Budget")))


def split_clean_quarantine(transformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (runtime > 0) and quarantined rows (runtime <= 0); NULL runtime in neither."""
    return transformed.filter(F.col("RunTime") > 0), transformed.filter(F.col("RunTime") <= 0)


def silver_columns(transformed: DataFrame) -> DataFrame:
    """Silver rows: the record fields and sorted genre ids.

    Records that differ only in genres or in a budget below the floor give equal rows; all stay.
    """
    return transformed.select(*RECORD_FIELDS, F.sort_array("genres_id").alias("genres_id"))


def genre_lookup(bronze_new: DataFrame) -> DataFrame:
    """Distinct (id, name) genre pairs; empty or NULL names are left out; sorted by id."""
    pairs = bronze_new.select(F.inline("col.genres")).select("id", "name")
    return pairs.filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct().orderBy("id", "name")


def repair(quarantined_bronze: DataFrame) -> DataFrame:
    """Re-transform quarantined records (genre ids over this set only) and negate runtime."""
    return silver_transform(quarantined_bronze).withColumn("RunTime", -F.col("RunTime"))


def mark_status(bronze: DataFrame, batch: DataFrame, status: str) -> DataFrame:
    """Set ``status`` on every bronze row whose record equals a record in ``batch``.

    Record structs compare with NULL fields equal. Repeated bronze rows are all updated.
    """
    keys = batch.select(F.col("col").alias("_rec")).distinct().withColumn("_hit", F.lit(True))
    joined = bronze.join(keys, bronze["col"].eqNullSafe(keys["_rec"]), "left")
    return joined.withColumn("status", F.when(F.col("_hit"), F.lit(status)).otherwise(F.col("status"))) \
        .drop("_rec", "_hit")


# --------------------------------------------------------------------------- runner

STEPS = ["ingest_bronze", "silver_load", "genre_lookup", "mark_loaded", "mark_quarantined",
         "repair_append", "mark_repaired"]


class StopRequested(RuntimeError):
    """Raised by a run asked to stop after a given step (used to exercise resumption)."""


class MovieRefinement:
    """Restartable bronze/silver job over one work folder.

    Each finished step writes a small progress record holding the current table
    locations. A new run over the same folder reads those records, restores the
    tables and continues with the first unfinished step. Writes go to fresh version
    folders that only become current when their step's record is written, so an
    interrupted write is never visible.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        self.bronze = LoadTable(spark, "movie_bronze", f"{self.work}/bronze", BRONZE_SCHEMA, reopen=False)
        self.silver = LoadTable(spark, "movie_silver", f"{self.work}/silver", SILVER_SCHEMA, reopen=False)
        self.lookup = LoadTable(spark, "movie_genres", f"{self.work}/genres", LOOKUP_SCHEMA, reopen=False)
        self.done: list[str] = []
        self._restore()

    # ---------------------------------------------------------------- progress
    def _progress_dir(self) -> str:
        return f"{self.work}/_progress"

    def _restore(self) -> None:
        if not folder_names(self.spark, self._progress_dir()):
            return
        rows = self.spark.read.schema("step int, state string").json(self._progress_dir()).collect()
        if not rows:
            return
        last = max(rows, key=lambda r: r["step"])
        state = json.loads(last["state"])
        self.done = STEPS[: last["step"] + 1]
        for t in (self.bronze, self.silver, self.lookup):
            t.restore(state[t.name])

    def _record(self, step: str) -> None:
        state = {t.name: t.state() for t in (self.bronze, self.silver, self.lookup)}
        row = [(STEPS.index(step), json.dumps(state))]
        self.spark.createDataFrame(row, "step int, state string").coalesce(1).write.mode("append") \
            .json(self._progress_dir())
        self.done.append(step)

    # ---------------------------------------------------------------- steps
    def run(self, landed: DataFrame, stop_after: str | None = None) -> DataFrame:
        """Run (or resume) the job over landed_files rows or read records; return the final silver."""
        for step in STEPS:
            if step in self.done:
                continue
            getattr(self, f"_{step}")(landed)
            self._record(step)
            if stop_after == step:
                raise StopRequested(step)
        return self.silver.read()

    def _ingest_bronze(self, landed: DataFrame) -> None:
        # The source is either landed_files rows or records already read from files
        # (``sources.files.read_movie_files``).
        records = landed if "col" in landed.columns else movie_records(landed)
        self.bronze.replace(bronze_rows(records))

    def _bronze_new(self) -> DataFrame:
        return self.bronze.read().filter(F.col("status") == "new")

    def _genre_lookup(self, landed: DataFrame) -> None:
        self.lookup.replace(genre_lookup(self._bronze_new()))

    def _transformed(self) -> DataFrame:
        # Always derived from the bronze version written by ingest (version 1), so the
        # clean and quarantine sets do not move when later steps change statuses.
        return silver_transform(self.bronze.read_version(1).filter(F.col("status") == "new"))

    def _silver_load(self, landed: DataFrame) -> None:
        clean, _ = split_clean_quarantine(self._transformed())
        self.silver.replace(silver_columns(clean))

    def _mark_loaded(self, landed: DataFrame) -> None:
        clean, _ = split_clean_quarantine(self._transformed())
        self.bronze.replace(mark_status(self.bronze.read(), clean, "loaded"))

    def _mark_quarantined(self, landed: DataFrame) -> None:
        _, quarantined = split_clean_quarantine(self._transformed())
        self.bronze.replace(mark_status(self.bronze.read(), quarantined, "quarantined"))

    def repaired_rows(self) -> DataFrame:
        """Silver rows repaired from the bronze records currently quarantined."""
        return silver_columns(repair(self.bronze.read().filter(F.col("status") == "quarantined"))) \
            .distinct()

    def _repair_append(self, landed: DataFrame) -> None:
        # Copy-on-write append: the new silver version holds old rows plus repaired rows,
        # so a stop mid-write leaves the previous silver current.
        self.silver.replace(self.silver.read().unionByName(self.repaired_rows()))

    def _mark_repaired(self, landed: DataFrame) -> None:
        # Repaired records are the quarantined ones; mark them loaded.
        quarantined = self.bronze.read().filter(F.col("status") == "quarantined")
        self.bronze.replace(mark_status(self.bronze.read(), quarantined, "loaded"))


# --------------------------------------------------------------------------- jobs

def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landed_files(spark, folder)


def movie_silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean silver rows written by the silver step (after bronze ingest and lookup)."""
    job = MovieRefinement(spark, new_run_dir(spark, "movie_silver_load"))
    try:
        job.run(_landed(spark, folder), stop_after="mark_quarantined")
    except StopRequested:
        pass
    return job.silver.read()


def movie_quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired rows appended to silver for the quarantined records.

    The job runs up to the quarantine status update, the repaired rows are fixed with a
    checkpoint, and the job then resumes to append them and mark their bronze rows loaded.
    """
    work = new_run_dir(spark, "movie_quarantine_repair")
    landed = _landed(spark, folder)
    try:
        MovieRefinement(spark, work).run(landed, stop_after="mark_quarantined")
    except StopRequested:
        pass
    job = MovieRefinement(spark, work)
    repaired = cut_lineage(job.repaired_rows())
    job.run(landed)
    return repaired


def movie_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze table after ingesting every landed movie record: status 'new', one row each."""
    job = MovieRefinement(spark, new_run_dir(spark, "movie_bronze_ingest"))
    try:
        job.run(_landed(spark, folder), stop_after="ingest_bronze")
    except StopRequested:
        pass
    return job.bronze.read()


def movie_genre_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The genre lookup table written from the new bronze records, sorted by id."""
    job = MovieRefinement(spark, new_run_dir(spark, "movie_genre_lookup"))
    try:
        job.run(_landed(spark, folder), stop_after="genre_lookup")
    except StopRequested:
        pass
    return job.lookup.read().orderBy("id", "name")


def movie_bronze_silver_run(spark: SparkSession, folder: str) -> DataFrame:
    """One uninterrupted run; the final silver table."""
    return MovieRefinement(spark, new_run_dir(spark, "movie_bronze_silver_run")).run(_landed(spark, folder))


def movie_load_resume(spark: SparkSession, folder: str, stops: tuple[str, ...] = ("ingest_bronze", "silver_load",
                                                                                    "mark_quarantined")) -> DataFrame:
    """A run stopped after each step in ``stops`` and restarted each time; the final silver.

    Every restart builds a fresh job object over the same work folder, as a new process
    would, and continues from the recorded progress.
    """
    work = new_run_dir(spark, "movie_load_resume")
    landed = _landed(spark, folder)
    for stop in stops:
        try:
            MovieRefinement(spark, work).run(landed, stop_after=stop)
        except StopRequested:
            pass
    return MovieRefinement(spark, work).run(landed)

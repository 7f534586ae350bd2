"""Stored tables that later runs bring up to date: the customer dimension and the movie catalog.

Each run opens the stored table anew, compares it with what is new and stores the next state.
Repeating a run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import ts_ntz
from quayside.operators.loading import current_max, with_identity
from quayside.operators.versions import current_versions, versions_as_of
from quayside.plans.refinement import MIN_BUDGET, RECORD_FIELDS, SILVER_SCHEMA, movie_records
from quayside.session import cut_lineage, new_run_dir
from quayside.sources import tables
from quayside.sources.store import LoadTable, as_schema

# --------------------------------------------------------------------------- customer dimension

CUSTOMER_DIMENSION_SCHEMA = (
    "customer_key bigint, customer_id bigint, customer_name string, bill_to_customer_id bigint, "
    "customer_category string, buying_group_name string, primary_contact_name string, delivery_city_id bigint, "
    "delivery_postal_code string, changed_columns array<string>, valid_from timestamp_ntz, valid_to timestamp_ntz")
CUSTOMER_ATTRIBUTES = ["customer_name", "bill_to_customer_id", "customer_category", "buying_group_name",
                       "primary_contact_name", "delivery_city_id", "delivery_postal_code"]
OPEN_END = "9999-12-31 23:59:59.999999"
DIMENSION_RUNS = [f"{year}-01-01 00:00:00" for year in range(2013, 2019)]


def next_customer_dimension(stored: DataFrame, customers: DataFrame, at: str) -> DataFrame:
    """The dimension after a run at instant ``at``, given one row per customer of that instant.

    A customer that differs from its open row in any attribute ends that row and begins a new
    one; one that is gone ends its row. New rows get keys above all stored ones. Stored and
    current customers meet in one join; rows that ended earlier stay out of it.
    """
    is_open = F.col("valid_to") == ts_ntz(OPEN_END)
    now = customers.select("customer_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("now"))
    was = stored.filter(is_open).select("customer_id", F.struct(*stored.columns).alias("was"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in CUSTOMER_ATTRIBUTES]))
    # Both the ended and the new rows come from this one comparison.
    compared = cut_lineage(was.join(now, "customer_id", "full").withColumn(
        "changed_columns", F.when(F.col("was").isNotNull() & F.col("now").isNotNull(), differing)))
    same = F.coalesce(F.size("changed_columns") == 0, F.lit(False))
    open_before = compared.filter("was is not null").select(same.alias("same"), "was.*") \
        .withColumn("valid_to", F.when(F.col("same"), F.col("valid_to")).otherwise(ts_ntz(at)))
    begun = compared.filter(F.col("now").isNotNull() & ~same).select(
        "customer_id", "now.*", "changed_columns", ts_ntz(at).alias("valid_from"), ts_ntz(OPEN_END).alias("valid_to"))
    begun = with_identity(begun, current_max(stored, "customer_key"), [F.col("customer_id")], "customer_key")
    return stored.filter(~is_open).unionByName(open_before.drop("same")).unionByName(begun.select(*stored.columns))


def update_customer_dimension(spark: SparkSession, folder: str, root: str, at: str) -> LoadTable:
    """Bring the dimension stored at ``root`` up to the customers valid at ``at``."""
    dimension = LoadTable(spark, None, root, CUSTOMER_DIMENSION_SCHEMA)
    customers = current_versions(versions_as_of(tables.buyer_versions(spark, folder), at), "customer_id")
    return dimension.replace(next_customer_dimension(dimension.read(), customers, at))


def customer_dimension_over_runs(spark: SparkSession, folder: str, runs: list[str] | None = None) -> DataFrame:
    """The customer dimension with its history after one run at each instant (yearly by default)."""
    root = f"{new_run_dir(spark, 'customer_dimension')}/customers"
    for at in runs or DIMENSION_RUNS:
        update_customer_dimension(spark, folder, root, at)
    return LoadTable(spark, None, root, CUSTOMER_DIMENSION_SCHEMA).read()


# --------------------------------------------------------------------------- movie catalog

# ``place`` is where the current record stood: landing time, file and position in the file. It is
# NULL for a movie known only from records without a runtime, whose genres are kept for later.
MOVIE_CATALOG_SCHEMA = (
    f"Id bigint, place struct<landed_at: timestamp_ntz, file_id: bigint, idx: int>, "
    f"movie {SILVER_SCHEMA.simpleString()}")
CATALOG_RUNS: list[tuple[int | None, int | None]] = [(None, 2013), (2014, 2014), (2015, 2015), (2016, None)]


def _catalog_rows(records: DataFrame) -> DataFrame:
    """Landed records in the catalog's shape, not yet one row per movie."""
    place = F.struct("landed_at", "file_id", "idx")
    budget = F.when(F.col("col.Budget") <= MIN_BUDGET, F.lit(MIN_BUDGET)).otherwise(F.col("col.Budget"))
    made = {"Budget": budget, "RunTime": F.abs("col.RunTime"), "genres_id": F.col("col.genres.id")}
    fields: list[Column] = [made.get(c, F.col(f"col.{c}")).alias(c) for c in [*RECORD_FIELDS, "genres_id"]]
    return records.filter("col.Id is not null").select(
        F.col("col.Id").alias("Id"), F.when(F.col("col.RunTime").isNotNull(), place).alias("place"),
        F.struct(*fields).alias("movie"))


def next_movie_catalog(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The catalog with a run's records: each movie's latest record and the genres of all of them.

    Records are ranked by where they landed, not by the run that brings them, so neither a
    repeated run nor runs in another order change the result.
    """
    rows = stored.unionByName(as_schema(_catalog_rows(records), stored.schema))
    latest = rows.groupBy("Id").agg(F.max("place").alias("place"), F.max_by("movie", "place").alias("movie"))
    genres = rows.select("Id", F.explode("movie.genres_id").alias("genre")).filter("genre is not null") \
        .groupBy("Id").agg(F.sort_array(F.collect_set("genre")).alias("genres_id"))
    # A movie without a current record still needs a struct to hold its genres.
    fields = [F.col(f"movie.{c}").alias(c) for c in RECORD_FIELDS]
    return latest.join(genres, "Id", "left").select("Id", "place", F.struct(*fields, "genres_id").alias("movie"))


def update_movie_catalog(spark: SparkSession, root: str, files: DataFrame) -> LoadTable:
    """Bring the catalog stored at ``root`` up to date with newly landed files."""
    catalog = LoadTable(spark, None, root, MOVIE_CATALOG_SCHEMA)
    return catalog.replace(next_movie_catalog(catalog.read(), movie_records(files)))


def _landed_in(years: tuple[int | None, int | None]) -> Column:
    first, last = years
    landed = F.lit(True)
    if first is not None:
        landed &= F.col("landed_at") >= ts_ntz(f"{first}-01-01")
    if last is not None:
        landed &= F.col("landed_at") < ts_ntz(f"{last + 1}-01-01")
    return landed


def movie_catalog_over_runs(spark: SparkSession, folder: str,
                            runs: list[tuple[int | None, int | None]] | None = None) -> DataFrame:
    """One current row per movie after a run for the files of each span of years."""
    root = f"{new_run_dir(spark, 'movie_catalog')}/movies"
    for years in runs or CATALOG_RUNS:
        update_movie_catalog(spark, root, tables.landed_files(spark, folder).filter(_landed_in(years)))
    return LoadTable(spark, None, root, MOVIE_CATALOG_SCHEMA).read().filter("place is not null").select("movie.*")

"""One row per person from contact lists that overlap.

A person may stand on several lists with a new email here and a new phone there. Lines that
share either one are linked, and every group of linked lines becomes one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.components import components
from quayside.operators.ranking import with_positions
from quayside.plans.model import conform
from quayside.plans.wrangling import CONTACT_COLUMNS, CONTACT_SCHEMA, clean_contacts, contact_files, contact_lines
from quayside.session import cut_lineage, new_run_dir
from quayside.sources.files import write_csv

PEOPLE_SCHEMA = f"file_id bigint, line_number bigint, {CONTACT_SCHEMA}, n_lines bigint"


def merge_people(contacts: DataFrame) -> DataFrame:
    """Cleaned contact lines -> one row per person.

    Lines with equal emails (ignoring case) or equal phones are the same person, also through
    other lines; a line without both is a person of its own. A person has the keys of their
    first line (by landing time, file and line) and the first value found of each field.

    A line is linked only to the first line with its email and to the first with its phone,
    so a number shared by very many lines gives one link for each, not one for every pair.
    """
    lines = with_positions(contacts, [F.col("landed_at"), F.col("file_id"), F.col("line_no")])
    marks = lines.select("position", F.posexplode(F.array(F.lower("email"), F.col("phone"))).alias("kind", "mark")) \
        .filter("mark is not null")
    first = marks.groupBy("kind", "mark").agg(F.min("position").alias("first"))
    groups = components(marks.join(first, ["kind", "mark"]).select(F.col("position").alias("a"), F.col("first").alias("b")))
    person = F.coalesce("root", "position").alias("person")
    grouped = lines.join(groups, lines["position"] == groups["node"], "left").select(
        person, "position", "file_id", (F.col("line_no") + 1).alias("line_number"), *CONTACT_COLUMNS)
    # min_by passes over rows whose order is NULL, so each field comes from the first line that has it.
    fields = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("position"))).alias(c) for c in CONTACT_COLUMNS]
    people = grouped.groupBy("person").agg(*(F.min_by(c, "position").alias(c) for c in ("file_id", "line_number")),
                                           *fields, F.count(F.lit(1)).alias("n_lines"))
    return conform(people, PEOPLE_SCHEMA)


def contacts_one_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """All landed contact lists merged into one row per person, also written as CSV."""
    people = cut_lineage(merge_people(clean_contacts(contact_lines(contact_files(spark, folder)))))
    write_csv(people, f"{new_run_dir(spark, 'contacts_one_per_person')}/people.csv")
    return people

"""Contact lists merged into one row per person."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.plans import people, wrangling
from quayside.plans.wrangling import CONTACT_COLUMNS

SCHEMA = f"file_id bigint, landed_at timestamp_ntz, line_no int, {wrangling.CONTACT_SCHEMA}"


def expected(lines) -> list[tuple]:
    """Groups found by joining sets line by line."""
    lines = sorted(lines, key=lambda r: (r.landed_at, r.file_id, r.line_no))
    group = list(range(len(lines)))
    first: dict = {}
    for i, r in enumerate(lines):
        for mark in (("email", r.email and r.email.lower()), ("phone", r.phone)):
            if mark[1] is not None:
                a, b = group[first.setdefault(mark, i)], group[i]
                group = [min(a, b) if g in (a, b) else g for g in group]
    rows = []
    for g in sorted(set(group)):
        own = [r for r, n in zip(lines, group) if n == g]
        values = [next((r[c] for r in own if r[c] is not None), None) for c in CONTACT_COLUMNS]
        rows.append((own[0].file_id, own[0].line_no + 1, *values, len(own)))
    return sorted(rows, key=lambda r: r[:2])


def merged(frame) -> list[tuple]:
    return sorted((tuple(r) for r in people.merge_people(frame).collect()), key=lambda r: r[:2])


def test_people_are_found_through_chains_of_emails_and_phones(spark):
    # Made-up people. The last file landed first, so its line leads the group.
    day = dt.datetime(2020, 1, 1)
    rows = [
        (2, day, 0, "Ann", None, "ann@x.example", "1", None),
        (2, day, 1, "Anna", "Lee", "ANN@x.example", "2", None),
        (2, day, 2, None, None, "other@x.example", "2", "Mill Road"),
        (2, day, 3, "Bob", None, None, None, None),
        (2, day, 4, "Bob", None, None, None, None),
        (2, day, 5, "Eve", None, "3", None, None),
        (2, day, 6, "Eva", None, None, "3", None),
        (9, day - dt.timedelta(days=1), 0, None, "Li", "other@X.example", None, None),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = merged(frame)
    assert got == expected(frame.collect())
    assert (9, 1, "Ann", "Li", "other@X.example", "1", "Mill Road", 4) in got
    assert len(got) == 5


def test_a_long_chain_and_a_shared_number(spark):
    day = dt.datetime(2020, 1, 1)
    chain = [(1, day, i, None, None, f"e{i // 2}", f"p{(i + 1) // 2}", None) for i in range(60)]
    shared = [(2, day, i, f"N{i}", None, None, "switchboard", None) for i in range(500)]
    got = merged(spark.createDataFrame(chain + shared, SCHEMA))
    assert [r[-1] for r in got] == [60, 500]


def test_no_lines(spark):
    assert merged(spark.createDataFrame([], SCHEMA)) == []


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_landed_lists(spark, request, folder):
    folder = request.getfixturevalue(folder)
    lines = wrangling.clean_contacts(wrangling.contact_lines(wrangling.contact_files(spark, folder))).collect()
    got = sorted((tuple(r) for r in people.contacts_one_per_person(spark, folder).collect()), key=lambda r: r[:2])
    assert got == expected(lines) and len(got) > 0

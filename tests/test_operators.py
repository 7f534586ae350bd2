"""Edge cases of the Column and DataFrame operators, on small rows built here."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions import json as jf
from quayside.functions.money import gross_x100, round_x100, tax_x100
from quayside.functions.text import concat_nulls_empty, strip_all, title_runs, trimmed_length
from quayside.operators.chains import resolve_chains
from quayside.operators.versions import current_versions, versions_as_of


def test_text_helpers(spark):
    df = spark.createDataFrame([("ab  ", "a", None, "  \tx y  ", "o'neil mary-JANE 3rd")],
                               "s string, a string, b string, pad string, name string")
    row = df.select(trimmed_length("s").alias("n"), concat_nulls_empty(F.col("a"), F.col("b")).alias("c"),
                    strip_all("pad").alias("p"), title_runs("name").alias("t")).first()
    assert row.n == 2
    assert row.c == "a"
    assert row.p == "x y"
    assert row.t == "O'Neil Mary-Jane 3Rd"


def test_title_matches_python_title(spark):
    words = ["élan", "MCDONALD", "o'hara", "van der berg", "jean-luc", "x2y", "", "ÅSA-lena"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.t for r in df.select(title_runs("w").alias("t")).collect()]
    assert got == [w.title() for w in words]


@pytest.mark.parametrize("text,expected", [
    ('{"C": "China"}', "China"),
    ('{"C": 15}', "15"),
    ('{"c": "China"}', None),           # wrong key case
    ('{"C": null}', None),              # JSON null
    ('{"C": {"x": 1}}', None),          # object
    ('{"C": [1, 2]}', None),            # array
    ('{"C": true}', None),              # boolean
    ('{"C": "Chi', None),               # truncated text
    (None, None),
])
def test_json_scalar(spark, text, expected):
    df = spark.createDataFrame([(text,)], "j string")
    assert df.select(jf.json_scalar("j", "$.C").alias("v")).first().v == expected


def test_line_amounts_round_once_per_order(spark):
    # Two lines of 1 x 0.05 at 10% tax: per line 0.055 -> 0.06; per order 0.11.
    df = spark.createDataFrame([(1, Decimal("0.05"), Decimal("10.000"))] * 2,
                               "q int, p decimal(18,2), r decimal(18,3)")
    line = df.select(round_x100(gross_x100("q", "p", "r"), "decimal(18,2)").alias("g"),
                     round_x100(tax_x100("q", "p", "r"), "decimal(18,2)").alias("t")).first()
    assert line.g == Decimal("0.06") and line.t == Decimal("0.01")
    total = df.agg(round_x100(F.sum(gross_x100("q", "p", "r")), "decimal(18,2)").alias("g")).first().g
    assert total == Decimal("0.11")


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("-0.125"),)], "x decimal(18,3)")
    got = [r.v for r in df.select(round_x100(F.col("x") * 100, "decimal(18,2)").alias("v")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13")]


def test_versions(spark):
    t = dt.datetime
    rows = [(1, "old", t(2014, 1, 1), t(2015, 1, 1)), (1, "new", t(2015, 1, 1), t(9999, 12, 31)),
            (2, "late", t(2016, 1, 1), t(9999, 12, 31)), (1, "new", t(2015, 1, 1), t(9999, 12, 31))]
    hist = spark.createDataFrame(rows, "id long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    cur = {r.id: r.name for r in current_versions(hist, "id").collect()}
    assert cur == {1: "new", 2: "late"}
    at = versions_as_of(hist, "2015-01-01 00:00:00").select("id", "name").distinct().collect()
    assert [(r.id, r.name) for r in at] == [(1, "new")]


def _walk(nxt: dict, node):
    seen, d, cur = {node}, 0, node
    while nxt.get(cur) is not None:
        cur = nxt[cur]
        if cur in seen:
            return None, None
        seen.add(cur)
        d += 1
    return cur, d


def test_resolve_chains_matches_walk(spark):
    # Chains, a long path, a cycle with a tail, and a self-contained cycle.
    nxt = {i: i + 1 for i in range(0, 40)}
    nxt[40] = None
    nxt.update({100: 101, 101: 102, 102: 100, 103: 100, 200: None, 201: 200})
    links = spark.createDataFrame(list(nxt.items()), "node long, nxt long")
    got = {r.node: (r.root, r.dist) for r in resolve_chains(links).collect()}
    assert got == {n: _walk(nxt, n) for n in nxt}


def test_registration_never_replaces_a_managed_table(spark, scratch_dir):
    from quayside.sources.store import LoadTable
    spark.sql("DROP TABLE IF EXISTS keep_me")
    spark.sql("CREATE TABLE keep_me (x int) USING parquet")
    spark.sql("INSERT INTO keep_me VALUES (1)")
    table = LoadTable(spark, "keep_me", f"{scratch_dir}/t", "x int")
    with pytest.raises(ValueError):
        table.replace(spark.createDataFrame([(2,)], "x int"))
    assert [r.x for r in spark.table("keep_me").collect()] == [1]
    spark.sql("DROP TABLE keep_me")


def _walk_to_cycle_minimum(nxt: dict, node):
    path, cur = [node], node
    while nxt.get(cur) is not None:
        cur = nxt[cur]
        if cur in path:
            cycle = path[path.index(cur):]
            m = min(cycle)
            return m, path.index(m)
        path.append(cur)
    return cur, len(path) - 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chains_on_random_graphs(spark, seed):
    # Random functional graphs: each node points to a random node or ends its chain.
    from quayside.operators.chains import resolve_chains_cycles_to_minimum
    rnd = random.Random(seed)
    n = 300
    nxt = {i: (rnd.randrange(n) if rnd.random() < 0.85 else None) for i in range(n)}
    nxt = {k: (None if v == k else v) for k, v in nxt.items()}
    links = spark.createDataFrame(list(nxt.items()), "node long, nxt long")
    plain = {r.node: (r.root, r.dist) for r in resolve_chains(links).collect()}
    assert plain == {k: _walk(nxt, k) for k in nxt}
    cyc = {r.node: (r.root, r.dist) for r in resolve_chains_cycles_to_minimum(links).collect()}
    assert cyc == {k: _walk_to_cycle_minimum(nxt, k) for k in nxt}

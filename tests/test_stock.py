"""Running values, cost layers and periods without stock against a direct walk through each group."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.operators.scans import Ordered
from quayside.plans import stock
from quayside.sources import tables

MOVES = "stock_item_transaction_id long, stock_item_id long, transaction_occurred_when timestamp_ntz, quantity decimal(18,3)"


def made_up_moves(seed, n):
    """Random movements, most of one item, several at the same instant."""
    draw = random.Random(seed)
    start = dt.datetime(2015, 1, 1)
    return [(k, draw.choice([1, 1, 1, 1, 2, 3]), start + dt.timedelta(hours=draw.randrange(n)),
             Decimal(draw.choice([0, 1, 2, 5, 8, -1, -2, -3, -6, "0.125", "-0.125"]))) for k in range(n)]


def walked_layers(moves):
    out, stock_left = [], defaultdict(deque)
    for key, item, at, quantity in sorted(moves, key=lambda m: (m[2], m[0])):
        if quantity > 0:
            stock_left[item].append([key, at, quantity])
        needed = -quantity
        while needed > 0 and stock_left[item]:
            receipt = stock_left[item][0]
            taken = min(needed, receipt[2])
            out.append((item, receipt[0], key, taken, (at.date() - receipt[1].date()).days))
            needed, receipt[2] = needed - taken, receipt[2] - taken
            if not receipt[2]:
                stock_left[item].popleft()
        if needed > 0:
            out.append((item, None, key, needed, None))
    out += [(item, key, None, rest, None) for item, left in stock_left.items() for key, _, rest in left]
    return sorted(out, key=repr)


def test_layers_equal_a_walk_through_the_ledger(spark):
    for seed, n in ((1, 400), (2, 60), (3, 1)):
        moves = made_up_moves(seed, n)
        got = stock.fifo_layers(spark.createDataFrame(moves, MOVES)).collect()
        assert sorted(map(tuple, got), key=repr) == walked_layers(
            [(k, i, t, q.quantize(Decimal("0.001"))) for k, i, t, q in moves])
    assert stock.fifo_layers(spark.createDataFrame([], MOVES)).count() == 0


def test_issues_without_stock_and_odd_rows(spark):
    noon = dt.datetime(2020, 1, 1, 12)
    moves = [(1, 7, noon, Decimal(-4)), (2, 7, noon, Decimal(3)), (3, 7, noon, Decimal(-5)), (4, 7, noon, Decimal(-1)),
             (5, 8, noon, Decimal(-2)), (6, 9, noon, Decimal(6)), (7, None, noon, Decimal(1)), (8, 9, noon, None), (9, 9, None, Decimal(-1))]
    layers = stock.fifo_layers(spark.createDataFrame(moves, MOVES))
    assert sorted(map(tuple, layers.collect()), key=repr) == sorted([
        (7, None, 1, Decimal(4), None), (7, 2, 3, Decimal(3), 0), (7, None, 3, Decimal(2), None), (7, None, 4, Decimal(1), None),
        (8, None, 5, Decimal(2), None), (9, None, 9, Decimal(1), None), (9, 6, None, Decimal(6), None)], key=lambda r: repr(
            (*r[:3], r[3].quantize(Decimal("0.001")), r[4])))
    # The running balance is worked out before the pieces are laid out, and not again for the result.
    assert "balance" not in layers._jdf.queryExecution().optimizedPlan().toString()


def test_every_ledger_row_is_traced_in_full(spark, odd):
    layers = stock.stock_fifo_layers(spark, odd).cache()
    for key, sign in (("receipt_id", 1), ("issue_id", -1)):
        traced = layers.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.sum("quantity").alias("q"))
        moved = tables.stock_moves(spark, odd).select(
            F.col("stock_item_transaction_id").alias("id"), (sign * F.col("quantity")).cast("decimal(28,3)").alias("q")).filter("q > 0")
        assert traced.exceptAll(moved).isEmpty() and moved.exceptAll(traced).isEmpty()


def test_running_values_of_a_large_group(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["hot", "hot", "hot", "b"]), k, draw.choice([None, *range(-9, 9)])) for k in range(500)]
    table = Ordered(spark.createDataFrame(rows, "g string, k int, v int"), ["g"], ["k"])
    got = table.running(total=("sum", F.col("v")), top=("max", F.col("v")), seen=("last", F.col("v"))) \
        .running(before=True, total_before=("sum", F.col("v")), top_before=("max", F.col("v")), seen_before=("last", F.col("v"))).result()
    parts = table.rows.filter("g = 'hot'").select("_part").distinct().count()
    assert parts > 1
    state = {}
    for r in sorted(got.collect(), key=lambda r: r.k):
        known = state.setdefault(r.g, [])
        now = [*known, r.v] if r.v is not None else known

        def values(of):
            return (sum(of), max(of), of[-1]) if of else (None, None, None)

        assert (r.total_before, r.top_before, r.seen_before) == values(known)
        assert (r.total, r.top, r.seen) == values(now)
        state[r.g] = now

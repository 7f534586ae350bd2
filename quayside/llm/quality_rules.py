"""Text quality rules: word statistics and a learned decision list, all in built-in Spark functions.

The list is learned by sequential covering. A rule is a conjunction of thresholds on text
statistics that marks poor documents; it grows one condition at a time on two thirds of the
labelled rows, is pruned on the rest, and the rows it covers leave before the next rule grows.
The result is readable (``Rule.describe``) and becomes one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import cut_lineage
from quayside.sources.tables import read_table

WINDOW = 5
SPACES = "[ \\t-\\r]+"
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Statistics that rules may test, from the base counts and counts of characters by kind.
FEATURES = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "capitals_share": "n_capitals / word_chars",
    "exclamations_per_word": "n_exclamations / n_words",
    "digits_share": "n_digits / word_chars",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, features: Column) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Marks a document as poor if all its conditions hold."""
    conditions: tuple[Condition, ...]

    def column(self, features: Column) -> Column:
        return _all([c.column(features) for c in self.conditions])

    def describe(self) -> str:
        return " and ".join(f"{c.feature} {'>' if c.above else '<='} {c.threshold:g}" for c in self.conditions)


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per row of ``docs``: struct ``row`` of the columns ``keep``, and struct ``stats``.

    NULL text has no words and zero counts. Each step is a projection of its own, so a
    document's word array is built once. The statistics leave through ``explode`` of a single
    element: the optimizer would move a later filter on them below the projections and build
    the arrays again for each of their elements.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                          lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))
    split = docs.select(F.struct(*keep).alias("row"), text.alias("text")).select(
        "row", "text", F.array_remove(F.split("text", SPACES), "").alias("words"), lines.alias("lines"))
    counted = split.select(
        "row", F.size("words").cast("long").alias("n_words"), F.array_join("words", "").alias("letters"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, windows).otherwise(F.array().cast("array<long>")).alias("windows"))
    return counted.select("row", F.explode(F.array(F.struct(
        "n_words", F.length("letters").cast("long").alias("word_chars"),
        F.regexp_count("letters", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), "n_dup_lines",
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0))
        .otherwise(_covered_by_repeats(F.col("windows"))).cast("long").alias("n_repeat_words"),
        F.regexp_count("letters", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("letters", F.lit("!")).cast("long").alias("n_exclamations"),
        F.regexp_count("letters", F.lit("[0-9]")).cast("long").alias("n_digits")))).alias("stats"))


def _covered_by_repeats(windows: Column) -> Column:
    """Words in windows whose hash occurs twice or more: sort hashes with positions, compare neighbours."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, k, step: F.coalesce(F.get(s, k + step)["h"] == F.get(s, k)["h"], F.lit(False))
    repeated = F.transform(F.array(placed), lambda s: F.filter(
        s, lambda w, k: F.when(k > 0, same(s, k, -1)).otherwise(False) | same(s, k, 1)))
    words = F.transform(F.get(repeated, F.lit(0)), lambda w: F.sequence(w["i"], w["i"] + (WINDOW - 1)))
    return F.size(F.array_distinct(F.flatten(words)))


def features(stats: str = "stats") -> Column:
    """The tested statistics as a struct of doubles; shares of a text without words are 0."""
    def value(text: str) -> Column:
        parts = [F.col(f"{stats}.{p}").cast("double") for p in text.split(" / ")]
        return parts[0] if len(parts) == 1 else F.when(parts[1] > 0, parts[0] / parts[1]).otherwise(0.0)

    return F.struct(*(value(text).alias(name) for name, text in FEATURES.items()))


def base_failed(stats: str = "stats") -> Column:
    """Fewer than 10 words, or more than a fifth of the words inside repeated windows."""
    return (F.col(f"{stats}.n_words") < 10) | (100 * F.col(f"{stats}.n_repeat_words") > 20 * F.col(f"{stats}.n_words"))


def labelled_statistics(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """(poor, prune, x) of at most ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    An id with several labels counts as good if any of them says so; NULL labels don't count.
    """
    chosen = (labels.filter("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long"))
              .agg((F.max("quality") == 0).alias("poor")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    stats = with_statistics(rows, ["doc_id"]).filter(~base_failed())
    return stats.select(F.col("row.doc_id").alias("doc_id"), features().alias("x")).join(F.broadcast(chosen), "doc_id") \
        .select("poor", (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("prune"), "x")


def learn_rules(labelled: DataFrame, max_rules: int = 6, max_conditions: int = 3, cuts: int = 32,
                precision: float = 0.9, min_covered: int = 5) -> list[Rule]:
    """Sequential covering over (poor boolean, prune boolean, x struct of doubles).

    Thresholds lie halfway between neighbouring quantiles of either class. A rule is kept if, on
    the pruning rows, at least ``precision`` of what it marks is poor. Learning ends at the first
    rule that isn't. No labelled rows give no rules.
    """
    names = labelled.schema["x"].dataType.names
    at = F.array(*(F.lit(k / cuts) for k in range(cuts)))
    quantiles = labelled.groupBy("poor").agg(*(F.percentile_approx(f"x.{n}", at, 10_000).alias(n) for n in names))
    found = quantiles.collect()
    values = {n: sorted({v for row in found for v in row[n] or ()}) for n in names}
    thresholds = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in values.items()}
    binned = cut_lineage(labelled.select("poor", "prune", "x", F.array(*(
        _bin(F.col(f"x.{n}"), thresholds[n]) for n in names)).alias("bins"))) if found else None
    rules: list[Rule] = []
    while found and len(rules) < max_rules:
        left = binned.filter(_all([~rule.column(F.col("x")) for rule in rules]))
        rule = _grow(left.filter("not prune"), names, thresholds, max_conditions)
        rule = rule and _prune(left.filter("prune"), rule, precision, min_covered)
        if not rule:
            break
        rules.append(rule)
    return rules


def _bin(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds the value exceeds."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)).cast("array<double>"), lambda t: value > t))


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def _grow(rows: DataFrame, names: list[str], thresholds: dict, max_conditions: int) -> Rule | None:
    """Adds the condition with the largest information gain until only poor rows are covered.

    The rows are counted by feature and bin, so one small aggregate serves all thresholds.
    """
    conditions: list[Condition] = []
    while len(conditions) < max_conditions:
        covered = rows.filter(_all([c.column(F.col("x")) for c in conditions]))
        counts = covered.select("poor", F.posexplode("bins").alias("feature", "bin")).groupBy("feature", "bin").agg(
            F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect()
        poor, good = (sum(r[kind] for r in counts if r["feature"] == 0) for kind in ("poor", "good"))
        if not poor or not good:
            break
        best, chosen = 0.0, None
        for f, name in enumerate(names):
            for k, threshold in enumerate(thresholds[name]):
                for above in (True, False):
                    inside = [r for r in counts if r["feature"] == f and (r["bin"] > k) == above]
                    p, n = sum(r["poor"] for r in inside), sum(r["good"] for r in inside)
                    gain = p * (math.log2(p / (p + n)) - math.log2(poor / (poor + good))) if p else 0.0
                    if gain > best + 1e-9:
                        best, chosen = gain, Condition(name, above, threshold)
        if not chosen:
            break
        conditions.append(chosen)
    return Rule(tuple(conditions)) if conditions else None


def _prune(rows: DataFrame, rule: Rule, precision: float, min_covered: int) -> Rule | None:
    """The shortest best prefix of the rule's conditions on rows that it wasn't grown on."""
    prefixes = [Rule(rule.conditions[:k + 1]) for k in range(len(rule.conditions))]
    counts = rows.agg(*(F.count_if(p.column(F.col("x")) & (F.col("poor") == poor)) for p in prefixes
                        for poor in (True, False))).first()
    worth = []
    for k, prefix in enumerate(prefixes):
        p, n = counts[2 * k], counts[2 * k + 1]
        if p >= min_covered and p >= precision * (p + n):
            worth.append(((p - n), -k, prefix))
    return max(worth, key=lambda w: w[:2])[2] if worth else None


def verdict(rules: list[Rule], stats: str = "stats") -> Column:
    """The decision list as one conditional expression: False for a poor document."""
    x = features(stats)
    out = F.when(base_failed(stats), False)
    for rule in rules:
        out = out.when(rule.column(x), False)
    return out.otherwise(True)


def judged(docs: DataFrame, labels: DataFrame, keep: list[str], sample_rows: int = 20_000) -> DataFrame:
    """(row, stats, kept) for every document, by rules learned from a bounded sample of labelled rows."""
    rules = learn_rules(cut_lineage(labelled_statistics(docs, labels, sample_rows)))
    return with_statistics(docs, keep).withColumn("kept", verdict(rules))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word statistics, the fixed base check, and whether the learned rules keep it."""
    found = judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ["doc_id"])
    return found.select("row.doc_id", *(f"stats.{n}" for n in BASE), base_failed().alias("base_failed"), "kept")

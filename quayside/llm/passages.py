"""Passages and paragraphs that repeat across documents.

Two kinds of text are compared:

* paragraphs (lines of at least ``PARAGRAPH_WORDS`` words) by MinHash: bands of the signature
  of their five-word shingles make similar ones collide, and the exact Jaccard similarity of
  the shingle sets decides;
* passages inside other text, which share no paragraph borders: windows of ``WINDOW`` words that
  start where the text itself says so: of every ``AROUND`` neighbouring word pairs, at the one
  with the smallest hash. So equal passages have equal windows wherever they stand, and one of
  ``WINDOW + AROUND - 1`` words or more has at least one. A passage reaches at most
  ``AROUND - 1`` words beyond its outer windows; so many words around them are compared
  one by one to find its exact ends.

Equal texts are one node; links between similar ones join nodes to groups. In every group the
document with the smallest id keeps its text, and the others' spans are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.links import link_buckets
from quayside.llm.words import groups, mix, run_codes, word_codes
from quayside.llm.workers import map_batches, utf8
from quayside.operators.components import components
from quayside.session import cut_lineage, new_run_dir, shuffles_removed
from quayside.sources.tables import read_table

SHINGLE, SIMILARITY = 5, 0.8
PARAGRAPH_WORDS = 50
WINDOW, AROUND = 24, 24
# Two passages around an edit are as far apart in both documents, give or take so many words.
SHIFT = 4
# At similarity 0.8 a band of 4 agrees in 41 % of cases, one of 7 bands at least in 97 %.
BANDS, BAND_ROWS = 7, 4
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _chained(codes: np.ndarray, n: int) -> np.ndarray:
    """A code of every ``n`` neighbours."""
    out = codes[:len(codes) - n + 1].copy()
    for k in range(1, n):
        out = out * _NEXT + codes[k:len(codes) - n + 1 + k]
    return mix(out)


def passage_windows(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, digest) of the windows; ``owner`` tells which words belong to one text."""
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = owner[:n] == owner[WINDOW - 1:]
    pair = np.where(inside, _chained(codes, 2)[:n], _LAST)
    least = _running(np.minimum, np.append(pair, np.full(AROUND - 1, _LAST)))
    chosen = _running(np.maximum, np.append(np.zeros(AROUND - 1, np.uint64), np.where(inside, least, np.uint64(0))))
    start = np.flatnonzero(inside & (pair == chosen))
    digest = run_codes(codes, start, start + WINDOW)
    # Inside a stretch of one repeated word all windows are equal: one in AROUND will do.
    new = np.ones(len(start), bool)
    new[1:] = (digest[1:] != digest[:-1]) | (start[1:] // AROUND != start[:-1] // AROUND)
    return start[new], digest[new]


def _running(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest of every ``AROUND`` neighbours."""
    width = 1
    while 2 * width <= AROUND:
        values, width = choose(values[:-width], values[width:]), 2 * width
    rest = AROUND - width
    return choose(values[:len(values) - rest], values[rest:])


def paragraph_bands(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(paragraphs x BANDS) MinHash signatures, folded into one code per band; each paragraph's shingles begin at ``starts``."""
    seeds = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64) * _NEXT).reshape(BANDS, BAND_ROWS)
    bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(starts), 0)
    for band, row in np.ndindex(seeds.shape):
        bands[:, band] = mix(bands[:, band] * _NEXT + np.minimum.reduceat(mix(shingles ^ seeds[band, row]), starts))
    return bands


def text_units(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, first, last, node, bands, shingles) of every window and paragraph.

    ``first`` and ``last`` are byte offsets, ``node`` is a digest of the words. Windows have no
    bands. Texts are compared in lower case, with white space as word border only.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in groups(utf8(batch.column(2))):
                codes, first, last, owner = word_codes(texts)
                start, digest = passage_windows(codes, owner)
                text, a, b = owner[start], first[start], last[start + WINDOW - 1] if len(start) else start
                empty = pa.nulls(len(start), pa.binary())
                yield _units(batch, begin + text, a, b, digest, pa.nulls(len(start), pa.list_(pa.int64())), empty)
                yield _paragraphs(batch, begin, texts, codes, first, last, owner)

    return map_batches(_identified(docs), rows, "doc_id long, text_id long, first int, last int, node long, "
                                                "bands array<long>, shingles binary")


def _identified(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, text): an id may stand on several texts, so a digest tells them apart."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"), text.alias("text")) \
        .filter("doc_id is not null")


def _units(batch, text, first, last, digest, bands, shingles) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*(batch.column(k).take(pa.array(text, pa.int64())) for k in (0, 1)), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
         pa.array(np.asarray(digest, np.uint64).view(np.int64)), bands, shingles],
        ["doc_id", "text_id", "first", "last", "node", "bands", "shingles"])


def _paragraphs(batch, begin, texts, codes, first, last, owner) -> pa.RecordBatch:
    ends = [np.append(np.flatnonzero(np.frombuffer(t, np.uint8) == 10), len(t)) for t in texts]
    base = np.cumsum([0, *(len(t) + 1 for t in texts)])
    lines = np.concatenate([e + b for e, b in zip(ends, base)])
    line = np.searchsorted(lines, first + base[owner])
    cut = np.flatnonzero(np.diff(line, prepend=-1, append=-1)) if len(line) else np.zeros(1, int)
    a, b = cut[:-1], cut[1:]
    a, b = a[b - a >= PARAGRAPH_WORDS], b[b - a >= PARAGRAPH_WORDS]
    if not len(a):
        none = np.zeros(0, np.int64)
        return _units(batch, none, none, none, none, pa.nulls(0, pa.list_(pa.int64())), pa.nulls(0, pa.binary()))
    count = b - a - SHINGLE + 1
    starts = np.cumsum(count) - count
    shingles = _chained(codes, SHINGLE)[np.arange(count.sum()) + np.repeat(a - starts, count)]
    bands = pa.array(paragraph_bands(shingles, starts).view(np.int64).ravel())
    # Each paragraph's set of shingles, by 32 bits of each: sorted behind the paragraph's number.
    own = np.sort(np.repeat(np.arange(len(a), dtype=np.uint64) << np.uint64(32), count) | shingles >> np.uint64(32))
    own = own[np.diff(own, prepend=own[0] + np.uint64(1)) != 0]
    ends = np.searchsorted(own, np.arange(len(a) + 1, dtype=np.uint64) << np.uint64(32)).astype(np.int32) * 4
    sets = pa.Array.from_buffers(pa.binary(), len(a), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(own.astype("<u4").tobytes())])
    return _units(batch, begin + owner[a], first[a], last[b - 1], run_codes(codes, a, b),
                  pa.ListArray.from_arrays(pa.array(np.arange(len(a) + 1, dtype=np.int32) * BANDS), bands), sets)


def similar_pairs(cell: np.ndarray, shingles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in one cell whose shingle sets have the wanted Jaccard similarity."""
    sets = [np.frombuffer(s, "<u4") for s in shingles.to_pylist()]
    edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1)) if len(cell) else np.zeros(1, int)
    found = []
    for begin, end in zip(edges[:-1], edges[1:]):
        for i in range(begin, end):
            for j in range(i + 1, end):
                a, b = sets[i], sets[j]
                if min(len(a), len(b)) >= SIMILARITY * max(len(a), len(b)):
                    common = len(np.intersect1d(a, b))
                    if common >= SIMILARITY * (len(a) + len(b) - common):
                        found.append((i, j))
    a, b = zip(*found) if found else ((), ())
    return np.array(a, np.int64), np.array(b, np.int64)


def longer_units(anchored: DataFrame) -> DataFrame:
    """(doc_id, text_id, first, last, node, bridge) of every anchor with 1 to ``AROUND - 1`` words before or after it.

    ``anchored`` has (doc_id, text_id, text, anchors); an anchor is (first, last, root, leading, own), and
    ``leading`` ones grow towards the text's begin. Equal words beside anchors of one root give equal nodes.
    Anchors that aren't ``own``, an end of a passage of their document, only tell who has a node: their rows
    have no text_id, first and last.
    A bridge reaches from one anchor to a near leading one; bridges between the same two roots have a
    common node if they are equally long, give or take ``SHIFT`` words.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in groups(utf8(batch.column(2))):
                codes, first, last, owner = word_codes(texts)
                anchors = batch.column(3).slice(begin, len(texts))
                text = np.repeat(np.arange(len(texts)), pc.list_value_length(anchors).to_numpy(zero_copy_only=False))
                a, b, root, leading, own = (c.to_numpy(zero_copy_only=False) for c in anchors.flatten().flatten())
                base = np.cumsum([0, *(len(t) + 1 for t in texts)])
                place = first + base[owner]
                word = np.where(leading, np.searchsorted(place, a + base[text]) - 1, np.searchsorted(place, b + base[text]))
                yield _bridges(batch, begin, text, a, b, root, leading, own, word)
                code, inside = mix(root.view(np.uint64) + leading), np.ones(len(text), bool)
                for _ in range(AROUND - 1):
                    at = np.clip(word, 0, len(codes) - 1)
                    inside &= (at == word) & (owner[at] == text)
                    code = code * _NEXT + codes[at]
                    yield _longer(batch, begin + text[inside], np.where(leading, first[at], a)[inside],
                                  np.where(leading, b, last[at])[inside], mix(code)[inside], own[inside], False)
                    word = word + np.where(leading, -1, 1)

    return map_batches(anchored.select("doc_id", "text_id", "text", "anchors"), rows,
                       "doc_id long, text_id long, first int, last int, node long, bridge boolean")


def _longer(batch, text, first, last, node, own, bridge) -> pa.RecordBatch:
    text_id = batch.column(1).take(pa.array(text, pa.int64(), mask=~own))
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(text, pa.int64())), text_id, pa.array(first, pa.int32(), mask=~own),
         pa.array(last, pa.int32(), mask=~own), pa.array(node.view(np.int64)), pa.array(np.full(len(text), bridge))],
        ["doc_id", "text_id", "first", "last", "node", "bridge"])


def _bridges(batch, begin, text, a, b, root, leading, own, word) -> pa.RecordBatch:
    left, right = np.flatnonzero(~leading), np.flatnonzero(leading)
    right = right[np.argsort(word[right], kind="stable")]
    # ``word`` is the first one after the left anchor and the last one before the right anchor.
    low = np.searchsorted(word[right], word[left])
    count = np.searchsorted(word[right], word[left] + 2 * (AROUND - 1) + WINDOW) - low
    i = np.repeat(left, count)
    j = right[np.arange(len(i)) + np.repeat(low - np.cumsum(count) + count, count)]
    i, j = i[text[i] == text[j]], j[text[i] == text[j]]
    length = (word[j] - word[i]) // SHIFT
    codes = root.view(np.uint64)
    node = [mix(mix(codes[i] * _NEXT + codes[j]) + (length + k).astype(np.uint64)) for k in (0, 1)]
    return _longer(batch, begin + np.tile(text[i], 2), np.tile(a[i], 2), np.tile(b[j], 2), np.concatenate(node),
                   np.tile(own[i] | own[j], 2), True)


def _holders(units: DataFrame) -> DataFrame:
    """(node, low, high): the smallest and largest doc_id that has each node."""
    return units.groupBy("node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))


def _joined(spans: DataFrame, *more: Column) -> DataFrame:
    """Spans of one text that overlap, as one; also over a gap shorter than a window that lies in a bridge."""
    by_place = Window.partitionBy("doc_id", "text_id").orderBy("first", "last")
    before = by_place.rowsBetween(Window.unboundedPreceding, -1)
    reach, bridged = (F.max(F.when(kind, F.col("last"))).over(before) for kind in (~F.col("bridge"), F.col("bridge")))
    together = (F.col("first") <= reach) | (F.col("first") <= reach + 6 * WINDOW) & (F.col("first") < bridged)
    passage = F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("opens", F.when(F.col("bridge") | together, 0).otherwise(1))
            .withColumn("passage", passage).filter("not bridge").groupBy("doc_id", "text_id", "passage")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("kept_doc_id").alias("kept_doc_id"), *more)
            .drop("passage"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, first, last, kept_doc_id): bytes [first, last) of a document repeat text of another one.

    ``text_id`` is the text's ``xxhash64``. Spans of one document don't overlap; a rest shorter than a
    window between two of them belongs to the passage if it is an edit: a document with a smaller id has both
    sides too, as far apart. Repeats inside one document, texts without words and rows without a doc_id are
    left alone.
    """
    with shuffles_removed(docs.sparkSession):
        return _found(docs)


def _found(docs: DataFrame) -> DataFrame:
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    units = stored(text_units(docs), "units")
    paragraphs = units.filter("bands is not null")
    bands = paragraphs.groupBy("node").agg(F.first("bands").alias("bands")).select(F.explode("bands").alias("bucket"), "node")
    links = link_buckets(bands, similar_pairs, paragraphs.select("node", F.col("shingles").alias("payload")))
    joined = components(links)
    nodes = _holders(units)
    grouped = nodes.join(joined, "node").groupBy("root").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    similar = joined.join(grouped, "root").select("node", "root", "low", "high")
    repeated = nodes.filter("low != high").join(similar.select("node"), "node", "left_anti") \
        .withColumn("root", F.col("node")).unionByName(similar) \
        .filter("low != high").select("node", "root", F.col("low").alias("kept_doc_id"))
    common = stored(units.select("doc_id", "text_id", "first", "last", "node").join(repeated, "node").drop("node"), "common")
    runs = cut_lineage(_joined(common.filter("doc_id != kept_doc_id").withColumn("bridge", F.lit(False)), F.min_by("root", "first").alias("head"),
                               F.max_by("root", "last").alias("tail"))).withColumn("bridge", F.lit(False))
    ends = runs.select("doc_id", "text_id", F.inline(F.array(
        F.struct(F.lit(True).alias("leading"), F.col("first").alias("place"), F.col("head").alias("root")),
        F.struct(F.lit(False).alias("leading"), F.col("last").alias("place"), F.col("tail").alias("root")))))
    own = ends.drop("root").withColumn("own", F.lit(True))
    found = common.join(ends.select("root", "leading").distinct(), "root") \
        .withColumn("place", F.when(F.col("leading"), F.col("first")).otherwise(F.col("last"))) \
        .join(own, ["doc_id", "text_id", "leading", "place"], "left")
    anchors = stored(found.groupBy("doc_id", "text_id").agg(F.collect_set(F.struct(
        "first", "last", "root", "leading", F.col("own").isNotNull().alias("own"))).alias("anchors")), "anchors")
    longer = stored(longer_units(_identified(docs).join(anchors, ["doc_id", "text_id"])), "longer")
    lowest = longer.groupBy("node").agg(F.min("doc_id").alias("kept_doc_id"))
    reached = longer.filter("text_id is not null").join(lowest, "node").filter("doc_id != kept_doc_id") \
        .select("doc_id", "text_id", "first", "last", "kept_doc_id", "bridge")
    return _joined(runs.drop("head", "tail").unionByName(reached))


def without_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the spans cut out of ``text``; documents left without a word go, others keep their row."""
    cuts = spans.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts"))
    data = F.col("d.text").cast("binary")
    kept = F.transform(F.col("c.cuts"), lambda cut, k: F.substring(
        data, F.when(k > 0, F.get(F.col("c.cuts"), k - 1)["last"]).otherwise(0) + 1,
        cut["first"] - F.when(k > 0, F.get(F.col("c.cuts"), k - 1)["last"]).otherwise(0)).cast("string"))
    tail = F.substring(data, F.element_at("c.cuts", -1)["last"] + 1, F.octet_length("d.text")).cast("string")
    text = F.when(F.col("c.cuts").isNull(), F.col("d.text")).otherwise(F.concat(F.array_join(kept, ""), tail))
    joined = docs.alias("d").join(cuts.alias("c"), (F.col("d.doc_id") == F.col("c.doc_id"))
                                  & (F.xxhash64(F.col("d.text").cast("string")) == F.col("c.text_id")), "left")
    return joined.filter(F.col("c.cuts").isNull() | text.rlike(r"[^ \t-\r]")) \
        .select(*(text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that repeats text of a document with a smaller id."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("text_id")

"""Phrase scores against a plain count of every phrase."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from quayside.llm import phrases

SCHEMA = "text string, lang string, phrase string, n long"


def plain_scores(rows, min_count, max_words, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    inside = {}
    for (lang, words), a in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, words[i:i + size])
                inside[part] = max(a, inside.get(part, 0))
    ranked = {}
    for (lang, words), a in candidates.items():
        if inside.get((lang, words), -1) >= a:
            continue
        score, _, left, right = min(
            (1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
             counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for lang, found in ranked.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1))


def made_up_texts(seed, n):
    """Random words of few letters, so that phrases repeat; not real text."""
    draw = random.Random(seed)
    words = ["a", "b", "A", "b", "ç", "\u2028", "x\x00", "İ", "nt", "\t", ".", ",", "\n", "\r", "  ", "c!d"]
    return ["".join(draw.choice(words) + draw.choice([" ", " ", "\t", ""]) for _ in range(draw.randrange(60))) for _ in range(n)]


def test_scores_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 50)
    texts = made_up_texts(1, 300)
    rows = [(t, lang) for t, lang in zip(texts, ["en", "en", None, "de", "und"] * 60)] + [(None, "en"), ("", None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows * 2], SCHEMA).repartition(3)
    for top, max_words in ((2000, 5), (3, 3)):
        got = phrases.phrase_scores(docs, min_count=6, max_words=max_words, top=top)
        assert sorted(map(tuple, got.collect())) == plain_scores(rows * 2, 6, max_words, top)


def test_texts_are_read_three_times_and_pairs_move_as_short_numbers(spark, monkeypatch):
    sweeps, run = [], phrases.map_batches
    monkeypatch.setattr(phrases, "map_batches", lambda df, rows, schema: sweeps.append(schema) or run(df, rows, schema))
    docs = spark.createDataFrame([("a b c", "en", "x", 1)] * 3 + [(None, None, "x", 1)], SCHEMA)
    assert [r.phrase for r in phrases.phrase_scores(docs, min_count=3).collect()] == ["a b c"]
    assert len(sweeps) == 3
    assert sweeps[0] == "part long, n int"


def test_long_texts_are_counted_in_blocks(monkeypatch):
    text = " ".join(made_up_texts(2, 400))
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], ["lang", "text"])
    sums = []
    for size in (phrases.BLOCK_BYTES, 97):
        monkeypatch.setattr(phrases, "BLOCK_BYTES", size)
        found = Counter()
        for block in phrases._blocks(iter([batch]), 5):
            for n in range(1, 6):
                found.update(block.prints(n)[block.starts(n)].tolist())
        sums.append(found)
    assert sums[0] == sums[1]


def test_a_task_holds_little_beside_its_texts():
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randrange(50_000)}" for _ in range(1000)) for _ in range(1200)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    phrases._powers.cache_clear()
    tracemalloc.start()
    for block in phrases._blocks(iter([batch]), 2):
        block.distinct(np.flatnonzero(block.starts(2)), 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 70e6


def test_colliding_fingerprints_stay_apart():
    rows = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array(["a b c. a b d, a b"])], ["lang", "text"])
    block, = phrases._blocks(iter([rows]), 5)
    everywhere = np.flatnonzero(block.starts(2))
    first, number = block.distinct(everywhere, 2)
    assert {(block.words[block.ids[k]], block.words[block.ids[k + 1]]): n for k, n in zip(first, number)} == {
        (b"a", b"b"): 3, (b"b", b"c"): 1, (b"b", b"d"): 1}


def test_empty_table_and_products_beyond_64_bits(spark):
    assert phrases.phrase_scores(spark.createDataFrame([], SCHEMA)).count() == 0
    large = 10 ** 12
    exact = spark.sql(f"select (cast({large}L as decimal(15,0)) * cast({large * 1000}L as decimal(20,0)))"
                      f" div (cast({large - 1}L as decimal(15,0)) * cast({large - 7}L as decimal(15,0))) s").first().s
    assert exact == large * large * 1000 // ((large - 1) * (large - 7))

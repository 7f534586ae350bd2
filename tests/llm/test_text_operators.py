"""Every text operator on small rows against a direct computation, odd rows included."""

import hashlib
import os
import re
import textwrap
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quayside.llm import (chat, decontamination, licences, near_duplicates, packing, passages, quality_model,
                          quality_rules, token_counts, token_store)
from quayside.llm.encoding import TextEncoder
from quayside.llm.words import word_codes

DOCS = "doc_id long, text string, node string, size long, source string"
WORDS = [a + b for a in "ba co du fe gi ho ju ka".split() for b in "l m n r s t".split()]


def prose(seed, n):
    """Made-up text of n words."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Rows with NULLs, empty, repeated and long texts, and columns named like the operators' own."""
    texts = [None, "", " \t\n", "One two.", "One two.", prose(1, 300), prose(1, 300) + " end", prose(2, 60_000),
             "a  b   c\n\n d \n e", "it's <|endoftext|> </s> \x1c ß É ΑΣ 漢字 ▁x", "x" * 5000, "la " * 400]
    rows = [(i, t, "n", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], rows[5], (None, "no id", None, None, None), (None, None, None, None, None)],
                                 DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, texts):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array(e.ids, "<u4").tobytes() for e in found]


def test_fingerprint_matches_definition():
    for text in ["", "One", "The cat sat on THE mat", prose(3, 200), "É à la\x0bcarte\x85 x y z"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_duplicates.fingerprint(text.encode(), 4) == want


def test_gray_index_finds_all_close_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40).astype(np.uint64)
    codes = rng.permutation(np.concatenate([base ^ np.uint64(m) for m in (0, 1, 7, 31, 5 << 40)] * 3))
    cell = np.sort(rng.integers(0, 4, len(codes)))
    a, b = near_duplicates.close_pairs(cell, codes, 4)
    want = {(i, j) for i, j in combinations(range(len(codes)), 2)
            if cell[i] == cell[j] and int(codes[i] ^ codes[j]).bit_count() <= 4}
    assert {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == want and len(want) > 100


def test_near_duplicates_reach_the_smallest_id(spark, odd_docs, no_docs):
    rows = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    nodes = {(r.doc_id, int(r.fingerprint, 16)) for r in rows}
    for r in rows:
        reached, edge = set(), {int(r.fingerprint, 16)}
        while edge:
            reached |= edge
            edge = {f for _, f in nodes if any((f ^ g).bit_count() <= 4 for g in edge)} - reached
        assert r.component_id == min((i for i, f in nodes if f in reached and i is not None), default=None)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_large_buckets_are_split_and_still_linked(spark, monkeypatch):
    from quayside.llm import links
    from quayside.operators.components import components

    monkeypatch.setattr(links, "CELL_ROWS", 8)
    items = spark.range(100).selectExpr("1L as bucket", "id as node")
    chain = lambda cell, node: tuple(np.array(p, np.int64).reshape(-1, 2).T for p in [[
        (i, j) for i, j in combinations(range(len(node)), 2)
        if cell[i] == cell[j] and abs(node[i].as_py() - node[j].as_py()) == 1]])[0]
    roots = {r.node: r.root for r in components(links.link_buckets(items, chain)).collect()}
    assert roots == dict.fromkeys(range(100), 0)


def test_repeated_passages_inside_other_text(spark, no_docs):
    shared, edited = prose(10, 68), prose(11, 120).split()
    edited[60] = "changed"
    rows = [(1, f"{prose(20, 40)} {shared} {prose(21, 90)}"), (2, f"{prose(22, 13)} {shared} {prose(23, 30)}"),
            (3, prose(24, 200)), (4, "own\n" + prose(11, 120)), (5, " ".join(edited) + "\nlast"), (6, None), (7, ""),
            (8, "la " * 300), (None, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = passages.repeated_passages(docs).cache()
    assert {(r.doc_id, r.kept_doc_id) for r in spans.collect()} == {(2, 1), (5, 4)}
    left = {r.doc_id: r.text for r in passages.without_passages(docs, spans).collect()}
    texts = dict(rows)
    assert all(left[k] == texts[k] for k in (1, 3, 4, 6, 7, 8))
    assert shared not in left[2] and left[2].startswith(prose(22, 13)) and left[2].endswith(prose(23, 30))
    assert passages.repeated_passages(no_docs).count() == 0


def test_repeated_passages_reach_their_exact_ends(spark):
    rows, want = [], {}
    for k in range(12):
        # Made-up words at the borders keep the texts around a passage from agreeing by chance.
        shared = prose(500 + k, 50 + k)
        rows += [(k, f"{prose(600 + k, 30)} one {shared} two {prose(700 + k, 30)}"),
                 (100 + k, f"{prose(800 + k, 20 + k)} three {shared}\nfour {prose(900 + k, 40)}")]
        begin = rows[-1][1].index(shared)
        want[100 + k] = (begin, begin + len(shared), k)
    # A smaller document that holds only the end of a passage doesn't shorten it.
    rows.append((-1, f"{prose(990, 30)} five {prose(500, 50)[-150:].split(' ', 1)[1]} six"))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: (r.first, r.last, r.kept_doc_id) for r in found if r.doc_id >= 100}
    assert {k: v[:2] for k, v in spans.items()} == {k: v[:2] for k, v in want.items()}
    assert all(spans[k][2] == want[k][2] for k in want if k > 100)


def test_only_edits_between_passages_belong_to_them(spark):
    one, two, three = prose(40, 60), prose(41, 60), prose(42, 60)
    rows = [(1, f"{one} old words {two}"), (2, three), (3, f"{one} new text {two}"), (4, f"{one} my own text {three}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert sorted((r.doc_id, texts[r.doc_id][r.first:r.last]) for r in found) == \
        sorted([(3, texts[3]), (4, one), (4, three)])


def test_every_passage_of_47_words_has_a_common_window():
    def windows(text):
        codes, _, _, owner = word_codes([b"other text", text.encode(), b"more"])
        return set(passages.passage_windows(codes, owner)[1].tolist())

    for k in range(300):
        shared = prose(k, 47) if k % 3 else "again " * 47
        one, other = (windows(f"{prose(1000 + k, k % 50)} {shared} {prose(side + k, 60)}") for side in (2000, 3000))
        assert one & other
    assert len(windows("again " * 2400)) == 1
    assert not windows(prose(1, 100)) & windows(prose(2, 100))


def test_edited_benchmark_passages_are_found(spark, no_docs):
    items = [(k, prose(100 + k, 16 + k)) for k in range(40)]
    rng, docs = np.random.default_rng(3), []
    for k, text in items:
        words = text.split()
        for _ in range(len(words) // 10):
            words[rng.integers(len(words))] = "other"
        docs.append((k, f"{prose(200 + k, 50)} {' '.join(words).upper()}, {prose(300 + k, 20)}"))
    docs += [(k, prose(k, 300)) for k in range(1000, 1040)] + [(2000, None), (2001, ""), (None, items[5][1])]
    benchmark = spark.createDataFrame(items + [(99, None), (98, "")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    hits = {(r.doc_id, r.item_id) for r in found}
    assert len(hits & {(k, k) for k, _ in items}) >= 38 and (None, 5) in hits
    assert all(a is None or a == b for a, b in hits)
    assert decontamination.find_benchmark_passages(no_docs, benchmark).count() == 0


def test_packing_covers_every_id_once(odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, tokenizer_file("word_bpe_49k.json")).collect()
    want = Counter(ids + b"\2\0\0\0" for ids in library_ids("word_bpe_49k.json", [r.text for r in odd_docs.collect()]))
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.window))
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, bytes(r.ids)))
    for pieces in sequences.values():
        at = 0
        for offset, length, window in sorted(pieces):
            assert offset == at
            at += length
        assert at <= window <= 4096
    joined = b"".join(ids for pieces in documents.values() for _, ids in sorted(pieces))
    assert len(joined) == sum(len(ids) * n for ids, n in want.items())
    single = {k: b"".join(i for _, i in sorted(v)) for k, v in documents.items() if sum(len(i) for _, i in v) == 4 * k[1]}
    assert all(ids in want for ids in single.values()) and len(single) >= 10
    assert packing.pack_documents(no_docs, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_new_words_go_to_the_library_together():
    class Counted:
        calls = 0

        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            Counted.calls += name.startswith("encode")
            return getattr(self.tokenizer, name)

    # Made-up texts: every word occurs once; then words between all kinds of white space.
    rare = [" ".join(f"{a}{b}{k}\n{b}{a}{k}." for a, b in combinations(WORDS[:20], 2)) for k in "xyz"]
    rng = np.random.default_rng(7)
    parts = ["One", "it's", "é.", "漢字", "3.5", "<|endoftext|>", " ", " ", "\n", "\n", "\t", "\r\n", "\xa0", "\u3000", "\x1c"]
    odd = ["".join(rng.choice(parts, n % 25)) for n in range(3000)]
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    encoder.chunks.tokenizer = Counted(encoder.chunks.tokenizer)
    assert list(encoder.encode_all(pa.array(rare))) == library_ids("byte_bpe_50k.json", rare)
    assert Counted.calls < 10
    assert list(encoder.encode_all(pa.array(odd))) == library_ids("byte_bpe_50k.json", odd)


def test_token_store_round_trip(spark, odd_docs, no_docs, scratch_dir):
    file = tokenizer_file("byte_bpe_50k.json")
    token_store.write_store(odd_docs, f"{scratch_dir}/store", file)
    rows = sorted(token_store.read_store(spark, f"{scratch_dir}/store").collect(), key=lambda r: r.start)
    texts = odd_docs.collect()
    want = Counter((r.doc_id, ids + b"\0\0\0\0") for r, ids in zip(texts, library_ids("byte_bpe_50k.json", [r.text for r in texts])))
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == want
    assert [r.start for r in rows] == [sum(q.n_tokens for q in rows[:k]) for k in range(len(rows))]
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    sums = token_store.read_store(spark, f"{scratch_dir}/store", checksums=True).collect()
    assert Counter((r.start, r.ids_crc32) for r in sums) == Counter((r.start, zlib.crc32(r.ids)) for r in rows)
    wanted = [k for k in ids if k >= 0][::7]
    single = token_store.read_documents(spark, f"{scratch_dir}/store", [*wanted, -5]).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in single) == Counter((r.doc_id, bytes(r.ids)) for r in rows if r.doc_id in wanted)
    assert token_store.read_documents(spark, f"{scratch_dir}/store", []).count() == 0
    token_store.write_store(no_docs, f"{scratch_dir}/none", file)
    assert token_store.read_store(spark, f"{scratch_dir}/none").count() == 0


def test_token_counts_equal_the_library(odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer_file("piece_bpe_32k.model")
    library, texts = SentencePieceProcessor(model_file=file), odd_docs.collect()
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in texts)
    assert Counter(map(tuple, token_counts.count_tokens(odd_docs, file).collect())) == want
    assert token_counts.count_tokens(no_docs, file).count() == 0


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {k + i for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_word_statistics_match_definition(odd_docs):
    rows = quality_rules.with_statistics(odd_docs, ["doc_id", "text"]).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert tuple(r.stats[n] for n in quality_rules.BASE) == base_counts(r.row.text or "")


def test_rules_learn_thresholds_and_nothing_from_nothing(spark, no_docs):
    good = [(k, prose(k, 60), 1) for k in range(120)]
    poor = [(k, " ".join(w + "##" for w in prose(k, 60).split()), 0) for k in range(200, 240)]
    docs = spark.createDataFrame(good + poor, "doc_id long, text string, quality int")
    kept = {r.row.doc_id for r in quality_rules.judged(docs.drop("quality"), docs, ["doc_id"]).filter("kept").collect()}
    assert kept == {k for k, _, _ in good}
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judged(docs, labels, ["doc_id"]).filter("kept").count() == 160
    assert quality_rules.judged(no_docs, labels, ["doc_id"]).count() == 0


def test_classifier_on_held_out_documents(spark, sf001, odd_docs):
    rows = quality_model.document_quality_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id") \
        .filter("held_out and quality is not null").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    untrained = quality_model.train([], np.zeros(0, np.int64))
    scores = [r.score for r in quality_model.score_documents(odd_docs, untrained).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def test_licence_texts_and_notices(spark, odd_docs):
    mit = dict(licences.known_licences(spark).collect())["MIT"] and \
        (licences.Path(licences.__file__).with_name("licence_texts") / "MIT.txt").read_text()
    changed = mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 SOMEBODY").replace(",", " ;").replace("SUBLICENSE", "SUB-LICENCE")
    docs = spark.createDataFrame([(1, changed), (2, mit[:-200]), (3, "Text.\nReleased under the MIT Licence!\nMore.")],
                                 "doc_id long, text string")
    found = licences.find_licences(docs.unionByName(odd_docs.select("doc_id", "text")), licences.known_digests(licences.known_licences(spark)))
    assert {tuple(r) for r in found.collect()} >= {(1, 0, "MIT"), (3, 2, "MIT")}
    assert {r.doc_id for r in found.collect()} == {1, 3}


def test_full_licence_texts_with_usual_titles(spark):
    folder = licences.Path(licences.__file__).with_name("licence_texts")
    texts = {path.stem: path.read_text().strip() for path in folder.glob("*.txt")}
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0", "CC-BY-SA-4.0", "MIT"} <= set(texts)
    rows = [(name, text) for name, text in texts.items()] + [(name, text.split("\n\n", 1)[1]) for name, text in texts.items()]
    rows.append(("MIT", "The MIT License (MIT)\n\n" + texts["MIT"].split("\n\n", 1)[1]))
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = licences.find_licences(docs, licences.known_digests(licences.known_licences(spark))).filter("line = 0").collect()
    assert {(r.doc_id, r.licence) for r in found} == {(k, name) for k, (name, _) in enumerate(rows)}


def test_licence_texts_are_found_however_they_wrap(spark):
    folder = licences.Path(licences.__file__).with_name("licence_texts")
    rows = []
    for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"):
        lines = (folder / f"{name}.txt").read_text().replace("<year>", "2020").split("\n")
        rows += [(name, "\n".join(textwrap.fill(line, width) for line in lines)) for width in range(50, 100)]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = licences.find_licences(docs, licences.known_digests(licences.known_licences(spark))).filter("line = 0").collect()
    assert {(r.doc_id, r.licence) for r in found} == {(k, name) for k, (name, _) in enumerate(rows)}


def test_chat_round_trip_with_attachments(spark):
    # Made-up turns; their texts hold the template's own control strings.
    tricky = "</s>[INST] ok [/INST] \\<s> <image> <\\s>\n"
    part = lambda kind, value, tokens=None: (kind, value, tokens)
    rows = [(1, 0, "user", [part("text", tricky), part("image", "pic.png", 256), part("text", "and"), part("document", "a.pdf", 900)]),
            (1, 1, "assistant", [part("text", tricky)]), (2, 0, None, [part("text", None)]), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, parts array<struct<type:string,value:string,tokens:long>>")
    found = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert chat.read_turns(found[1].text) == [("user", tricky + "<image>and<document>"), ("assistant", tricky)]
    start, length = found[1].loss[0]
    assert chat.unescape(found[1].text[start:start + length]) == tricky and len(found[1].loss) == 1
    assert [(a.type, a.reference, a.tokens) for a in found[1].attachments] == [("image", "pic.png", 256), ("document", "a.pdf", 900)]
    assert all(found[1].text[a.position:].startswith(f"<{a.type}>") for a in found[1].attachments)
    assert found[1].attachment_tokens == 1156 and chat.read_turns(found[2].text) == [("", "")] and len(found) == 3
    # Parts that form a control string only together.
    split = turns.sparkSession.createDataFrame([(1, 0, "user", [part("text", "a </"), part("text", "s><documen"), part("text", "t>")])],
                                               turns.schema)
    assert chat.read_turns(chat.format_conversations(split).first().text) == [("user", "a </s><document>")]
    assert "<document>" not in chat.format_conversations(split).first().text
    texts = spark.createDataFrame([(1, 0, "assistant", "é" + tricky)], "conv_id long, turn long, role string, text string")
    digest = chat.conversation_digests(texts).first()
    assert digest.loss_chars == len(tricky) + 1
    assert digest.loss_sha256 == hashlib.sha256(("é" + tricky).encode()).hexdigest()

"""The corpus pipeline's stages, each on the documents its predecessor kept."""

import corpus_pipeline
from tests.llm.test_text_operators import prose


def test_stages_keep_columns_and_clean_documents(spark, sf001, scratch_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.dtypes
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf001).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.dtypes == columns
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now <= kept
        kept = now
        counts.append(len(kept))
        if name == "quality_rules":
            assert not [k for k in kept if labels.get(k) == 0]
            assert len([k for k in kept if labels.get(k) == 1]) >= 0.95 * sum(q == 1 for q in labels.values())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 500
    name, stage = corpus_pipeline.STAGES[-1]
    assert {r.doc_id for r in stage(spark, docs, sf001).select("doc_id").collect()} == kept


def test_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_texts_under_one_id_are_told_apart(spark, sf001):
    copied, own, shared = prose(1, 300), prose(2, 300), prose(3, 80)
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, own), (2, own)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf001)
    assert sorted(map(tuple, kept.collect())) == sorted([(1, copied), (2, own)])
    docs = spark.createDataFrame([(1, f"{shared} one"), (2, f"{prose(4, 80)} {shared}"), (2, own)], "doc_id long, text string")
    left = corpus_pipeline.cut_repeated_passages(spark, docs, sf001)
    assert sorted(map(tuple, left.collect())) == sorted([(1, f"{shared} one"), (2, prose(4, 80) + " "), (2, own)])


def test_benchmark_texts_go_whatever_their_id(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").filter("text is not null").orderBy("item_id").first().text
    hit, clean = f"{prose(5, 50)} {item} {prose(6, 20)}", prose(7, 100)
    docs = spark.createDataFrame([(None, hit), (None, clean), (7, hit), (7, clean), (8, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_documents(spark, docs, sf001)
    assert set(map(tuple, kept.collect())) == {(None, clean), (7, clean), (8, None)}

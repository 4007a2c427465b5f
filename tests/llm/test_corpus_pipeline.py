"""The corpus pipeline from stage to stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_copy_of_a_common_text_is_left(spark):
    rng = random.Random(9)  # invented word salad
    text = lambda: "\n".join(" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(20)) for _ in range(4))
    common, others = text(), [text() for _ in range(5)]
    rows = [(i, t, len(t)) for i, t in enumerate([*others, *[common] * 12])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    left = corpus_pipeline.without_shared_lines(spark, docs, "")
    left = corpus_pipeline.without_near_duplicates(spark, left, "")
    assert sorted(r["text"] for r in left.collect() if r["text"].strip()) == sorted([common, *others])


def test_all_stages_keep_clean_documents_and_their_columns(spark, docs, tmp_path):
    benchmark = spark.createDataFrame([(1, "no such words anywhere in these made up texts at all")], "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
        own = left.select("lines_left", "keep", "language", "cut").distinct().collect()
        assert [tuple(r) for r in own] == [("f", "k", "g", "c")], name
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "epoch"] and 0 < mixed.count()
    assert {r["doc_id"] for r in mixed.collect()} <= {r["doc_id"] for r in left.collect()}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language_id", "line_dedup", "near_duplicates", "decontamination", "source_mix"]

"""The corpus pipeline, from documents to piece ids."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import SCHEMA, edits, linked_texts, words


def test_pipeline(spark, docs, rows, tmp_path):
    passage = words(3, 300)
    spark.createDataFrame([(1, " ".join(passage.split(" ")[:40]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.withColumn("shard", docs.doc_id).write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Copies, near copies, the contaminated text and those without letters go.
    assert {0, 12, 15, 21, 45} <= set(kept)
    assert not {3, 6, 9, 30, 33, 36, 39} & set(kept)
    assert all(r.round_trip and r.lang for r in kept.values())
    assert kept[0].text == rows[0][1]


def test_text_without_spaces_outlives_a_shared_notice(spark):
    # Made-up texts that share a notice of three words; the third has nothing else.
    notice = "版权所有 请勿 转载"
    texts = [f"{notice}\n图书馆从下个月开始对所有人开放", f"{notice}\n昨天晚上我们在河边看见了很多鸟", notice]
    docs = spark.createDataFrame([(i, t, "zh", None, len(t)) for i, t in enumerate(texts)], SCHEMA)
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {0: texts[0], 1: texts[1].split("\n")[1]}


def test_lines_are_cut_from_the_right_one_of_two_texts_with_one_id(spark):
    # Made-up texts: the last two rows have the same doc_id, and only the first of them repeats lines.
    first = "the first line\nwhat stands second\nsomething else third\nat last the fourth"
    texts = [(1, first), (2, f"{first}\nits own words stay here"), (2, "a short text"), (2, None)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts], SCHEMA)
    left = {(r.doc_id, r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {(1, first, len(first)), (2, "its own words stay here", 23), (2, "a short text", 12), (2, None, 0)}


def test_one_of_each_group_is_kept_among_many_edits_of_one_text(spark):
    texts = edits(1500, changed=5)
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert kept == set(linked_texts(texts, width=5))


def test_pipeline_on_no_documents(spark, no_docs, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

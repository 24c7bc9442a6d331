"""Test each pipeline stage on the sample documents plus edge-case rows."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablefeed.llm.queries import table, trusted_ids
from tests.support import create_df, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_corpus_pipeline(spark, docs, sample_tables, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    shutil.copy(f"{sample_tables}/labels.parquet", data_dir)
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_filters_expected_rows(spark, sample_tables, tmp_path):
    docs = table(spark, sample_tables, "documents")
    labelled_df = docs.join(table(spark, sample_tables, "labels"), "doc_id").where(
        "quality = 1 AND lang = 'en'"
    )
    clean_doc = labelled_df.orderBy(F.desc("n_chars"), "doc_id").first()
    # Synthetic texts: three with no detectable language, one low-quality, two duplicates, and one with no label or source.
    reversed_words = " ".join(reversed(clean_doc.text.split()))
    extra_texts = [
        None,
        "12345",
        "你好 " * 9,
        "the " * 200,
        clean_doc.text,
        f"{clean_doc.text} the end",
        reversed_words,
    ]
    edge_case_df = create_df(
        spark,
        SCHEMA,
        [
            (9000 + index, text, None, None, None)
            for index, text in enumerate(extra_texts)
        ],
    )
    docs = docs.union(edge_case_df).withColumn("score", F.lit("own"))
    outputs = run_corpus_pipeline(spark, docs, sample_tables, tmp_path)

    ids = {
        name: {doc_id for (doc_id,) in collect_sorted(df, "doc_id")}
        for name, df in outputs.items()
    }
    assert ids["language"] == {
        doc_id for (doc_id,) in collect_sorted(docs, "doc_id")
    } - {9000, 9001, 9002}
    assert ids["quality"] & {9003, 9004, 9005, 9006} == {9004, 9005, 9006}
    assert ids["near_duplicates"] & {9004, 9005, 9006} == {9006}
    assert (
        ids["language"]
        > ids["quality"]
        > ids["near_duplicates"]
        > ids["mix"]
        == ids["tokens"]
    )
    assert all(
        df.dtypes == docs.dtypes for name, df in outputs.items() if name != "tokens"
    )
    assert collect_sorted(
        outputs["language"].where("doc_id = 9006"), "lang", "score"
    ) == [("en", "own")]
    assert collect_sorted(outputs["tokens"].select("round_trips").distinct()) == [
        (True,)
    ]

    word_counts = dict(
        outputs["mix"]
        .groupBy("lang")
        .agg(F.sum(F.size(F.split("text", r"\s+"))))
        .collect()
    )
    assert word_counts["en"] / sum(word_counts.values()) == pytest.approx(0.5, abs=0.12)


def test_all_stages_handle_empty_table(spark, sample_tables, tmp_path):
    outputs = run_corpus_pipeline(
        spark, create_df(spark, SCHEMA, []), sample_tables, tmp_path
    )
    assert [df.count() for df in outputs.values()] == [0] * 5


def test_all_stages_handle_duplicates_null_ids_long_text_and_extra_columns(
    spark, sample_tables
):
    docs = table(spark, sample_tables, "documents").select("doc_id", "text", "lang")
    clean_rows = collect_sorted(
        docs.join(trusted_ids(spark, sample_tables), "doc_id").where("lang = 'de'"),
        "text",
    )
    # Both texts are synthetic, sampled from the words of the trusted German documents.
    words = " ".join(text for (text,) in clean_rows).split()
    rng = random.Random(0)
    short_text, long_text = (
        " ".join(rng.choices(words, k=count)) for count in (300, 200_000)
    )
    edge_case_df = create_df(
        spark,
        "doc_id long, text string",
        [(9000, short_text), (9000, short_text), (None, short_text), (9001, long_text)],
    )
    docs = docs.union(edge_case_df.withColumn("lang", F.lit("de"))).withColumn(
        "meta.url", F.lit("own")
    )
    expected = {
        "language": [None, 9000, 9000, 9001],
        "quality": [9000, 9000, 9001],
        "near_duplicates": [None, 9000, 9001],
        "tokens": [None, 9000, 9000, 9001],
    }
    for name, run_stage in corpus_pipeline.STAGES:
        rows = collect_sorted(
            run_stage(spark, docs, sample_tables), "doc_id", "`meta.url`"
        )
        ids = [doc_id for doc_id, _ in rows if doc_id is None or doc_id >= 9000]
        assert {url for _, url in rows} == {"own"}
        assert (
            ids == expected[name]
            if name in expected
            else None not in ids and ids.count(9000) % 2 == 0
        )

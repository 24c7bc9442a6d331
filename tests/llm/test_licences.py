"""Test the licence scan against brute-force search. All texts, including notices and their owners, are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tablefeed.llm import queries
from tablefeed.llm.licences import (
    NoticeTemplate,
    compute_idf,
    distinct_labels,
    scan_licences,
    extract_words,
)
from tablefeed.llm.notices import NOTICES
from tablefeed.llm.statements import BASE_LICENCE_POSITIONS_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    collect_sorted,
)


def labels(spark, texts, templates=NOTICES, **scan_options):
    scanned_df = scan_licences(documents(spark, texts), templates, **scan_options)
    return [
        doc_labels
        for _, doc_labels in collect_sorted(
            scanned_df.select("doc_id", distinct_labels(F.col("notices")))
        )
    ]


def test_index_finds_all_phrase_occurrences_including_overlaps(spark):
    rng = random.Random(0)
    texts = [rng.choices("abcd", [9, 4, 2, 1], k=rng.randint(0, 60)) for _ in range(80)]
    phrases = [list(phrase) for phrase in ("d", "aa", "aba", "abab", "cab", "aba")]
    templates = [NoticeTemplate("any", f"[{' '.join(phrase)}]") for phrase in phrases]
    scanned_df = scan_licences(documents(spark, map(" ".join, texts)), templates)
    for words, (_, notices) in zip(
        texts, collect_sorted(scanned_df, "doc_id", "notices"), strict=True
    ):
        matches = [
            (pos, i)
            for pos in range(len(words))
            for i, phrase in enumerate(phrases)
            if words[pos : pos + len(phrase)] == phrase
        ]
        assert [
            (notice["start"], notice["template"], notice["score"]) for notice in notices
        ] == [(*match, 1) for match in matches]


def test_each_standard_notice_embedded_in_text_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text('ka', 30, 0)}\n{notice.wording.upper()}\n{generate_text('ol', 30, 0)}"
        for notice in NOTICES
    ]
    assert labels(spark, [*texts, generate_text("ka", 99, 1)]) == [
        *([notice.label] for notice in NOTICES),
        [],
    ]


def test_key_phrases_are_required_and_other_words_may_vary(spark):
    template = NoticeTemplate(
        "own", "[you may copy] this fine old work by its author [without any fee]"
    )
    expected_by_text = {
        "You may copy this fine old work by Ada B. Example, its author, without any fee": [
            "own"
        ],
        "you may copy this old work by its author without any fee": ["own"],
        "you may not copy this fine old work by its author without any fee": [],
        "you may copy this fine old work by its author for a fee": [],
        "you may copy nothing at all and we say so without any fee": [],
        f"you may copy this fine old work by its author {'and so on ' * 4} without any fee": [],
    }
    assert labels(spark, expected_by_text, [template]) == list(
        expected_by_text.values()
    )


def test_idf_uses_document_frequency_not_term_frequency(spark):
    docs = documents(spark, ["MIT mit the", "the", None])
    expected = {
        "mit": 1 + math.log(2),
        "the": 1 + math.log(4 / 3),
        "gnu": 1 + math.log(4),
    }
    assert compute_idf(
        docs, extract_words(F.col("text")), set(expected)
    ) == pytest.approx(expected)


def test_scan_handles_duplicate_and_null_ids_and_column_name_collisions(spark):
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(1, "cc by nc"), (1, "cc by nc"), (None, "x CC-BY-NC"), (2, None)],
    )
    docs = docs.withColumns(
        {name: F.lit("own") for name in ("N_Words", "notices", "word", "meta.url")}
    )
    scanned_df = scan_licences(docs, NOTICES)
    assert scanned_df.columns == [
        "doc_id",
        "text",
        "word",
        "meta.url",
        "n_words",
        "notices",
    ]
    assert collect_sorted(scanned_df, "n_words", "notices.start") == [
        (0, []),
        (3, [0]),
        (3, [0]),
        (4, [1]),
    ]
    assert collect_sorted(scan_licences(docs.limit(0), NOTICES)) == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(docs, [NoticeTemplate("own", "nothing is [] marked")])


def test_query_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, sample_tables, tmp_path
):
    tricky_texts = [
        "under the M\u0130T license",
        "cc by nc\xe9",
        "cc_by\nnc cc by",
        "Apache License, Version 2.0",
        "nc",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tricky_texts,
        f"{generate_long_text()} under the MIT license",
        "CC BY-NC " * 50_000,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (str(tmp_path), sample_tables):
        findings_df = queries.licence_findings(spark, data_dir)
        assert (
            assert_matches_sql(
                findings_df.drop("labels", "score"),
                BASE_LICENCE_POSITIONS_SQL,
                data_dir,
            )
            > 0
        )
    assert not any(
        node in get_physical_plan(findings_df)
        for node in ("Exchange", "Python", "Arrow")
    )
    for base_labels, all_labels, score in collect_sorted(
        findings_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *all_labels.split(",")} and (
            score >= 0.6 if all_labels else score == 0
        )

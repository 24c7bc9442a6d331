"""Test language profiles against reference n-gram counts, and their accuracy on held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablefeed.llm import queries, tallies
from tablefeed.llm.language import train_profiles, with_language
from tests.llm.corpora import LANGUAGES, documents, generate_long_text, generate_text
from tests.support import create_df, collect_sorted

LABELLED_TEXTS = [
    (generate_text(lang, 60, seed).title() + ", 42!", lang)
    for lang in LANGUAGES
    for seed in range(8)
]


def count_ngrams(text):
    """Count character n-grams, with keys ordered by length and then by first occurrence."""
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    grams = (
        word[start : start + n]
        for n in range(1, 5)
        for word in words
        for start in range(len(word) - n + 1)
    )
    return Counter(gram for gram in grams if gram != " ")


def key_of(gram):
    return int.from_bytes(gram.encode("utf-16-be"), signed=len(gram) == 4)


@pytest.fixture(scope="module")
def profiles(spark):
    edge_case_rows = [(None, "ka"), ("no language", None), ("123", "digits")]
    return train_profiles(
        create_df(
            spark, "text string, lang string", [*LABELLED_TEXTS, *edge_case_rows]
        ).repartition(3),
        size=150,
    )


def test_profile_contains_most_frequent_ngrams_per_language(profiles):
    assert list(profiles.ngrams) == LANGUAGES
    for lang in LANGUAGES:
        counts = count_ngrams(
            " ".join(text for text, label in LABELLED_TEXTS if label == lang)
        )
        ranked = sorted(counts, key=lambda gram: (-counts[gram], key_of(gram)))[:150]
        assert profiles.ngrams[lang].tolist() == list(map(key_of, ranked))


def test_aggregator_preserves_counts_when_flushing_at_capacity(monkeypatch):
    monkeypatch.setattr(tallies, "TALLY_KEYS", 4)
    aggregator = tallies.CountAggregator(["key"])
    totals = Counter()
    emitted_batches = [
        batch
        for step in range(20)
        for batch in aggregator.add({"key": [step, step // 2, 0], "count": [1, 1, 1]})
    ]
    assert emitted_batches
    for batch in [*emitted_batches, *aggregator.flush()]:
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert totals == Counter(key for step in range(20) for key in (step, step // 2, 0))


def test_score_is_derived_from_out_of_place_distance(spark, profiles):
    texts = [
        generate_text(lang, num_words, 99)
        for lang in LANGUAGES
        for num_words in (3, 200)
    ]
    expected = []
    for index, text in enumerate(texts):
        ranked = [key_of(gram) for gram, _ in count_ngrams(text).most_common(40)]
        distances = {
            lang: sum(
                abs(keys.index(key) - rank) if key in keys else 150
                for rank, key in enumerate(ranked)
            )
            for lang, keys in (
                (lang, profile.tolist()) for lang, profile in profiles.ngrams.items()
            )
        }
        best_lang = min(distances, key=distances.get)
        assert best_lang == LANGUAGES[index // 2]
        expected.append(
            (index, best_lang, 1 - distances[best_lang] / (150 * len(ranked)))
        )
    assert (
        collect_sorted(
            with_language(documents(spark, texts), profiles, 40),
            "doc_id",
            "lang_pred",
            "score",
        )
        == expected
    )


def test_handles_non_alphabetic_text_unseen_scripts_and_long_text(spark, profiles):
    texts = [
        None,
        "",
        "12 + 3 = ½ \U0001f600",
        "你好 \U00020000",
        "ka " * 2000 + generate_long_text(),
    ]
    docs = documents(spark, texts).withColumn("score", F.lit("earlier"))
    result = collect_sorted(
        with_language(docs.union(docs), profiles), "doc_id", "lang_pred", "score"
    )
    assert result[::2] == result[1::2]
    assert [row[1:] for row in result[:8:2]] == [("und", 0.0)] * 3 + [("ka", 0.0)]
    assert result[-1][1] == "ol"


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = train_profiles(create_df(spark, "text string, lang string", []))
    assert collect_sorted(
        with_language(documents(spark, ["words"]), empty_profiles), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert collect_sorted(with_language(documents(spark, []), empty_profiles)) == []


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    ground_truth_df = queries.table(spark, sample_tables, "documents")
    rows = (
        queries.predicted_languages(spark, sample_tables)
        .join(ground_truth_df, "doc_id")
        .where("held_out")
        .collect()
    )
    assert len(rows) > 50 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows)

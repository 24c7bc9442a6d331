"""Test that fitted sampling rates meet their targets under soft domain assignments and rate bounds."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablefeed.llm import queries
from tablefeed.llm.domains import (
    NUM_FEATURES,
    SMOOTHING,
    train_classifier,
    with_posteriors,
)
from tablefeed.llm.mixing import apply_mix, fit_mix
from tests.llm.corpora import LANGUAGES, documents, generate_long_text, generate_text
from tests.support import create_df, collect_sorted

# The corpus is skewed towards one language, and the shortest texts mix two languages.
TEXTS = [
    *(generate_text("ka", 50, seed) for seed in range(600)),
    *(generate_text(lang, 40, seed) for lang in ("ol", "zu") for seed in range(150)),
    *(
        f"{generate_text('ka', 2, seed)} {generate_text('ol', 2, seed)}"
        for seed in range(300)
    ),
]


@pytest.fixture(scope="module")
def classifier(spark):
    labelled_rows = [
        (generate_text(lang, 200, 1000 + seed), lang)
        for lang in LANGUAGES
        for seed in range(10)
    ]
    edge_case_rows = [
        (None, "ka"),
        ("text", None),
        ("text", "unwanted"),
        ("", "silent"),
    ]
    return train_classifier(
        create_df(
            spark, "text string, domain string", [*labelled_rows, *edge_case_rows]
        ),
        [*LANGUAGES, "silent"],
    )


def get_totals_and_rates(mix, column):
    rows = mix.rates.collect()
    return sum(row[column] * row.tokens * np.array(row.posteriors) for row in rows), [
        row.rate for row in rows
    ]


def test_posteriors_identify_domain_and_are_soft_for_mixed_texts(spark, classifier):
    assert classifier.domains == LANGUAGES
    texts = [*(generate_text(lang, 30, 7) for lang in LANGUAGES), "ka ol", None]
    rows = collect_sorted(
        with_posteriors(documents(spark, texts), classifier),
        "doc_id",
        "tokens",
        "posteriors",
    )
    assert [row[1] for row in rows] == [30, 30, 30, 2, 0]
    expected = np.array([*np.eye(3), [0.5, 0.5, 0], [1 / 3] * 3])
    assert np.abs(np.array([row[2] for row in rows]) - expected).max() < 0.15


def test_expected_and_sampled_totals_match_targets(spark, classifier):
    docs = documents(spark, TEXTS)
    mix = fit_mix(
        docs,
        classifier,
        {"ka": 2, "ol": 5, "zu": 3, "absent": 7},
        budget=40_000,
        tolerance=1e-4,
    )
    assert mix.targets == pytest.approx({"ka": 8000, "ol": 20_000, "zu": 12_000})
    expected, rates = get_totals_and_rates(mix, "rate")
    assert expected.tolist() == pytest.approx(list(mix.expected.values()))
    assert expected.tolist() == pytest.approx(list(mix.targets.values()), abs=4)
    assert 0 <= min(rates) < 0.3 and 2 < max(rates) <= 4
    assert get_totals_and_rates(mix, "copies")[0].tolist() == pytest.approx(
        expected.tolist(), rel=0.15
    )
    assert collect_sorted(apply_mix(docs, mix).groupBy("doc_id").count()) == [
        row for row in collect_sorted(mix.rates, "doc_id", "copies") if row[1]
    ]


def test_infeasible_targets_yield_nearest_feasible_totals(spark, classifier):
    mix = fit_mix(
        documents(spark, TEXTS[:900]),
        classifier,
        {"ka": 1, "zu": 1},
        budget=30_000,
        max_rate=1,
    )
    assert mix.expected == pytest.approx({"ka": 15_000, "ol": 0, "zu": 6000}, abs=60)
    assert mix.shortfalls == pytest.approx({"zu": 9000}, abs=60) and mix.has_converged


def test_mix_is_robust_to_single_outlier_and_reports_shortfalls(
    spark, classifier, caplog
):
    mixes = [
        fit_mix(documents(spark, TEXTS[:size]), classifier, dict.fromkeys(LANGUAGES, 1))
        for size in (600, 601)
    ]
    assert [
        mix.rates.agg(F.sum("copies")).first()[0] for mix in mixes
    ] == pytest.approx([600, 600], abs=6)
    assert mixes[1].expected == pytest.approx(
        {"ka": 29_880, "ol": 160, "zu": 0}, abs=31
    )
    assert (
        mixes[1].shortfalls == pytest.approx({"ol": 9853, "zu": 10_013}, abs=31)
        and "tokens of ol" in caplog.text
    )


def test_corpus_already_on_target_is_not_resampled(spark, classifier):
    mix = fit_mix(
        documents(spark, TEXTS[:900]), classifier, {"ka": 5, "ol": 1, "zu": 1}
    )
    assert (collect_sorted(mix.rates, "rate", "copies"), mix.shortfalls) == (
        [(1, 1)] * 900,
        {},
    )


def test_fit_reports_non_convergence_at_max_steps(spark, classifier, caplog):
    mix = fit_mix(
        documents(spark, TEXTS[900:]), classifier, {"ka": 1, "ol": 9}, max_steps=1
    )
    assert not mix.has_converged and "still moving" in caplog.text


def test_tokens_column_overrides_word_counts(spark, classifier):
    rows = [(0, TEXTS[0], 300), (1, TEXTS[600], 100), (2, TEXTS[1], None)]
    docs = create_df(spark, "doc_id long, text string, n int", rows)
    mix = fit_mix(docs, classifier, {"ka": 1, "ol": 1}, tokens_column="n")
    assert dict(collect_sorted(mix.rates, "tokens", "rate")) == pytest.approx(
        {0: 0, 100: 2, 300: 2 / 3}, abs=0.01
    )


def test_handles_edge_case_rows_and_empty_tables(spark, classifier):
    rows = [
        (1, None),
        (2, " "),
        (3, "ka ki"),
        (3, "ka ki"),
        (4, generate_long_text()),
        (None, "ka"),
    ]
    docs = create_df(spark, "doc_id long, text string", rows)
    docs = docs.withColumns(
        dict.fromkeys(["copies", "tokens", "meta.url"], F.lit("own"))
    )
    mix = fit_mix(docs, classifier, {"unknown": 1})
    assert collect_sorted(mix.rates, "doc_id", "tokens", "domain", "copies") == [
        (1, 0, None, 0),
        (2, 0, None, 0),
        (3, 4, "ka", 1),
        (4, 520_002, "ol", 1),
    ]
    assert collect_sorted(apply_mix(docs, mix), "doc_id", "copies") == [
        (3, "own"),
        (3, "own"),
        (4, "own"),
    ]
    assert collect_sorted(fit_mix(docs.limit(0), classifier, {"ka": 1}).rates) == []
    untrained = train_classifier(
        create_df(spark, "text string, domain string", []), LANGUAGES
    )
    assert collect_sorted(
        fit_mix(documents(spark, ["ka"]), untrained, {"ka": 1}).rates, "domain", "rate"
    ) == [(None, 1.0)]


def test_query_token_shares_by_true_language_match_mix_weights(spark, sample_tables):
    rates_df = queries.mixing_rates(spark, sample_tables).join(
        queries.table(spark, sample_tables, "documents"), "doc_id"
    )
    tokens_by_lang = dict(
        rates_df.groupBy("lang").agg(F.sum(F.col("rate") * F.col("tokens"))).collect()
    )
    shares = {
        lang: count / sum(tokens_by_lang.values())
        for lang, count in tokens_by_lang.items()
    }
    assert shares == pytest.approx(queries.MIX_WEIGHTS, abs=0.03)


def test_query_matches_reference_classifier_and_dense_solver(spark, sample_tables):
    docs = collect_sorted(
        queries.table(spark, sample_tables, "documents"), "doc_id", "lang", "text"
    )
    trusted_ids = set(collect_sorted(queries.trusted_ids(spark, sample_tables)))
    domains = sorted(queries.MIX_WEIGHTS)
    features = np.zeros((len(docs), NUM_FEATURES))
    for row, (_, _, text) in zip(features, docs):
        for word, count in Counter(text.encode().lower().split()).items():
            row[xxhash.xxh3_64_intdigest(word) % NUM_FEATURES] += count
    counts = (
        np.array(
            [
                [
                    (doc_id,) in trusted_ids and lang == domain
                    for doc_id, lang, _ in docs
                ]
                for domain in domains
            ]
        )
        @ features
    )
    likelihoods = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
    tokens = features.sum(axis=1)
    logits = (
        np.log(counts.sum(axis=1))
        + features @ np.log(likelihoods).T / np.sqrt(tokens)[:, None]
    )
    posteriors = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    # No rate bound is active here, so the solution minimises token-weighted squared distance from 1 subject to the targets.
    domain_tokens = posteriors.T * tokens
    targets = tokens.sum() * np.array(
        [queries.MIX_WEIGHTS[domain] for domain in domains]
    )
    rates = 1 + posteriors @ np.linalg.solve(
        domain_tokens @ posteriors, targets - domain_tokens.sum(axis=1)
    )
    _, *actual = zip(
        *collect_sorted(
            queries.mixing_rates(spark, sample_tables),
            "doc_id",
            "tokens",
            "posteriors",
            "rate",
        )
    )
    assert list(actual[0]) == tokens.tolist() and np.array(actual[1]) == pytest.approx(
        posteriors, abs=1e-9
    )
    assert list(actual[2]) == pytest.approx(rates.tolist(), abs=0.02)

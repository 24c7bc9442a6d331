"""Test the Kneser-Ney model against a textbook reference implementation, and the quality filter against labels."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tablefeed.llm import kneser_ney, queries
from tablefeed.llm.kneser_ney import BEGIN, END, FALLBACK_DISCOUNTS, KneserNeyModel
from tablefeed.llm.quality import assess_quality
from tests.llm.corpora import (
    NO_BROADCAST_OR_COALESCE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
)
from tests.support import configured, create_df, collect_sorted

TRUSTED_TEXTS = [
    generate_text(lang, 25, seed) for lang in ("ka", "zu") for seed in range(6)
] + EDGE_CASE_TEXTS


def extract_ngrams(text, order):
    padded = bytes([BEGIN] * (order - 1)) + text.encode() + bytes([END])
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def build_reference_model(texts, order):
    counts = {
        order: Counter(
            gram
            for text in texts
            if text is not None
            for gram in extract_ngrams(text, order)
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    discounts = {}
    for n, gram_counts in counts.items():
        t = Counter(gram_counts.values())
        estimates = [
            k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
            for k in (1, 2, 3)
            if t[k] and t[k + 1]
        ]
        discounts[n] = [
            0,
            *(
                estimates
                if len(estimates) == 3 and min(estimates) > 0
                else FALLBACK_DISCOUNTS
            ),
        ]

    counts_by_context = defaultdict(list)
    for gram, count in (
        entry for gram_counts in counts.values() for entry in gram_counts.items()
    ):
        counts_by_context[gram[:-1]].append(count)

    @cache
    def probability(gram):
        if not gram:
            return 1 / 256
        gram_counts = counts[len(gram)]
        discount = discounts[len(gram)]
        successor_counts = counts_by_context[gram[:-1]]
        if not successor_counts:
            return probability(gram[1:])
        backoff_mass = sum(discount[min(count, 3)] for count in successor_counts)
        return (
            gram_counts[gram]
            - discount[min(gram_counts[gram], 3)]
            + backoff_mass * probability(gram[1:])
        ) / sum(successor_counts)

    return probability


@pytest.mark.parametrize("order", [1, 3, 7])
def test_perplexities_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_FEWEST_FREQUENT", 2)
    texts = [
        generate_text("ka", 30, 100),
        generate_text("ol", 10, 100),
        TRUSTED_TEXTS[0],
        "kami " * 40,
        *EDGE_CASE_TEXTS,
    ]
    probability = build_reference_model(TRUSTED_TEXTS, order)
    log_probs = {
        i: [math.log(probability(g)) for g in extract_ngrams(t, order)]
        for i, t in enumerate(texts)
        if t is not None
    }
    with configured(spark, NO_BROADCAST_OR_COALESCE_CONF):
        perplexities_df = KneserNeyModel.train(
            documents(spark, TRUSTED_TEXTS), order
        ).perplexities(documents(spark, texts))
        assert dict(collect_sorted(perplexities_df)) == pytest.approx(
            {i: math.exp(-sum(values) / len(values)) for i, values in log_probs.items()}
        )


def test_conditional_probabilities_sum_to_one(spark):
    contexts = [b"ka", b"a ", b"qa", b"??", bytes([BEGIN, BEGIN])]
    grams = [
        (int.from_bytes(context + bytes([next_byte]), "little"),)
        for context in contexts
        for next_byte in range(256)
    ]
    probabilities_df = KneserNeyModel.train(
        documents(spark, TRUSTED_TEXTS), 3
    ).probabilities(create_df(spark, "gram long", grams))
    sums_df = probabilities_df.groupBy(F.col("gram") % 2**16).agg(
        F.sum("probability").alias("sum")
    )
    assert collect_sorted(sums_df, "sum") == [pytest.approx((1,))] * len(contexts)


def test_rejects_low_quality_text_and_keeps_good_text_in_edge_case_rows(spark):
    good = [
        (generate_text(lang, 80, seed), lang)
        for lang in ("ka", "ol")
        for seed in range(60)
    ]
    unlabelled = [
        (generate_text("ka", 80, 500), None),
        (generate_text("ol", 80, 500), "unseen"),
        (generate_long_text(), "ol"),
    ]
    low_quality = [
        ("kami " * 80, "ka"),
        (generate_text("ka", 80, 1).upper(), "ka"),
        (generate_text("ol", 80, 1).replace(" ", "%% "), None),
    ]
    rows = [
        (index, *row)
        for index, row in enumerate(
            [*good, *unlabelled, *low_quality, ("", "ka"), (None, "ka")]
        )
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, lang string",
        [*rows, rows[0], (None, "ka", "ka")],
    )
    trusted_df = create_df(
        spark, "doc_id long", [(index,) for index in [*range(len(good)), 0, None, 9999]]
    )
    assessed = collect_sorted(
        assess_quality(docs.withColumn("kept", F.lit("other")), trusted_df),
        "doc_id",
        "kept",
        "perplexity",
    )
    assert [row[:2] for row in assessed] == [
        (index, index < len(good) + len(unlabelled)) for index in range(len(rows))
    ]
    assert assessed[-1][2] is None


def test_no_perplexity_threshold_without_trusted_documents(spark):
    docs = documents(spark, ["a text", None]).withColumn("lang", F.lit("ka"))
    empty_trusted_df = create_df(spark, "doc_id long", [])
    assert collect_sorted(assess_quality(docs, empty_trusted_df, order=2)) == [
        (0, "ka", pytest.approx(256), None, True, 0, True),
        (1, "ka", None, None, False, 0, False),
    ]
    assert (
        collect_sorted(assess_quality(docs.limit(0), empty_trusted_df, order=2)) == []
    )


def test_query_matches_reference_perplexities_exact_quantiles_and_labels(
    spark, sample_tables
):
    docs, labels = (
        queries.table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    texts_df = docs.select(
        "doc_id", "text", F.pmod(F.xxhash64("text"), F.lit(2)).alias("fold")
    )
    ground_truth_df = texts_df.join(labels, "doc_id", "left")
    rows = (
        queries.quality_decisions(spark, sample_tables)
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    trusted_rows = [row for row in rows if (row.quality, row.toxic) == (1, 0)]
    models = [
        build_reference_model([row.text for row in trusted_rows if row.fold != fold], 5)
        for fold in range(2)
    ]
    for row in rows:
        log_probs = [
            math.log(models[row.fold](gram)) for gram in extract_ngrams(row.text, 5)
        ]
        words = row.text.encode().lower().split()
        lang_perplexities = sorted(
            other.perplexity for other in trusted_rows if other.lang == row.lang
        )
        assert row.perplexity == pytest.approx(
            math.exp(-sum(log_probs) / len(log_probs))
        )
        assert (
            row.limit
            == 1.5 * lang_perplexities[-(-99 * len(lang_perplexities) // 100) - 1]
        )
        assert row.repetition == sum(
            word == previous for word, previous in zip(words[1:], words)
        ) / len(words)
    assert len({row.limit for row in rows}) == len({row.lang for row in rows})
    assert not any(row.kept for row in rows if row.quality == 0)
    assert sum(row.kept for row in rows if row.quality) >= 0.95 * sum(
        row.quality or 0 for row in rows
    )


def test_filter_predicts_held_out_labels(spark, sample_tables):
    # Smaller scale factors have too few low-quality documents to measure a 5% rate.
    data_dir = sample_tables.replace("sf0.001", "sf0.1")
    docs, labels = (
        queries.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    assessed_df = assess_quality(
        docs, labels.where("quality = 1 AND toxic = 0 AND doc_id % 2 = 0")
    )
    held_out_df = assessed_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.05

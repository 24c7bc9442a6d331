"""Quality filter that rejects documents with high perplexity under a language model trained on trusted text.

The perplexity of good text varies by language, so each language's threshold is derived from a high quantile
of its trusted documents' perplexities. Unlike a corpus-wide quantile, this does not depend on the proportion
of low-quality documents.

The models are cross-fitted. Texts are hashed into two folds, one model is trained on each fold's trusted
texts, and every document is scored by the other fold's model. No text is therefore scored by a model trained
on it or an exact duplicate, and every trusted document contributes to its language's quantile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.frames import join_by_id, make_text_udf, select_texts
from tablefeed.llm.kneser_ney import KneserNeyModel
from tablefeed.llm.words import word_hashes
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.numbering import number_within_groups
from tablefeed.plans.staging import pin


def assess_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 5,
    quantile: float = 0.99,
    tolerance: float = 1.5,
    max_repetition: float = 0.25,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Score documents by perplexity and word repetition, and flag those that pass the filter.

    Returns one row per id with ``doc_id``, ``lang``, ``perplexity``, ``limit``, ``is_fluent``, ``repetition``
    and ``kept``.

    ``trusted_ids`` lists known-good documents in ``id_column``. A language's ``limit`` is ``tolerance`` times the
    exact perplexity quantile of its trusted documents, with no minimum sample size. Null languages and languages
    without trusted text fall back to the limit across all languages. With no trusted text at all, no limit
    applies. A document is fluent if its perplexity is within the limit. N-gram models do not penalise a single
    repeated word, so ``repetition`` measures the fraction of words equal to the previous word. A fluent document
    is kept unless this exceeds ``max_repetition``.

    Null and empty texts are never fluent, and null texts have null perplexity. Texts are scored without
    truncation. Rows with the same id are scored together, using their first language in sort order and their
    maximum repetition. Rows with a null id are dropped and other columns are ignored. Empty input produces no rows.
    """
    if not 0 < quantile <= 1 or tolerance <= 0:
        raise ValueError(
            "quantile must be above 0 and at most 1, and tolerance positive"
        )
    texts = select_texts(
        docs, id_column, text_column, F.col(lang_column).cast("string").alias("lang")
    )
    trusted_ids = trusted_ids.select(
        F.col(id_column).cast("long").alias("doc_id")
    ).distinct()
    fold = F.pmod(F.xxhash64("text"), F.lit(2))
    models = KneserNeyModel.train(
        join_by_id(texts, trusted_ids), order, model=fold, models=2
    )

    repetition = make_text_udf(_repetition_ratio, "double")(F.col("text")).alias(
        "repetition"
    )
    has_text = F.coalesce(F.col("text") != "", F.lit(False)).alias("has_text")
    doc_stats = texts.select("doc_id", "lang", has_text, repetition).groupBy("doc_id")
    doc_stats = doc_stats.agg(
        F.min("lang").alias("lang"),
        *(F.max(name).alias(name) for name in ("has_text", "repetition")),
    )
    scored = pin(
        doc_stats.join(models.perplexities(texts, model=1 - fold), "doc_id", "left")
    )
    quantiles = pin(
        _perplexity_quantiles(
            scored.where("has_text").join(trusted_ids, "doc_id", "left_semi"), quantile
        )
    )
    overall_quantile = quantiles.where("is_overall").agg(F.max("quantile")).first()[0]

    limit = tolerance * F.coalesce("quantile", F.lit(overall_quantile).cast("double"))
    is_fluent = F.col("has_text") & F.coalesce(
        F.col("perplexity") <= limit, F.lit(True)
    )
    passes_filter = (is_fluent & (F.col("repetition") <= max_repetition)).alias("kept")
    return lookup_join(
        scored, quantiles.where(~F.col("is_overall")), ["lang"], "doc_id", "left"
    ).select(
        "doc_id",
        "lang",
        "perplexity",
        limit.alias("limit"),
        is_fluent.alias("is_fluent"),
        "repetition",
        passes_filter,
    )


def _perplexity_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return the exact (nearest-rank) perplexity quantile for each language and across all languages."""
    per_language = scored.where(F.col("lang").isNotNull()).select(
        F.lit(False).alias("is_overall"), "lang", "perplexity"
    )
    combined = per_language.union(scored.select(F.lit(True), F.lit(""), "perplexity"))
    ranked = number_within_groups(
        combined, ["is_overall", "lang"], ["perplexity"], "rank"
    )
    target_rank = F.ceil(F.lit(quantile).cast("decimal(16,15)") * F.col("group_size"))
    return ranked.where(F.col("rank") == target_rank).select(
        "is_overall", "lang", F.col("perplexity").alias("quantile")
    )


def _repetition_ratio(texts: pa.Array) -> pa.Array:
    words = word_hashes(texts)
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[words.offsets[:-1][words.lengths > 0]] = False
    return pa.array(words.sums(is_repeat) / np.maximum(words.lengths, 1))

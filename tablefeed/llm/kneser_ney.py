"""Interpolated modified Kneser-Ney model over byte n-grams (Chen and Goodman, 1998), stored as a DataFrame.

Bytes need no vocabulary or tokenization, so one model works for any language and script.
The counts stay in Spark. To score a corpus, its distinct n-grams are joined with the counts and
interpolated order by order, and the log probabilities are then summed per document.

Each n-gram is packed into a little-endian long, so ``gram >> 8`` is its suffix. One table can hold several
independent models. The model id is stored in the byte above the n-gram's last byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.llm.frames import (
    map_batches,
    broadcast_per_worker,
    materialize,
    select_texts,
)
from tablefeed.llm.ragged import RaggedArray, slice_batches, numbers
from tablefeed.llm.tallies import CountAggregator

# Text boundary markers. These bytes never occur in valid UTF-8.
END, BEGIN = 0xFD, 0xFE
NUM_SYMBOLS = 256
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# An n-gram is frequent if it exceeds 1 / FREQUENT_SHARE of the corpus, so fewer than this many can be frequent.
FREQUENT_SHARE = 2**22
_FEWEST_FREQUENT = 8


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram counts and discounts for one or more models.

    ``counts`` has columns ``n``, ``gram`` and ``count``: raw counts for the highest order, and continuation
    counts (distinct predecessors) for lower orders. ``discounts`` holds three values per model and order.
    """

    order: int
    counts: DataFrame
    discounts: list[list[tuple[float, float, float]]]

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        order: int = 5,
        text_column: str = "text",
        model: Column | int = 0,
        models: int = 1,
    ) -> KneserNeyModel:
        """Train ``models`` models on the non-null texts, with ``model`` giving each row's model id.

        A model with no training text assigns the same probability to every byte.
        """
        if not (1 <= order <= 7 and 1 <= models <= 128):
            raise ValueError("order must be from 1 to 7, and models from 1 to 128")
        texts = train_df.select(
            F.col(text_column).alias("text"), F.lit(model).alias("model")
        ).dropna()
        raw_counts = materialize(
            _count_ngrams(texts, order).withColumn("n", F.lit(order)), "ngrams"
        )
        suffixes = _with_suffixes(raw_counts, order).where(F.col("n") > 1)
        continuation_counts = suffixes.groupBy(
            (F.col("n") - 1).alias("n"), F.shiftright("gram", 8).alias("gram")
        ).count()
        counts = raw_counts.unionByName(
            materialize(continuation_counts, "continuations")
        )

        group_keys = [
            F.expr("shiftright(gram, 8 * n)"),
            "n",
            F.col("count").alias("times"),
        ]
        count_of_counts = {
            tuple(key): total
            for *key, total in counts.where("count <= 4")
            .groupBy(*group_keys)
            .count()
            .collect()
        }
        discounts = [
            [
                _estimate_discounts(
                    [count_of_counts.get((model_id, n, k), 0) for k in (1, 2, 3, 4)]
                )
                for n in range(1, order + 1)
            ]
            for model_id in range(models)
        ]
        return cls(order, counts, discounts)

    def probabilities(self, grams: DataFrame) -> DataFrame:
        """Return each highest-order ``gram`` with the ``probability`` of its last byte given the preceding bytes.

        At most 256 n-grams share a context or a suffix, so none of these shuffles has a hot key.
        """
        requested = _with_suffixes(grams, self.order).withColumn(
            "is_wanted", F.lit(True)
        )
        discount_table = F.lit(
            [list(map(list, model_discounts)) for model_discounts in self.discounts]
        )
        order_discounts = discount_table[F.expr("int(shiftright(gram, 8 * n))")][
            F.col("n") - 1
        ]
        discount = F.when(
            F.col("count").isNotNull(),
            order_discounts[F.least("count", F.lit(3)).cast("int") - 1],
        )
        context_window = Window.partitionBy(
            "n", F.expr("gram & ~shiftleft(255L, 8 * (n - 1))")
        )
        total = F.sum("count").over(context_window)
        terms = requested.join(self.counts, ["n", "gram"], "full").select(
            "n",
            "gram",
            "is_wanted",
            F.coalesce((F.col("count") - discount) / total, F.lit(0.0)).alias("own"),
            F.coalesce(F.sum(discount).over(context_window) / total, F.lit(1.0)).alias(
                "backoff"
            ),
        )
        terms = materialize(terms.where("is_wanted"), "terms")

        def interpolate(df: DataFrame, lower_order_prob: Column) -> DataFrame:
            return df.select(
                "gram",
                (F.col("own") + F.col("backoff") * lower_order_prob).alias(
                    "probability"
                ),
            )

        probs = interpolate(terms.where(F.col("n") == 1), F.lit(1 / NUM_SYMBOLS))
        for n in range(2, self.order + 1):
            order_terms = terms.where(F.col("n") == n).withColumn(
                "suffix", F.shiftright("gram", 8)
            )
            probs = interpolate(
                order_terms.join(probs.withColumnRenamed("gram", "suffix"), "suffix"),
                F.col("probability"),
            )
        return probs

    def perplexities(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        model: Column | int = 0,
    ) -> DataFrame:
        """Return each ``doc_id`` with its per-byte ``perplexity`` under ``model``, over the full text and end marker.

        Rows with the same id are scored together. Rows with a null id or text are dropped.

        Frequent n-grams are broadcast and summed map-side. Only the remaining n-grams are joined,
        so the join has no hot keys.
        """
        texts = select_texts(
            docs, id_column, text_column, F.lit(model).alias("model")
        ).dropna()
        order = self.order
        corpus = materialize(_count_ngrams(texts, order), "corpus-ngrams")
        log_probs = materialize(
            corpus.join(self.probabilities(corpus), "gram").withColumn(
                "log", F.log("probability")
            ),
            "logs",
        )
        threshold = max(
            (corpus.agg(F.sum("count")).first()[0] or 0) // FREQUENT_SHARE,
            _FEWEST_FREQUENT,
        )
        frequent = (
            log_probs.where(F.col("count") > threshold).select("gram", "log").toArrow()
        )
        get_lookup = broadcast_per_worker(
            docs.sparkSession, _build_lookup, *map(numbers, frequent.columns)
        )

        def score_frequent(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys, values = get_lookup()
            for batch in slice_batches(batches):
                grams = ngrams(batch, order)
                indices = keys.get_indexer(grams.values)
                sums = {"symbols": grams.lengths, "log": grams.sums(values[indices])}
                rare = grams.where(indices < 0).to_lists()
                yield pa.record_batch({"doc_id": batch["doc_id"], **sums, "rare": rare})

        schema = "doc_id long, symbols long, log double, rare array<long>"
        partial_sums = materialize(map_batches(texts, score_frequent, schema), "sums")
        rare = partial_sums.select("doc_id", F.explode("rare").alias("gram"))
        rare_scores = rare.join(
            log_probs.where(F.col("count") <= threshold), "gram"
        ).select("doc_id", F.lit(0).alias("symbols"), "log")
        by_doc = partial_sums.drop("rare").unionByName(rare_scores).groupBy("doc_id")
        return by_doc.agg(F.exp(-F.sum("log") / F.sum("symbols")).alias("perplexity"))


def ngrams(texts: pa.RecordBatch, order: int) -> RaggedArray:
    """Return the n-grams ending at each byte and at the end marker of each ``text``, tagged with its ``model`` id."""
    data = RaggedArray.of_bytes(texts["text"])
    left_pad = np.full(order - 1, BEGIN, np.uint8)
    right_pad = np.full(1, END, np.uint8)
    padded = np.concatenate(
        [
            *(part for row in data.rows() for part in (left_pad, row, right_pad)),
            np.zeros(8, np.uint8),
        ]
    )
    windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    starts = data.offsets + order * np.arange(len(data.offsets))
    grams = np.concatenate(
        [
            windows[:0],
            *(windows[start : stop - order + 1] for start, stop in pairwise(starts)),
        ]
    )
    grams &= (1 << 8 * order) - 1
    grams |= np.repeat(
        numbers(texts["model"]).astype(np.int64) << 8 * order, data.lengths + 1
    )
    return RaggedArray.of_lengths(grams, data.lengths + 1)


def _build_lookup(grams: np.ndarray, logs: np.ndarray) -> tuple[pd.Index, np.ndarray]:
    """Build an n-gram index that reuses its hash table across lookups. Missing keys give -1, selecting the trailing 0."""
    return pd.Index(grams), np.append(logs, 0.0)


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregator = CountAggregator(["gram"])
        for batch in slice_batches(batches):
            value_counts = pc.value_counts(pa.array(ngrams(batch, order).values))
            yield from aggregator.add(
                {
                    "gram": value_counts.field("values"),
                    "count": value_counts.field("counts"),
                }
            )
        yield from aggregator.flush()

    return (
        map_batches(texts, count_partition, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _with_suffixes(grams: DataFrame, order: int) -> DataFrame:
    """Return distinct ``n`` and ``gram`` rows for the given highest-order n-grams and all their suffixes."""
    suffixes = F.array(*(F.shiftright("gram", 8 * dropped) for dropped in range(order)))
    exploded = grams.select(F.posexplode(suffixes).alias("dropped", "gram"))
    return exploded.select((order - F.col("dropped")).alias("n"), "gram").distinct()


def _estimate_discounts(count_of_counts: list[int]) -> tuple[float, float, float]:
    """Estimate the three discounts for one order from the number of n-grams with counts of 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

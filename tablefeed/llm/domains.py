"""A naive Bayes classifier, trained on labelled texts, that estimates a text's probability for each domain."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.frames import (
    map_batches,
    broadcast_per_worker,
    make_text_udf,
    with_struct_fields,
)
from tablefeed.llm.ragged import RaggedArray, slice_batches, numbers
from tablefeed.llm.words import word_hashes

# Words are hashed into this many features, so model size depends only on the number of domains.
NUM_FEATURES = 2**15
SMOOTHING = 0.5


class DomainClassifier(NamedTuple):
    """Naive Bayes model holding each domain's log prior and per-feature log likelihoods."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and per-domain probabilities. Texts with no words get the priors.

        Words in a text are far from independent, so plain naive Bayes would saturate every posterior at 0 or 1.
        To compensate, the log likelihood is divided by the square root of the word count.
        """
        features = _hash_features(texts)
        log_likelihood = np.array(
            [features.sums(row[features.values]) for row in self.log_likelihoods]
        )
        log_likelihood = log_likelihood.reshape(len(self.domains), len(texts)).T
        logits = (
            self.log_priors
            + log_likelihood / np.sqrt(np.maximum(features.lengths, 1))[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return features.lengths, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_classifier(
    labelled_df: DataFrame,
    domains: Sequence[str],
    text_column: str = "text",
    domain_column: str = "domain",
) -> DomainClassifier:
    """Train on the word counts of all rows labelled with one of ``domains``. Domains with no words are dropped."""
    domains = sorted(domains)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(domains) * NUM_FEATURES, np.int64)
        for batch in slice_batches(batches):
            features = _hash_features(batch["text"])
            labels = numbers(
                pc.index_in(batch["domain"], pa.array(domains, pa.string()))
            )
            flat_indices = (
                np.repeat(labels.astype(np.int64), features.lengths) * NUM_FEATURES
                + features.values
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    training_df = labelled_df.select(
        F.col(domain_column).cast("string").alias("domain"),
        F.col(text_column).alias("text"),
    )
    partial_counts = map_batches(
        training_df.where(F.col("domain").isin(domains)),
        count_features,
        "cell long, count long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(domains), NUM_FEATURES))
    counts.ravel()[numbers(totals["cell"])] = numbers(totals["count"])

    is_seen = counts.any(axis=1)
    word_counts = counts[is_seen].sum(axis=1)
    smoothed = counts[is_seen] + SMOOTHING
    seen_domains = [domain for domain, has_words in zip(domains, is_seen) if has_words]
    return DomainClassifier(
        seen_domains,
        np.log(word_counts / word_counts.sum()),
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
    )


def with_posteriors(
    docs: DataFrame, classifier: DomainClassifier, text_column: str = "text"
) -> DataFrame:
    """Add ``tokens`` (the word count) and ``posteriors``, ordered like the classifier's domains."""
    get_classifier = broadcast_per_worker(
        docs.sparkSession, DomainClassifier, *classifier
    )

    def predict(texts: pa.Array) -> pa.Array:
        word_counts, posteriors = get_classifier().posteriors(texts)
        posterior_lists = RaggedArray.of_lengths(
            posteriors.ravel(), np.full(len(texts), posteriors.shape[1])
        ).to_lists()
        return pa.StructArray.from_arrays(
            [word_counts, posterior_lists], ["tokens", "posteriors"]
        )

    predict_udf = make_text_udf(
        predict, "struct<tokens long, posteriors array<double>>"
    )
    return with_struct_fields(docs, predict_udf(F.col(text_column)))


def _hash_features(texts: pa.Array) -> RaggedArray:
    hashes = word_hashes(texts)
    return RaggedArray(
        hashes.values.view(np.int64) & (NUM_FEATURES - 1), hashes.offsets
    )

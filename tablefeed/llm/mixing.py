"""Resample a corpus to match target domain weights, using soft domain assignments.

A document sampled at rate ``r`` contributes ``r * tokens * posterior`` expected tokens to each domain. The
rates are fitted by projected gradient descent on the squared error between those totals and the targets.

Each step is a small vector shared by all documents, so a document's rate can be recomputed from its
posteriors and the step history. No per-document state is stored between steps: each step is a single
scan that returns per-domain totals, and a failed task can simply be retried.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.json_rows import named
from tablefeed.llm.domains import DomainClassifier, with_posteriors
from tablefeed.llm.frames import (
    make_arrow_udf,
    join_by_id,
    map_batches,
    temp_column_name,
    materialize,
    select_texts,
)
from tablefeed.llm.ragged import numbers
from tablefeed.llm.vectors import matrix

log = logging.getLogger(__name__)


class DomainMix(NamedTuple):
    """Fitted sampling rates, target and expected token counts per domain, and convergence status.

    ``rates`` has columns ``doc_id``, ``tokens``, ``domain`` (the most likely one), ``posteriors``, ``rate``
    and ``copies``. ``shortfalls`` maps each domain that falls short of its target by more than the tolerance
    to the number of missing tokens.
    """

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    shortfalls: dict[str, float]
    has_converged: bool


def fit_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str | None = None,
) -> DomainMix:
    """Fit a sampling rate in ``[0, max_rate]`` for each id and stochastically round it to ``copies``.

    Each domain's target is its share of ``budget`` tokens, with weights normalised over the classifier's
    domains. Token counts are word counts unless ``tokens_column`` supplies counts from a tokenizer. Infeasible
    targets get the closest achievable totals. Without a budget, the mix is the same size as the corpus, and the
    shortfall of a scarce or absent domain is redistributed to the others by weight, so pass a budget to
    downsample. Fitting stops once every total is within ``tolerance`` (a fraction of the budget) of its capped
    target. A warning is logged for each shortfall, and if the fit does not converge within ``max_steps``.

    Null texts and texts with no tokens get rate 0. Texts are classified without truncation. Rows with the same
    id are treated as one document and their tokens are summed. Rows with a null id are dropped, and other
    columns are ignored. If no domain has a weight, there is nothing to fit and every document with tokens gets
    rate 1. Empty input produces no rates.
    """
    if max_rate <= 0 or min(weights.values(), default=0) < 0 or (budget or 0) < 0:
        raise ValueError("max_rate must be positive, and no weight or budget negative")
    domains = classifier.domains
    extra_columns = [named(tokens_column).alias("given")] if tokens_column else []
    memberships = _compute_memberships(
        select_texts(docs, id_column, text_column, *extra_columns), classifier
    )
    available = _expected_domain_tokens(
        memberships, _DescentState(1.0, 1.0, ()), len(domains)
    )
    mix_size = available.sum() if budget is None else budget
    domain_weights = np.array([weights.get(domain, 0) for domain in domains], float)
    state, has_converged = _DescentState(min(1.0, max_rate), max_rate, ()), True
    expected = state.start * available
    targets = (
        mix_size * domain_weights / domain_weights.sum()
        if domain_weights.any()
        else expected
    )
    if domain_weights.any() and available.any():
        caps = max_rate * available
        capped_targets = (
            _allocate_with_caps(mix_size, domain_weights, caps)
            if budget is None
            else np.minimum(targets, caps)
        )
        state = state._replace(start=min(mix_size / available.sum(), max_rate))
        state, expected, has_converged = _descend(
            memberships,
            state,
            available,
            capped_targets,
            tolerance * mix_size,
            max_steps,
        )

    missing_tokens = dict(zip(domains, (targets - expected).tolist()))
    shortfalls = {
        domain: tokens
        for domain, tokens in missing_tokens.items()
        if tokens > tolerance * mix_size
    }
    for domain, tokens in shortfalls.items():
        log.warning(
            "the mix lacks %.0f tokens of %s, which is %.1f%% of its size",
            tokens,
            domain,
            100 * tokens / mix_size,
        )
    if not has_converged:
        log.warning("the mix's rates were still moving after %d steps", max_steps)

    rate_udf = make_arrow_udf(
        lambda posteriors: pa.array(state.rates(matrix(posteriors))), "double"
    )
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    rates = memberships.withColumn(
        "rate", rate_udf("posteriors") * (F.col("tokens") > 0).cast("int")
    )
    rates = rates.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )
    targets, expected = (
        dict(zip(domains, totals.tolist())) for totals in (targets, expected)
    )
    return DomainMix(rates, targets, expected, shortfalls, has_converged)


def apply_mix(docs: DataFrame, mix: DomainMix, id_column: str = "doc_id") -> DataFrame:
    """Repeat each row according to the ``copies`` count for its id, preserving all columns."""
    copies_column = temp_column_name()
    sampled = mix.rates.where(F.col("copies") > 0).select(
        F.col("doc_id").alias(id_column), F.col("copies").alias(copies_column)
    )
    repeated = join_by_id(docs, sampled, id_column, "inner").withColumn(
        copies_column, F.explode(F.sequence(F.lit(1), copies_column))
    )
    return repeated.select(*map(named, docs.columns))


def _allocate_with_caps(
    budget: float, weights: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Split ``budget`` in proportion to ``weights``, capping each domain at ``most``.

    Any excess is redistributed to the uncapped domains, so the totals sum to ``budget`` if the caps allow it.
    """
    totals = np.zeros(len(weights))
    active = np.flatnonzero(weights)
    scarcest_first = active[np.argsort(most[active] / weights[active])]
    for i, domain in enumerate(scarcest_first):
        totals[domain] = min(
            most[domain],
            (budget - totals.sum())
            * weights[domain]
            / weights[scarcest_first[i:]].sum(),
        )
    return totals


def _compute_memberships(texts: DataFrame, classifier: DomainClassifier) -> DataFrame:
    weighted_sums = [
        F.sum(F.col("tokens") * F.col("posteriors")[index])
        for index in range(len(classifier.domains))
    ]
    mean_posteriors = F.array(
        *(total / F.greatest(F.sum("tokens"), F.lit(1)) for total in weighted_sums)
    ).cast("array<double>")
    classified = with_posteriors(texts, classifier)
    if "given" in texts.columns:
        classified = classified.withColumn(
            "tokens", F.greatest(F.col("given").cast("long"), F.lit(0))
        )
    documents = classified.groupBy("doc_id").agg(
        F.sum("tokens").alias("tokens"), mean_posteriors.alias("posteriors")
    )
    top_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    top_domain = F.when(
        F.col("tokens") > 0,
        F.get(F.lit(classifier.domains).cast("array<string>"), top_index),
    )
    return materialize(
        documents.select("doc_id", "tokens", top_domain.alias("domain"), "posteriors"),
        "memberships",
    )


class _DescentState(NamedTuple):
    """Optimiser state: the shared initial rate, the maximum rate, and each step's residuals and momentum."""

    start: float
    max_rate: float
    steps: tuple[tuple[np.ndarray, float], ...]

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.start)
        for residuals, momentum in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) - posteriors @ residuals
            rates, prev_rates = np.clip(unclipped, 0, self.max_rate), rates
        return rates


def _descend(
    memberships: DataFrame,
    state: _DescentState,
    available: np.ndarray,
    targets: np.ndarray,
    atol: float,
    max_steps: int,
) -> tuple[_DescentState, np.ndarray, bool]:
    """Run Nesterov accelerated gradient descent and return the final state, totals and convergence flag.

    Each residual is normalised by its domain's available tokens, and each gradient by its document's token
    count. This bounds the curvature by 1, so a step size of 1 is stable for any corpus size.
    """
    totals = prev_totals = state.start * available
    for step in range(max_steps):
        if np.abs(totals - targets).max() <= atol:
            break
        # Totals are linear in the rates, so the lookahead totals can be computed without a scan.
        momentum = max(step - 1, 0) / (step + 2)
        lookahead = totals + momentum * (totals - prev_totals)
        residuals = np.divide(
            lookahead - targets,
            available,
            out=np.zeros_like(lookahead),
            where=available > 0,
        )
        state = state._replace(steps=(*state.steps, (residuals, momentum)))
        totals, prev_totals = (
            _expected_domain_tokens(memberships, state, len(targets)),
            totals,
        )
        if np.abs(totals - prev_totals).max() <= atol / 100:
            return state, totals, True
    return state, totals, bool(np.abs(totals - targets).max() <= atol)


def _expected_domain_tokens(
    memberships: DataFrame, state: _DescentState, num_domains: int
) -> np.ndarray:
    """Return the expected token count per domain at the current sampling rates."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_domains)
        for batch in filter(len, batches):
            posteriors = matrix(batch["posteriors"])
            totals += (state.rates(posteriors) * numbers(batch["tokens"])) @ posteriors
        yield pa.record_batch({"domain": np.arange(num_domains), "tokens": totals})

    partial_sums = map_batches(
        memberships.select("tokens", "posteriors"),
        sum_partition,
        "domain long, tokens double",
    )
    totals = dict(partial_sums.groupBy("domain").agg(F.sum("tokens")).collect())
    return np.array([totals.get(domain, 0.0) for domain in range(num_domains)])

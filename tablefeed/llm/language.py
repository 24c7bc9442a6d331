"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or a language, most frequent first.
The out-of-place distance sums the differences between each n-gram's rank in the text's profile
and in the language's profile. The language with the smallest distance is predicted.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.llm.frames import (
    map_batches,
    broadcast_per_worker,
    make_text_udf,
    with_struct_fields,
)
from tablefeed.llm.ragged import RaggedArray, slice_batches, numbers
from tablefeed.llm.tallies import CountAggregator
from tablefeed.llm.words import count_words
from tablefeed.plans.staging import get_shuffle_partitions

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 4000
TEXT_NGRAMS = 400

# A 64-bit key holds four 16-bit character codes.
_MAX_NGRAM_LENGTH = 4
_SPACE_CODE = 0x20
# All letters are in the first four Unicode planes.
_CODE_POINT_LIMIT = 0x40000


class LanguageProfiles(NamedTuple):
    """N-gram keys per language, most frequent first. An n-gram missing from a profile has a distance of ``size``."""

    ngrams: dict[str, np.ndarray]
    size: int


def train_profiles(
    labelled_df: DataFrame,
    size: int = LANGUAGE_NGRAMS,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageProfiles:
    """Count the n-grams of all labelled rows and keep the ``size`` most frequent per language.

    Ties are broken by the lower key. A language whose texts contain no letters gets no profile.
    """
    spark = labelled_df.sparkSession
    get_alphabet = broadcast_per_worker(spark, _build_alphabet)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregator = CountAggregator(["lang", "ngram"])
        for batch in slice_batches(batches):
            for lang in pc.unique(batch["lang"]):
                words, word_counts = count_words(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                ngrams, weights = _weighted_ngrams(words, word_counts, get_alphabet())
                yield from aggregator.add(
                    {"ngram": ngrams, "count": weights}, lang=lang
                )
        yield from aggregator.flush()

    texts = labelled_df.select(
        F.col(lang_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    ).dropna()
    counts = map_batches(texts, count_partition, "lang string, ngram long, count long")
    totals = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    # Take the top n-grams per salt bucket first, so that no single task sorts all n-grams of a language.
    salted = totals.withColumn(
        "share",
        F.pmod(F.hash("ngram"), F.lit(int(get_shuffle_partitions(spark) ** 0.5) + 1)),
    )
    ranked = _top_ngrams(_top_ngrams(salted, ["lang", "share"], size), ["lang"], size)
    ngrams_by_rank = F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"]
    profiles = sorted(ranked.groupBy("lang").agg(ngrams_by_rank).collect())
    return LanguageProfiles(
        {lang: np.array(ngrams, np.int64) for lang, ngrams in profiles}, size
    )


def with_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_ngrams: int = TEXT_NGRAMS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from the n-grams of each full text.

    The score is ``1 - distance / max_distance``, so it is 0 for a text that shares no n-grams with
    any language. Ties go to the language that sorts first. The result is ``und`` with a score of 0
    if the text is null or has no letters, or if there are no profiles.
    All rows are kept, and existing columns with these names are replaced. No shuffle is required.
    """
    return with_struct_fields(
        docs,
        make_language_udf(docs.sparkSession, profiles, text_ngrams)(F.col(text_column)),
    )


def make_language_udf(
    spark: SparkSession, profiles: LanguageProfiles, text_ngrams: int = TEXT_NGRAMS
) -> Callable[[Column], Column]:
    """Create a UDF that returns the two columns of :func:`with_language` as a struct."""
    get_matcher = broadcast_per_worker(
        spark, _ProfileMatcher, profiles.ngrams, profiles.size, text_ngrams
    )

    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            get_matcher().nearest(text.tobytes().decode(errors="replace"))
            for text in RaggedArray.of_bytes(texts).rows()
        ]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    return make_text_udf(predict, "struct<lang_pred string, score double>")


class _ProfileMatcher:
    """Finds the nearest language using a matrix of n-gram ranks per language, with -1 for missing n-grams."""

    def __init__(self, ngrams: dict[str, np.ndarray], size: int, text_ngrams: int):
        self.languages = list(ngrams)
        self.size = size
        self.text_ngrams = text_ngrams
        self.alphabet = _build_alphabet()
        self.keys = functools.reduce(
            np.union1d, ngrams.values(), np.array([np.iinfo(np.int64).max])
        )
        self.places = np.full((len(self.keys), len(ngrams)), -1, np.int32)
        for lang_index, profile in enumerate(ngrams.values()):
            self.places[np.searchsorted(self.keys, profile), lang_index] = np.arange(
                len(profile)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        keys = np.concatenate(
            [
                keys[is_valid]
                for keys, is_valid in _iter_ngrams(_encode_letters(text, self.alphabet))
            ]
        )
        if not len(keys) or not self.languages:
            return UNDETERMINED, 0.0
        value_counts = pc.value_counts(pa.array(keys))
        keys, counts = numbers(value_counts.field("values")), numbers(
            value_counts.field("counts")
        )
        # The stable sort breaks frequency ties by n-gram length (shortest first), then by first occurrence.
        profile = keys[np.argsort(-counts, kind="stable")[: self.text_ngrams]]
        indices = np.searchsorted(self.keys, profile)
        ranks = np.where(
            (self.keys[indices] == profile)[:, None], self.places[indices], -1
        )
        out_of_place = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        )
        distances = np.where(ranks < 0, self.size, out_of_place).sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], 1 - int(distances[best]) / (
            self.size * len(profile)
        )


def _build_alphabet() -> np.ndarray:
    """Map each code point to a 16-bit code: the lowercase form for letters, and a space for everything else."""
    codes = np.full(_CODE_POINT_LIMIT + 1, _SPACE_CODE, np.uint16)
    letters = [
        code_point
        for code_point in range(_CODE_POINT_LIMIT)
        if chr(code_point).isalpha()
    ]
    lowercase = np.array([ord(chr(code_point).lower()[0]) for code_point in letters])
    # The rare letters above U+FFFF are hashed into the surrogate range, which never occurs in valid text.
    codes[letters] = np.where(lowercase > 0xFFFF, 0xD800 + lowercase % 0x800, lowercase)
    return codes


def _encode_letters(text: str, alphabet: np.ndarray) -> np.ndarray:
    return alphabet.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )


def _iter_ngrams(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the key at every position and a mask of those within one space-padded word."""
    keys = letters.astype(np.int64)
    is_letter = letters != _SPACE_CODE
    yield keys, is_letter
    is_valid = is_letter[:-1] | is_letter[1:]
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        keys = keys[:-1] << 16 | letters[length - 1 :]
        if length > 2:
            is_valid = is_valid[:-1] & is_letter[length - 2 : -1]
        yield keys, is_valid


def _weighted_ngrams(
    words: list[str], word_counts: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of distinct words, each weighted by its word's count."""
    # Each word's weight also covers its leading space, where its first n-grams start.
    weights = np.repeat(
        word_counts, np.fromiter(map(len, words), np.int64, len(words)) + 1
    )
    by_length = [
        (keys, np.flatnonzero(is_valid))
        for keys, is_valid in _iter_ngrams(_encode_letters(" ".join(words), alphabet))
    ]
    return np.concatenate([keys[idx] for keys, idx in by_length]), np.concatenate(
        [weights[idx] for _, idx in by_length]
    )


def _top_ngrams(
    counts: DataFrame, partition_columns: list[str], size: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy(F.desc("count"), "ngram")
    )
    return counts.withColumn("rank", rank).where(F.col("rank") <= size)

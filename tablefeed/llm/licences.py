"""Licence notice detection using a positional index of rare words and only native Spark expressions.

The first pass computes the document frequency of every template word. Each template is then indexed
by the highest-IDF words in one of its key phrases. The second pass looks up each file's rare words
in the index. Each hit implies a start position for a template, and only positions on which all of the
template's indexed words agree are verified word by word. No text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.instants import floor_div
from tablefeed.functions.json_rows import named

# A word is a run of digits, lowercase letters and non-ASCII characters, after lowercasing A to Z.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Number of words indexed per template. All must match at their offsets before a candidate is verified.
INDEXED_WORDS = 2

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_POSTINGS_SCHEMA = "map<string, array<struct<template int, offset long>>>"
_ENTRIES_SCHEMA = (
    "array<struct<label string, "
    "phrases array<struct<offset int, slack int, words array<string>>>, "
    "terms array<struct<offset int, weight int, word string>>, "
    "weight int>>"
)


class NoticeTemplate(NamedTuple):
    """The text of a licence notice. Square brackets mark its key phrases, which are all required for a match."""

    label: str
    wording: str

    @property
    def words(self) -> list[str]:
        return _split_words(self.wording)

    @property
    def key_phrases(self) -> list[range]:
        """The range of word indices covered by each key phrase."""
        matches = re.finditer(r"\[[^\[\]]*\]", self.wording)
        spans = (
            range(*(len(_split_words(self.wording[:end])) for end in match.span()))
            for match in matches
        )
        return [span for span in spans if span]


def scan_licences(
    docs: DataFrame,
    templates: Sequence[NoticeTemplate],
    slack: int = 8,
    min_score: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array with one struct per template match.

    Each notice has ``start``, the zero-based word position at which its template would begin, the
    ``template`` index, its ``label``, and a ``score``: the IDF-weighted fraction of template words
    matched, which must be at least ``min_score``. Every key phrase must match exactly. To allow for names
    and dates, other phrases and words may shift by up to ``slack`` words relative to the indexed phrase.
    Notices are sorted by start and may overlap. A template that is a single key phrase matches every occurrence.

    A null or empty text has no words and no notices. Each text is processed whole, in linear time and
    memory. Rows are scanned independently, so ids are ignored and duplicate rows are kept. Existing
    columns with these two names are replaced and all others are preserved. Empty input gives empty output.
    """
    if (
        not templates
        or not all(template.key_phrases for template in templates)
        or slack < 0
    ):
        raise ValueError(
            "give at least one template, each with a key phrase, and a slack that is not negative"
        )
    words = extract_words(named(text_column))
    index = _TemplateIndex(
        templates,
        compute_idf(
            docs, words, {word for template in templates for word in template.words}
        ),
    )

    def scan(words: Column) -> Column:
        verified = F.transform(
            index.candidates(words),
            lambda candidate: index.verified(words, candidate, slack),
        )
        notices = F.array_sort(
            F.filter(verified, lambda notice: notice["score"] >= min_score)
        )
        return _named_struct(n_words=F.size(words).cast("long"), notices=notices)

    # Using a generator expression evaluates the scan once per row, regardless of downstream filters on its output.
    passthrough_columns = (
        named(name)
        for name in docs.columns
        if name.lower() not in ("n_words", "notices")
    )
    return docs.select(
        *passthrough_columns, F.inline(F.transform(F.array(words), scan))
    )


def extract_words(text: Column) -> Column:
    """Tokenize a text into words. A null text gives an empty array."""
    lowered = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def distinct_labels(notices: Column) -> Column:
    """Return the sorted, distinct labels of an array of notices."""
    return F.array_sort(F.array_distinct(notices["label"]))


def compute_idf(
    docs: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents. Collects one count per word to the driver."""
    matched_words = F.array_distinct(
        F.filter(words, lambda word: word.isin(sorted(vocabulary)))
    )
    # Words are never empty, so the empty string serves as a sentinel for the total document count.
    counts = dict(
        docs.select(F.explode(F.array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


class _TemplateIndex:
    """Inverted index of templates, embedded as literals: one postings map for their rarest words, one for the next, etc."""

    def __init__(self, templates: Sequence[NoticeTemplate], idf: Mapping[str, float]):
        self.templates, self.idf = templates, idf
        self.postings = [defaultdict(list) for _ in range(INDEXED_WORDS)]
        self.indexed_phrases = []
        for template_id, template in enumerate(templates):
            words = template.words
            ranked = {
                phrase: sorted(phrase, key=lambda i: -idf[words[i]])
                for phrase in template.key_phrases
            }
            phrase = max(ranked, key=lambda span: [idf[words[i]] for i in ranked[span]])
            self.indexed_phrases.append(phrase)
            for postings, offset in zip(self.postings, ranked[phrase] * INDEXED_WORDS):
                postings[words[offset]].append(
                    {"template": template_id, "offset": offset}
                )

    def candidates(self, words: Column) -> Column:
        """Return the positions where all indexed words of a template match, with start and template in one integer.

        Spark intersects integer arrays using a hash set, but compares structs pairwise in quadratic time.
        """
        indexed_words = sorted(
            {word for postings in self.postings for word in postings}
        )
        positions = F.array_compact(
            F.transform(
                words, lambda word, position: F.when(word.isin(indexed_words), position)
            )
        )

        def lookup_candidates(
            positions: Column, postings: Mapping[str, list]
        ) -> Column:
            def lookup_word(position: Column) -> Column:
                return F.transform(
                    F.try_element_at(
                        _typed_literal(postings, _POSTINGS_SCHEMA),
                        F.get(words, position),
                    ),
                    lambda posting: (position - posting["offset"]) * len(self.templates)
                    + posting["template"],
                )

            return F.flatten(F.array_compact(F.transform(positions, lookup_word)))

        return _let(
            positions,
            lambda hits: reduce(
                F.array_intersect,
                [lookup_candidates(hits, postings) for postings in self.postings],
            ),
        )

    def verified(self, words: Column, candidate: Column, slack: int) -> Column:
        """Verify a candidate and return its notice, or null if a key phrase is missing."""
        start = floor_div(candidate, len(self.templates)).cast("int")
        template = F.pmod(candidate, len(self.templates)).cast("int")

        def matches_near(
            offset: Column, tolerance: Column, matches_at: Callable[[Column], Column]
        ) -> Column:
            return F.exists(
                F.sequence(start + offset - tolerance, start + offset + tolerance),
                matches_at,
            )

        def has_phrase(phrase: Column) -> Column:
            def matches_at(position: Column) -> Column:
                return (
                    F.transform(
                        phrase["words"], lambda _, index: F.get(words, position + index)
                    )
                    == phrase["words"]
                )

            return matches_near(phrase["offset"], phrase["slack"], matches_at)

        def add_term_weight(acc: Column, term: Column) -> Column:
            is_matched = matches_near(
                term["offset"],
                F.lit(slack),
                lambda position: F.get(words, position).eqNullSafe(term["word"]),
            )
            return acc + F.when(is_matched, term["weight"]).otherwise(0)

        def build_notice(entry: Column) -> Column:
            score = (
                F.aggregate(entry["terms"], F.lit(0), add_term_weight) / entry["weight"]
            )
            notice = _named_struct(
                start=start, template=template, label=entry["label"], score=score
            )
            return F.when(F.forall(entry["phrases"], has_phrase), notice)

        entries = [
            self._entry(*pair, slack)
            for pair in zip(self.templates, self.indexed_phrases)
        ]
        return _let(
            F.get(_typed_literal(entries, _ENTRIES_SCHEMA), template), build_notice
        )

    def _entry(
        self, template: NoticeTemplate, indexed_phrase: range, slack: int
    ) -> dict:
        words = template.words
        phrases = [
            {
                "offset": phrase.start,
                "slack": 0 if phrase == indexed_phrase else slack,
                "words": words[phrase.start : phrase.stop],
            }
            for phrase in template.key_phrases
        ]
        # Integer weights avoid floating-point error, so a full match scores exactly 1.
        terms = [
            {"offset": offset, "weight": round(1000 * self.idf[word]), "word": word}
            for offset, word in enumerate(words)
        ]
        total_weight = sum(term["weight"] for term in terms)
        return {
            "label": template.label,
            "phrases": phrases,
            "terms": terms,
            "weight": total_weight,
        }


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_ASCII_LOWERCASE_TABLE))


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so that it is not recomputed inside lambdas."""
    return F.get(F.transform(F.array(value), body), 0)

"""Small test corpora. All texts are synthetic, and the junk and malformed ones are intentional."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Disable automatic broadcast joins and AQE partition coalescing to mimic the query plans of a large table.
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "It's we'll they'RE  two  spaces,\n\n\nlines \n x\ttab  ",
    "a\xa0 b\x85 c  d　 e  f\x1c g​ h  i",
    "aaaaaaaaaaaaaaaaaaaaaaaaa ==================== 1111111 ababababab",
    "x<|endoftext|>y  <|endoftext|> <|endoftext|><|endoftext|>\n<|endoftext",
    "\x00 nul \x7f <unk> <s> ▁ Ġ � ﻿",
    "café café à 你好，世界 \U0001f600\U0001f44d\U0001f3fd ՘ ٣½",
    "same text",
    "same text",
]

_SYLLABLES = {
    "ka": ["ka", "ki", "ta", "no", "mi", "ru", "sa", "yo"],
    "ol": ["ol", "berg", "stra", "und", "sch", "ei", "tz", "en"],
    "zu": ["žu", "prz", "ych", "ło", "wie", "cz", "ski", "dź"],
}
LANGUAGES = sorted(_SYLLABLES)


def generate_text(lang: str, num_words: int, seed: int) -> str:
    """Generate random words of one to four syllables in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_long_text() -> str:
    """Generate more text than a task processes at once, including one very long word."""
    return f"{generate_text('ol', 520_000, 0)} {generate_text('ka', 4000, 1).replace(' ', '')} end"


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with a zero-based ``doc_id`` column and a ``text`` column."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        num_partitions, "doc_id"
    )


def get_vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels

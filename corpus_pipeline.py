"""Corpus preprocessing pipeline: language ID, quality filtering, near-deduplication, domain mixing and tokenization.

Each stage consumes the output of the previous one. Results are written to Parquet and read back
to truncate lineage, so losing an executor only reruns a few tasks of the current stage. Every
stage configures small Arrow batches, so it fits on small executors even when run on its own.

Stages require ``doc_id``, ``text`` and ``lang``, pass all other columns through, and accept empty input. Texts
are never truncated, so a task needs roughly 40 times the size of the longest text in memory.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import byte_bpe
from tablefeed.llm.frames import join_by_id, temp_column_name, use_small_batches
from tablefeed.llm.jaccard import drop_near_duplicates
from tablefeed.llm.language import make_language_udf, train_profiles
from tablefeed.llm.mixing import apply_mix, fit_mix
from tablefeed.llm.quality import assess_quality
from tablefeed.llm.queries import (
    MIX_WEIGHTS,
    MULTILINGUAL_RANKS,
    domain_classifier,
    table,
    trusted_ids,
)
from tablefeed.plans.staging import new_staging_path
from tablefeed.session import build_session

# Texts scoring below this threshold match none of the languages the documents are labelled with.
MIN_LANGUAGE_SCORE = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language and overwrite ``lang`` with the predicted language.

    Language profiles are trained on the existing ``lang`` labels. Null texts and texts without letters are
    dropped, and the result is empty if no document is labelled. Rows are scored independently, regardless of id.
    """
    use_small_batches(spark)
    prediction_col = temp_column_name()
    predicted_df = docs.withColumn(
        prediction_col, make_language_udf(spark, train_profiles(docs))(F.col("text"))
    )
    identified_df = predicted_df.where(
        F.col(prediction_col).score >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", F.col(prediction_col).lang_pred).drop(
        prediction_col
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that exceed their language's perplexity threshold or just repeat a word.

    Null or empty texts and rows with a null id are also dropped. Rows sharing an id are kept or dropped together.
    """
    use_small_batches(spark)
    quality_df = assess_quality(docs, trusted_ids(spark, sf_dir))
    return join_by_id(docs, quality_df.where("kept").select("doc_id"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates (at least 80% Jaccard similarity on 5-word shingles).

    Null texts, texts without words and rows with a null id are kept. Rows with the same id and text are deduplicated.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, words=5, percent=80)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample domains to their target weights while preserving the corpus size.

    A document appears at most four times; any remaining shortfall is logged and redistributed to other domains.
    Null texts, texts without words and rows with a null id are dropped. Rows sharing an id are sampled equally often.
    """
    use_small_batches(spark)
    return apply_mix(docs, fit_mix(docs, domain_classifier(spark, sf_dir), MIX_WEIGHTS))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, and add ``n_tokens``, ``sha256`` and a ``round_trips`` flag.

    Null texts are treated as empty. Every row is encoded, regardless of id. Other columns pass through, unless
    they use one of these names or ``decoded``.
    """
    use_small_batches(spark)
    hashed_df = docs.withColumn("sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    encoded_df = byte_bpe.encode(hashed_df, MULTILINGUAL_RANKS, round_trip=True)
    checks = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trips": F.sha2("decoded", 256) == F.col("sha256"),
    }
    return encoded_df.withColumns(checks).drop("decoded")


STAGES = [
    ("language", identify_languages),
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mix", mix_domains),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new subdirectory of ``out_dir`` (default: a staging path)."""
    out_dir = out_dir or new_staging_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        result_df = stage_fn(spark, docs, sf_dir)
        result_df.write.parquet(f"{out_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{out_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), *sys.argv[1:])

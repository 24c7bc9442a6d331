"""Queries that run each operator with production settings on ``documents``, ``labels`` and ``embeddings`` tables.

The results contain audit data (decisions, sizes and checksums) rather than the document text.
Vocabulary files are resolved relative to ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import byte_bpe
from tablefeed.llm.clustering import cluster_vectors
from tablefeed.llm.domains import DomainClassifier, train_classifier
from tablefeed.llm.embedding_dedup import find_near_duplicate_vectors
from tablefeed.llm.frames import join_by_id
from tablefeed.llm.jaccard import find_similar_groups
from tablefeed.llm.language import train_profiles, with_language
from tablefeed.llm.licences import distinct_labels, scan_licences
from tablefeed.llm.mixing import fit_mix
from tablefeed.llm.neighbours import nearest_neighbours
from tablefeed.llm.notices import BASE_NOTICES, NOTICES
from tablefeed.llm.quality import assess_quality
from tablefeed.llm.sharding import shuffle_into_shards
from tablefeed.llm.token_counts import with_token_counts
from tablefeed.llm.token_files import write_tokens
from tablefeed.llm.vectors import quantise_vector
from tablefeed.llm.whitening import whiten
from tablefeed.plans.numbering import get_literal_at
from tablefeed.plans.staging import new_staging_path

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
CONTEXT_TOKENS = 1024
# Target fraction of words per domain in the data mix.
MIX_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality and non-toxic."""
    return (
        table(spark, data_dir, "labels")
        .where((F.col("quality") == 1) & (F.col("toxic") == 0))
        .select("doc_id")
    )


def domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a domain classifier on the trusted documents, using language as the label."""
    labelled_df = join_by_id(
        table(spark, data_dir, "documents"), trusted_ids(spark, data_dir).distinct()
    )
    return train_classifier(labelled_df, list(MIX_WEIGHTS), domain_column="lang")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards whose row counts differ by at most one."""
    return shuffle_into_shards(
        table(spark, data_dir, "documents"), shards=8, is_scan=True
    ).select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on two thirds of the documents and predict the language of every document."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    profiles = train_profiles(docs.where(~F.col("held_out")))
    return with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return find_similar_groups(table(spark, data_dir, "documents"), words=4, percent=85)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates, capped at four, for a corpus-sized mix with the target weights."""
    return fit_mix(
        table(spark, data_dir, "documents"),
        domain_classifier(spark, data_dir),
        MIX_WEIGHTS,
    ).rates


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93.

    The false negative rate is 0.1% for pairs at the threshold and much lower for more similar pairs.
    """
    return find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), 0.93, group_column="label", miss_rate=1e-3
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, excluding self-matches."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write token IDs as wavelet matrix files and read back each document's offset, token count and checksum."""
    store = write_tokens(
        table(spark, data_dir, "documents"),
        output_path or new_staging_path(spark, "tokens"),
        TOKENIZER,
        END_ID,
    )
    return store.documents(packed=True).select(
        "doc_id",
        "start",
        _count_packed_ids("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents and check it against per-language thresholds."""
    return assess_quality(
        table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", _text_byte_length().alias("n_bytes"), "text"
    )
    counts_df = with_token_counts(docs, TOKENIZER).drop("text")
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of its token IDs and decoded bytes."""
    texts = table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(
        texts, MULTILINGUAL_RANKS, packed=True, round_trip=True
    ).select(
        "doc_id",
        _count_packed_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top eight whitened components, after quantising to 1/1024 and adding 100,000 steps.

    ``deviation`` is the exact squared distance from the mean, multiplied by ``n`` squared. It overflows a long
    at a few million unit vectors, in which case it is null.
    """
    quantised = F.transform(
        quantise_vector(F.col("embedding"), 1024), lambda x: x + 100_000
    )
    points = table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("point")
    )
    whitened_df, model, identity_error = whiten(
        points, components=8, vector_column="point"
    )

    exploded_df = points.where(F.size("point") == len(model.mean)).select(
        F.posexplode("point")
    )
    sums = [
        total
        for _, total in sorted(
            exploded_df.groupBy("pos").agg(F.try_sum("col")).collect()
        )
    ]
    n = F.lit(model.weight).cast("long")
    scaled_diffs = F.transform(
        "point",
        lambda x, i: F.try_subtract(F.try_multiply(n, x), get_literal_at(sums, i)),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    return (
        whitened_df.select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
        )
        .select(
            "vec_id",
            (F.col("index") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(model.explained.tolist()).cast("array<double>"), "index").alias(
                "explained"
            ),
            F.lit(identity_error).alias("identity_error"),
        )
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares and the word offsets of matches for the three base phrases."""
    scanned_df = scan_licences(
        table(spark, data_dir, "documents").select("doc_id", "text"), NOTICES
    )
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_NOTICES)
    )
    return scanned_df.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join(distinct_labels(F.col("notices")), ",").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three k-means iterations with 16 clusters, returning assignments, inertias and centroid checksums."""
    clustering = cluster_vectors(
        table(spark, data_dir, "embeddings"), clusters=16, length=64, rounds=3
    )
    checksums = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]

    def lookup_by_cluster(values: list) -> Column:
        return F.get(F.lit(list(map(str, values))).cast("array<string>"), "cluster")

    return clustering.assignments.withColumns(
        {
            "cluster_inertia": lookup_by_cluster(clustering.inertias).try_cast("long"),
            "inertia": F.lit(str(sum(clustering.inertias))).try_cast("long"),
            "centroid_sha256": lookup_by_cluster(checksums),
        }
    )


def _count_packed_ids(ids_column: str) -> Column:
    return (F.length(ids_column) / 4).cast("long")


def _text_byte_length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")

"""Jobs that decode and profile topic records and reconcile them with the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.jobs.carrier import CarrierDataset, resolve_output_dir
from tablefeed.operators import topics
from tablefeed.operators.topics import BROKER_POSITION
from tablefeed.sources.folders import save


def topic_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode messages into typed scans in ``table=scans``, routing invalid ones to ``table=quarantine``.

    A single write produces both partitions, so each payload is parsed only once.
    """
    carrier = CarrierDataset(spark, data_dir)
    schema = carrier.read("parcel_scans").schema
    is_valid = F.col("verdict") == "ok"
    decoded = topics.decode_records(carrier.records, schema, "scan_id").select(
        *BROKER_POSITION,
        "verdict",
        "row.*",
        F.when(~is_valid, F.col("payload")).alias("payload"),
        F.when(is_valid, "scans").otherwise("quarantine").alias("table"),
    )
    saved = save(
        decoded,
        f"{resolve_output_dir(spark, out_dir, 'topic_decode')}/decoded",
        partition_by=["table"],
    )
    return saved.drop("payload", "table")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and their JSON types per topic and day."""
    return topics.profile_schema_drift(CarrierDataset(spark, data_dir).records)


def topic_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each depot's scans for event-time order per topic partition, and measure how far out of order they are."""
    return topics.audit_event_order(
        CarrierDataset(spark, data_dir).records, "scanned_at"
    )


def topic_duplicate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate scan rate for each topic, per day and overall."""
    estimates = topics.estimate_duplicates(
        CarrierDataset(spark, data_dir).records, "scan_id"
    )
    return estimates.withColumnRenamed("distinct_rows", "distinct_scans")


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans whose delivery count on a consumer's topic differs from the read count implied by its ledger."""
    carrier = CarrierDataset(spark, data_dir)
    mismatches = topics.reconcile_deliveries(
        carrier.consumers, carrier.puts, carrier.scans, carrier.records, "scan_id"
    )
    return mismatches.withColumnRenamed("row_id", "scan_id")


def changed_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans that were deleted, or had their status or weight updated, after delivery."""
    carrier = CarrierDataset(spark, data_dir)
    scans = carrier.read("parcel_scans")
    changes = topics.find_changes_after_delivery(
        carrier.records, scans, "scan_id", ["status", "weight_kg"]
    )
    return changes.withColumnRenamed("row_id", "scan_id")

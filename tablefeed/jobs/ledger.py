"""Ledger maintenance jobs: load, import, export, compact, prune, rewind and audit. Inputs are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.files import list_names
from tablefeed.jobs.carrier import CarrierDataset, resolve_output_dir
from tablefeed.operators import cells, ledger
from tablefeed.operators.ledger import RECORD_KEY
from tablefeed.plans.tasks import run_concurrently
from tablefeed.settings import epoch_ms
from tablefeed.sources.folders import load, save
from tablefeed.sources.ledger_store import Ledger


def ledger_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert puts into a new ledger one day at a time, then reapply the oldest day to demonstrate idempotency."""
    puts = CarrierDataset(spark, data_dir).puts
    out_dir = resolve_output_dir(spark, out_dir, "ledger_write")
    # Partition the puts by day once, so that each daily load avoids a full scan of the log.
    save(
        puts.withColumn("day", F.to_date("written_at")),
        f"{out_dir}/loads",
        partition_by=["day"],
    )
    day_partitions = list_names(spark, f"{out_dir}/loads")
    store = Ledger(spark, f"{out_dir}/ledger")
    for partition in day_partitions + day_partitions[:1]:
        store.upsert(load(spark, [f"{out_dir}/loads/{partition}"], puts.schema))
    offset_columns = [
        "start_offset",
        "end_offset",
        "batch_start_offset",
        "batch_end_offset",
        "committed_offset",
    ]
    return store.records().select(
        *RECORD_KEY, "window_end_ms", *offset_columns, "put_id", "ledger_key"
    )


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ledger record for each consumer, or defaults if it has never run."""
    carrier = CarrierDataset(spark, data_dir)
    return ledger.get_latest_positions(carrier.consumers, carrier.puts)


def ledger_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import a key-value ledger export into a ledger table and quarantine corrupt writes."""
    exported_cells, out_dir = CarrierDataset(spark, data_dir).read(
        "ledger_cells"
    ), resolve_output_dir(spark, out_dir, "ledger_import")
    writes = save(cells.from_cells(exported_cells), f"{out_dir}/writes")
    run_concurrently(
        spark,
        lambda: Ledger(spark, f"{out_dir}/ledger").upsert(cells.writes_to_puts(writes)),
        lambda: save(
            cells.find_corrupt_cells(exported_cells, writes), f"{out_dir}/quarantine"
        ),
    )
    return writes


def ledger_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ledger as key-value cells, sorted by key for bulk loading."""
    sorted_cells = cells.to_cells(CarrierDataset(spark, data_dir).puts)
    return save(
        sorted_cells, f"{resolve_output_dir(spark, out_dir, 'ledger_export')}/cells"
    )


def ledger_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compacted ledger, dropping superseded puts and merging consecutive empty windows into one row."""
    compacted = ledger.compact_ledger(CarrierDataset(spark, data_dir).puts)
    return save(
        compacted, f"{resolve_output_dir(spark, out_dir, 'ledger_compaction')}/ledger"
    )


def ledger_prune(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a pruned ledger that retains the last day's records and any still needed for a restart or replay."""
    carrier = CarrierDataset(spark, data_dir)
    retained = ledger.prune_ledger(
        carrier.puts, carrier.commits, keep_from_ms=epoch_ms("2019-04-24")
    )
    saved = save(
        retained, f"{resolve_output_dir(spark, out_dir, 'ledger_prune')}/ledger"
    )
    return saved.select(*RECORD_KEY, "put_id", "start_offset", "end_offset", "reason")


def rewind_to_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a rewound ledger and commit log so every consumer resends from 2019-04-22, and return the cutoffs."""
    carrier, out_dir = CarrierDataset(spark, data_dir), resolve_output_dir(
        spark, out_dir, "rewind_to_time"
    )
    cutoffs = save(
        ledger.find_rewind_cutoffs(
            carrier.puts, carrier.commits, epoch_ms("2019-04-22")
        ),
        f"{out_dir}/cuts",
    )
    run_concurrently(
        spark,
        lambda: Ledger(spark, f"{out_dir}/ledger").upsert(
            ledger.rewind_ledger(carrier.puts, cutoffs)
        ),
        lambda: save(
            ledger.rewind_commits(carrier.commits, cutoffs), f"{out_dir}/commits"
        ),
    )
    return cutoffs


def ledger_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuity breaks in each consumer's ledger: offset gaps or overlaps, and skipped or shifted windows."""
    carrier = CarrierDataset(spark, data_dir)
    return ledger.find_continuity_breaks(carrier.puts, carrier.consumers)


def safe_resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last position up to which each consumer's ledger has no continuity breaks."""
    carrier = CarrierDataset(spark, data_dir)
    return ledger.find_safe_resume_points(carrier.consumers, carrier.puts)

"""Deduplication state for ``oncePerKey`` feeds: sent keys, retained while a later window can still contain them.

The store is append-only. Each batch writes its keys as one load, named after the end time of its last window
and partitioned by that day. Finding the unexpired loads therefore only requires listing the days that one window
spans, regardless of the feed's age. A load expires as a whole once windows start after its end time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tablefeed.files import list_names
from tablefeed.functions.instants import from_ms
from tablefeed.operators.messages import DEDUP_COLUMNS
from tablefeed.operators.rows import get_utc_time
from tablefeed.settings import Consumer
from tablefeed.sources.folders import load
from tablefeed.sources.ledger_store import Ledger
from tablefeed.sources.sinks import TopicFolder

_DAY_S = 24 * 3600


@dataclass(frozen=True)
class SentKeyStore:
    """One consumer's sent keys, stored alongside its ledger so that they survive the loss of its checkpoint."""

    ledger: Ledger
    consumer: Consumer

    def add(self, messages: DataFrame, end_ms: int, next_start_ms: int) -> None:
        """Store the keys of the batch ending at ``end_ms``. A retry overwrites the keys of the previous attempt."""
        keys = (
            messages.where(_can_reappear(messages, next_start_ms))
            .select(*DEDUP_COLUMNS)
            .hint("rebalance")
        )
        self._shelf(end_ms // 1000 // _DAY_S).publish(
            keys, f"{end_ms // 1000:012d}", is_temporary=True
        )

    def read(
        self, next_start_ms: int, recorded_end_ms: int, schema: StructType | str
    ) -> DataFrame:
        """Return the keys of recorded batches that can reappear in windows starting at or after ``next_start_ms``."""
        spark = self.ledger.spark
        first_s = next_start_ms // 1000
        last_s = recorded_end_ms // 1000
        batches = (
            batch
            for day in _get_epoch_days(first_s, last_s)
            for batch in self._shelf(day).batches(spark).items()
        )
        keys = load(
            spark,
            [folder for end_s, folder in batches if first_s <= int(end_s) <= last_s],
            schema,
        )
        return keys.where(_can_reappear(keys, next_start_ms))

    def forget(self, start_ms: int, next_start_ms: int) -> None:
        """Discard this run's loads that expire as the window start advances from ``start_ms`` to ``next_start_ms``."""
        for partition, load_name, _ in self._ended(
            _get_epoch_days(start_ms // 1000, next_start_ms // 1000), next_start_ms
        ):
            partition.loads(self.ledger.spark).discard(load_name)

    def expired(self, next_start_ms: int) -> list[str]:
        """Return the directories of all expired loads that have not been deleted yet."""
        days = map(int, list_names(self.ledger.spark, self._path))
        return [folder for _, _, folder in self._ended(days, next_start_ms)]

    @property
    def _path(self) -> str:
        return f"{self.ledger.path}/_sent_keys/{self.consumer.label}/by_day"

    def _shelf(self, day: int) -> TopicFolder:
        return TopicFolder(f"{self._path}/{day}", renames=self.ledger.renames)

    def _ended(
        self, days: Iterable[int], before_ms: int
    ) -> Iterator[tuple[TopicFolder, str, str]]:
        for partition in map(self._shelf, days):
            for load_name, folder in (
                partition.loads(self.ledger.spark).listed().items()
            ):
                if load_name < f"{before_ms // 1000:012d}":
                    yield partition, load_name, folder


def _get_epoch_days(first_s: int, last_s: int) -> range:
    return range(first_s // _DAY_S, last_s // _DAY_S + 1)


def _can_reappear(keys: DataFrame, start_ms: int) -> Column:
    return get_utc_time(keys, "row_time") >= from_ms(start_ms // 1000 * 1000)

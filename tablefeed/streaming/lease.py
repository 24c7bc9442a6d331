"""Epoch-based leases and write-ahead batch claims that control which job instance may publish for a consumer.

On startup, an instance acquires the consumer's next *epoch*, fencing off the previous instance. Each batch is
*claimed* before any of it is published: the instance persists the batch definition, then checks that no later
epoch exists. A new instance acquires its epoch before looking for a claim. As a result, either the old instance
detects the lost lease and publishes nothing, or the new one finds the claim and publishes that same batch.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Literal, NamedTuple

from tablefeed.files import (
    create,
    discard,
    exists,
    list_names,
    write_marker_if_absent,
    read_marker,
)
from tablefeed.settings import Consumer
from tablefeed.sources.ledger_store import (
    Ledger,
    LedgerConflict,
    Position,
    get_next_batch_prefix,
)


class LeaseLost(LedgerConflict):
    """Raised when another job instance has taken over the consumer."""


class Claim(NamedTuple):
    """A batch that may have been published: its window series and, for a ``windows`` batch, its window range."""

    kind: Literal["windows", "snapshot", "repair"]
    start_ms: int
    size_s: int
    jump_s: int
    first_window: int = 0
    stop_window: int = 0


def find_open_claim(
    ledger: Ledger, consumer: Consumer, position: Position | None
) -> Claim | None:
    """Return the batch claimed at the consumer's position but never recorded in the ledger, if any."""
    claim_json = read_marker(ledger.spark, _claim_path(ledger, consumer, position))
    return None if claim_json is None else Claim(**json.loads(claim_json))


@dataclass(frozen=True)
class Lease:
    """A job instance's right to publish, valid until the next instance starts. It needs no clock or renewal."""

    ledger: Ledger
    consumer: Consumer
    epoch: int

    @classmethod
    def take(cls, ledger: Ledger, consumer: Consumer) -> Lease:
        """Acquire the consumer's next epoch, fencing off the current lease holder."""
        epoch = (
            max(
                map(int, list_names(ledger.spark, _epochs_path(ledger, consumer))),
                default=0,
            )
            + 1
        )
        while not create(ledger.spark, f"{_epochs_path(ledger, consumer)}/{epoch}"):
            epoch += 1
        return cls(ledger, consumer, epoch)

    def check(self) -> None:
        """Raise :class:`LeaseLost` if another instance has started."""
        if exists(
            self.ledger.spark,
            f"{_epochs_path(self.ledger, self.consumer)}/{self.epoch + 1}",
        ):
            raise LeaseLost(f"another copy of the job has taken over {self.consumer}")

    def claim(self, position: Position | None, claim: Claim) -> None:
        """Claim the batch after ``position``, or confirm an identical existing claim."""
        self.check()
        claim_json = json.dumps(claim._asdict())
        if (
            stored_json := write_marker_if_absent(
                self.ledger.spark, self._path(position), claim_json, is_temporary=True
            )
        ) != claim_json:
            raise LedgerConflict(
                f"the next batch of {self.consumer} is claimed as {stored_json}; start again to send it"
            )
        self.check()

    def release(self, position: Position | None) -> None:
        """Discard the claim at a position that the ledger has advanced past."""
        discard(self.ledger.spark, self._path(position))

    def _path(self, position: Position | None) -> str:
        return _claim_path(self.ledger, self.consumer, position)


def _epochs_path(ledger: Ledger, consumer: Consumer) -> str:
    return f"{ledger.path}/_epochs/{consumer.label}"


def _claim_path(ledger: Ledger, consumer: Consumer, position: Position | None) -> str:
    return f"{ledger.path}/_claims/{get_next_batch_prefix(consumer, position)}"

"""The interface that a load target must implement."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from starloom.schema import Table

# Schema of a target's commit history.
HISTORY_SCHEMA = (
    "commit_num bigint, stream_id string, batch_id bigint, committed_at double, duration_seconds double, "
    "input_rows bigint, rows_written map<string, bigint>"
)


class MicroBatch(NamedTuple):
    """A micro-batch identifier. The stream ID persists across restarts; a run without a checkpoint gets a new one."""

    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class UnitOfWork:
    """Metadata for one commit: the input row count (if known), the micro-batch it completes, and the start time."""

    input_rows: int | None = None
    batch: MicroBatch | None = None
    started_at: float = field(default_factory=time.time)

    def as_history(self, commit_num: int, rows_written: Mapping[str, int]) -> dict:
        """Build the history record for this unit of work, using the current time as the commit time."""
        now = time.time()
        return {
            "commit_num": commit_num,
            **(self.batch._asdict() if self.batch else {}),
            "committed_at": now,
            "duration_seconds": now - self.started_at,
            "input_rows": self.input_rows,
            "rows_written": rows_written,
        }


class Target(Protocol):
    """A set of keyed tables with atomic multi-table commits."""

    # Whether string columns can store the NUL character (U+0000).
    stores_nul: bool

    def read(self, table: Table) -> DataFrame:
        """Return a table's current rows."""

    def history(self) -> DataFrame:
        """Return one row per commit with its batch, timestamp, duration, and input and output row counts."""

    def has_applied(self, batch: MicroBatch) -> bool:
        """Return whether this micro-batch has already been committed."""

    def commit(
        self, changes: Mapping[Table, DataFrame], work: UnitOfWork
    ) -> Mapping[str, int]:
        """Atomically upsert rows into multiple tables and return the distinct key count per table.

        Duplicate keys are resolved by version.
        """

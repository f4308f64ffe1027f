"""Train/test split of labelled rows for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLD_OUT_EVERY = 5


def is_held_out(id_column: str) -> Column:
    """Check whether a labelled row is in the holdout set. The split depends only on the id, so it is deterministic."""
    return F.col(id_column) % HOLD_OUT_EVERY == 0

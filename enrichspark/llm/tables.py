"""Reading inputs and staging intermediate results for text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichspark.session import staged

__all__ = ["few_or_many", "staged", "text_bytes"]

#: Most rows of an id table that is sent to every executor.  A row holds at
#: most a few numbers, so this stays under 64 MB.
BROADCAST_IDS = 1_000_000


def few_or_many(ids: DataFrame) -> DataFrame:
    """Mark a staged table of ids and numbers for broadcast when its row count
    allows; a larger one is left to a shuffled join."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def text_bytes(df: DataFrame, column: str) -> int:
    """Bytes of all texts in ``column``, to size partitions by."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0

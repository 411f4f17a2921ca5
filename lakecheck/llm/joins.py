"""Joins of documents with a set of keys that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.session import checkpoint_dir

#: A table of at most this many rows of a few numbers each, about 50 MB, is sent to all executors.
BROADCAST_ROWS = 2_000_000


def checked_broadcast(rows: DataFrame) -> DataFrame:
    """Store ``rows`` and mark them for a broadcast if their counted size allows it; otherwise joins shuffle both sides."""
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows

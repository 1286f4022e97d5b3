"""Small table helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``rows`` for a broadcast join if a count shows at most ``most`` rows; else leave the
    join to shuffle. Meant for narrow rows, of a few hundred bytes at most."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows

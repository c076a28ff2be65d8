"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint (in ``spark.checkpoint.dir``) and mark it for broadcast
    only when it holds at most ``max_rows`` rows; a larger table is returned as is and joined with a shuffle.

    Meant for lookup tables whose size follows the number of distinct attribute values rather than the data
    volume; the checkpoint means the count and the join read the table once computed.
    """
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, where NULL equals NULL. The result has the keys once."""
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    joined = left.join(other, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys], how)
    return joined.drop(*[f"_right_{k}" for k in keys])

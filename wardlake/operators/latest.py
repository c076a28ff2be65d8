"""Keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order_by`` tuple.

    A single aggregation with a ``max_by`` that merges map-side: the result does not depend on the order or
    the batches in which rows arrive, so merging new rows into an earlier result gives the same table as
    reducing everything at once (as long as ``order_by`` columns are kept in ``values``).
    """
    best = F.max_by(F.struct(*values), F.struct(*order_by))
    return df.groupBy(*keys).agg(best.alias("_latest")).select(
        *keys, *[F.col(f"_latest.{v}").alias(v) for v in values]
    )

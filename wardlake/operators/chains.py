"""Chains of rows that follow each other closely in time, such as stays that overlap in one ward.

The latest end so far decides where a chain breaks. It is carried from day to day over one row per key and day, and
followed inside each day apart, so that no task has to hold more than a day of a busy key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ZERO = dt.timedelta(0)


def chain_rows(rows: DataFrame, keys: Sequence[str], row_id: str, start: str, end: str, gap: dt.timedelta = ZERO) -> DataFrame:
    """``rows`` with ``chain``, the ``row_id`` of the earliest row of its chain (the smaller id if two start together).

    Two rows with the same ``keys`` belong together when the later one starts at most ``gap`` after the other's end, and so
    do rows that others tie to each other. A NULL ``end`` means that the row goes on for ever. ``row_id`` is unique and,
    like ``start``, never NULL. Rows with a NULL key are left out.
    """
    by_day = [*keys, "_day"]
    earlier_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    in_day = Window.partitionBy(*by_day).orderBy(start, row_id)
    earlier_rows = in_day.rowsBetween(Window.unboundedPreceding, -1)

    dated = rows.withColumn("_day", F.to_date(start))
    reached = dated.groupBy(*by_day).agg(F.max(end).alias("_end"), F.max(F.col(end).isNull()).alias("_open")).select(
        *by_day, F.max("_end").over(earlier_days).alias("_reached"), F.max("_open").over(earlier_days).alias("_endless")
    )
    latest = F.greatest("_reached", F.max(end).over(earlier_rows))
    endless = F.greatest("_endless", F.max(F.col(end).isNull()).over(earlier_rows))
    follows = endless | (F.col(start) <= latest + F.lit(gap))
    first = F.when(~F.coalesce(follows, F.lit(False)), F.struct(start, row_id))
    marked = dated.join(reached, by_day).withColumn("_first", first)

    begun = marked.groupBy(*by_day).agg(F.max("_first").alias("_begun")).withColumn("_begun", F.max("_begun").over(earlier_days))
    chain = F.coalesce(F.max("_first").over(in_day), F.col("_begun"))[row_id]
    return marked.join(begun, by_day).select(*[F.col(c) for c in rows.columns], chain.alias("chain"))

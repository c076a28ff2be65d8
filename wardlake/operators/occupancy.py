"""Nightly occupancy of stays, computed from arrival and departure events.

A stay occupies its unit on each night d with start <= d < end. Rather than expanding every stay into its
nights (rows times stay length), each stay contributes +1 on its start and -1 on its end; the events are
summed per (unit, day) map-side, so the shuffle and the running sum per unit are bounded by the number of
distinct days, however many stays a busy unit has. Only the output itself is expanded to nights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def occupancy_changes(stays: DataFrame, unit: str, start: str, end: str) -> DataFrame:
    """Occupancy segments: (``unit``, ``day``, ``occupied``, ``next_day``).

    ``occupied`` holds on every night from ``day`` up to the night before ``next_day``; only segments with
    at least one occupied bed are returned. Stays with a NULL unit and same-day stays are ignored.
    """
    occupying = stays.where(
        F.col(unit).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) < F.col(end))
    )
    events = occupying.select(
        F.col(unit),
        F.explode(
            F.array(
                F.struct(F.col(start).alias("day"), F.lit(1).alias("delta")),
                F.struct(F.col(end).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("event"),
    ).select(unit, "event.day", "event.delta")
    daily = events.groupBy(unit, "day").agg(F.sum("delta").alias("delta"))
    by_day = Window.partitionBy(unit).orderBy("day")
    running = daily.select(
        unit,
        "day",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("occupied"),
        F.lead("day").over(by_day).alias("next_day"),
    )
    return running.where(F.col("occupied") > 0)


def nightly_occupancy(stays: DataFrame, unit: str, start: str, end: str) -> DataFrame:
    """One row per (``unit``, ``night``) with at least one occupied bed: ``occupied``, the stays covering it."""
    segments = occupancy_changes(stays, unit, start, end)
    return segments.select(
        unit,
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("night"),
        F.col("occupied").cast("bigint").alias("occupied"),
    )


def peak_occupancy(stays: DataFrame, unit: str, start: str, end: str) -> DataFrame:
    """Per unit: ``peak_occupied``, the highest nightly count, and ``peak_night``, the first night it occurs.

    Occupancy is constant within a segment, so the peak's first night is the start of its earliest segment
    and no nights need expanding.
    """
    segments = occupancy_changes(stays, unit, start, end)
    return segments.groupBy(unit).agg(
        F.max("occupied").cast("bigint").alias("peak_occupied"),
        F.min_by("day", F.struct(F.negative("occupied"), F.col("day"))).alias("peak_night"),
    )

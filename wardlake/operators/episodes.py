"""Episodes of care: chains of one patient's stays with only short breaks between them.

Stays admitted on the same day are never more than a day apart, so they always belong to one chain. They are added up
per patient, day and hospital first, which bounds what one patient brings to a task by days and hospitals, however many
stays there are. A running latest end over those sums then finds the breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stay_end() -> Column:
    """When a stay ended: a discharge before the admission counts as at the admission, an open stay has none."""
    return F.when(F.col("discharged_at").isNotNull(), F.greatest("admitted_at", "discharged_at"))


def chain_stays(stays: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """One row per episode: ``patient_id``, ``started_at``, ``ended_at`` (NULL while a stay is open), ``stays``, the
    distinct ``hospitals`` and ``billing_amount``, the sum of the bills that are known (NULL if none is).

    A stay joins the episode when it begins at most ``max_gap_hours`` after the latest end so far, at least 24.
    """
    if max_gap_hours < 24:
        raise ValueError("stays of one day are added up, so the gap must be 24 hours or more")
    daily = stays.groupBy("patient_id", F.to_date("admitted_at").alias("day"), "hospital_id").agg(
        F.min("admitted_at").alias("start"),
        F.max(stay_end()).alias("end"),
        F.max(F.col("discharged_at").isNull()).alias("open"),
        F.count(F.lit(1)).alias("stays"),
        F.sum("billing_amount").alias("billing_amount"),
    )
    in_order = Window.partitionBy("patient_id").orderBy("start", "hospital_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    reaches = F.max("end").over(before) + F.make_dt_interval(hours=F.lit(max_gap_hours))
    connected = F.max("open").over(before) | (F.col("start") <= reaches)
    breaks = daily.withColumn("break", F.when(F.coalesce(connected, F.lit(False)), 0).otherwise(1))
    numbered = breaks.withColumn("episode", F.sum("break").over(in_order))
    return numbered.groupBy("patient_id", "episode").agg(
        F.min("start").alias("started_at"),
        F.when(~F.max("open"), F.max("end")).alias("ended_at"),
        F.sum("stays").alias("stays"),
        F.count_distinct("hospital_id").alias("hospitals"),
        F.sum("billing_amount").alias("billing_amount"),
    ).drop("episode")

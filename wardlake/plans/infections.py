"""Tracing infections in hospital: who shared a ward, and where patients went next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.names import title_name
from wardlake.operators.chains import chain_rows
from wardlake.operators.components import components, store
from wardlake.operators.episodes import stay_end


def ward_infection_clusters(stays: DataFrame, condition: str = "Influenza", move: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Clusters of stays with ``condition`` that an infection may have passed through, if they reach two patients.

    Stays are linked when they share a moment in one hospital's department, or when they are of one patient and at most
    ``move`` apart; a cluster holds all stays that are linked directly or through others. Letter case and padding of
    conditions and departments don't matter; a stay without a department is linked through its patient only.

    Both kinds of link form chains in time, so no pairs of stays are built: every stay ties its ward's chain to its
    patient's, and the chains that are tied together make a cluster.
    """
    infected = stays.where(F.lower(F.trim("medical_condition")) == condition.strip(" ").lower()).select(
        "stay_id", "patient_id", "hospital_id", title_name("department").alias("ward"), "admitted_at", stay_end().alias("ended_at")
    )
    span = ("stay_id", "admitted_at", "ended_at")
    moved = store(chain_rows(infected, ["patient_id"], *span, gap=move).withColumnRenamed("chain", "patient_chain"), "infected-stays")
    in_ward = chain_rows(moved, ["hospital_id", "ward"], *span)
    alone = moved.where("ward is null").withColumn("chain", F.col("stay_id"))
    tied = store(in_ward.unionByName(alone), "infected-wards")

    groups = components(tied.select("chain", "patient_chain"))
    clustered = tied.join(groups, tied["chain"] == groups["id"], "left").groupBy(F.coalesce("component", "chain").alias("cluster"))
    found = clustered.agg(
        F.min("stay_id").alias("first_stay_id"),
        F.min("admitted_at").alias("started_at"),
        F.when(~F.max(F.col("ended_at").isNull()), F.max("ended_at")).alias("ended_at"),
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("hospital_id").alias("hospitals"),
    )
    return found.where("patients > 1").drop("cluster")

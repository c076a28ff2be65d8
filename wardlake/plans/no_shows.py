"""How likely a patient is to miss an appointment, from what is known beforehand.

Each trait of an appointment (its patient's record, how long ahead it was booked, hour, weekday, reminder, department,
hospital) is turned into the log-odds of a no-show among earlier appointments with that trait, drawn towards the overall
log-odds where there are few. A logistic regression then weighs the traits against each other. It has one number per
trait, however many hospitals or departments there are.

A patient's record for an appointment holds outcomes of earlier days only. For appointments from the cut-off on it ends
at the cut-off, so nothing that happened later can change a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.joins import broadcast_if_small

# How many outcomes at the overall rate are added to a patient's own, and to those of any other trait.
PATIENT_PRIOR = 5.0
TRAIT_PRIOR = 50.0


def outcome() -> Column:
    """1 for a missed appointment, 0 for a kept one, NULL for any other status."""
    status = F.lower(F.trim("status"))
    return F.when(status == "no-show", 1).when(status == "completed", 0)


def _traits() -> dict[str, Column]:
    days_ahead = F.greatest(F.datediff("scheduled_at", "booked_at"), F.lit(0))
    return {
        "days_ahead": F.floor(F.log2(days_ahead + 1)),
        "hour": F.hour("scheduled_at"),
        "weekday": F.dayofweek("scheduled_at"),
        "reminder": F.col("reminder_sent"),
        "department": F.lower(F.trim("department")),
        "hospital": F.col("hospital_id"),
    }


def _log_odds(missed: Column, known: Column, prior: float, share: float) -> Column:
    rate = (missed + prior * share) / (known + prior)
    return F.log(rate / (1 - rate))


def _with_record(appointments: DataFrame, share: float) -> DataFrame:
    """Add ``record``, the log-odds from the patient's outcomes before ``known_day``. Outcomes are counted per patient and
    day first, so a frequent patient brings at most one row a day to the running sums."""
    daily = appointments.groupBy("patient_id", "known_day").agg(F.sum("missed").alias("missed"), F.count("missed").alias("known"))
    before = Window.partitionBy("patient_id").orderBy("known_day").rowsBetween(Window.unboundedPreceding, -1)
    missed, known = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("missed", "known"))
    records = daily.select("patient_id", "known_day", _log_odds(missed, known, PATIENT_PRIOR, share).alias("record"))
    return appointments.join(records, ["patient_id", "known_day"])


def no_show_risk(appointments: DataFrame, cutoff: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """``appointment_id`` and ``risk`` (0 to 1) of each appointment scheduled from ``cutoff`` on, learned from those
    before it. Where there is nothing to tell apart, because the earlier outcomes are all alike or missing, every risk is
    their share of no-shows, drawn towards one half."""
    later = F.col("scheduled_at") >= F.lit(cutoff)
    rows = appointments.select(
        "appointment_id",
        "patient_id",
        later.alias("later"),
        F.when(later, F.lit(cutoff)).otherwise(F.to_date("scheduled_at")).alias("known_day"),
        F.when(~later, outcome()).alias("missed"),
        *[F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in _traits().items()],
    )
    past = rows.where(F.col("missed").isNotNull())
    missed, known = past.agg(F.coalesce(F.sum("missed"), F.lit(0)), F.count("missed")).first()
    share = (missed + 1) / (known + 2)
    if missed in (0, known):
        return rows.where("later").select("appointment_id", F.lit(share).alias("risk"))

    traits = list(_traits())
    pairs = F.explode(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in traits]))
    counted = past.select("missed", pairs.alias("pair")).groupBy("pair.trait", "pair.value").agg(
        _log_odds(F.sum("missed"), F.count("missed"), TRAIT_PRIOR, share).alias("log_odds")
    )
    evidence = broadcast_if_small(counted)
    known_rows = _with_record(rows, share)
    for trait in traits:
        weights = evidence.where(F.col("trait") == trait).select(F.col("value").alias(trait), F.col("log_odds").alias(f"{trait}_odds"))
        known_rows = known_rows.join(weights, trait, "left")
    overall = F.log(F.lit(share / (1 - share)))
    features = [F.col("record"), *[F.coalesce(f"{t}_odds", overall) for t in traits]]
    past = known_rows.select("missed", array_to_vector(F.array(*features)).alias("features")).where("missed is not null")
    model = LogisticRegression(labelCol="missed", regParam=1e-4).fit(past)
    score = F.lit(model.intercept)
    for weight, feature in zip(model.coefficients, features):
        score = score + float(weight) * feature
    return known_rows.where("later").select("appointment_id", (1 / (1 + F.exp(-score))).alias("risk"))

"""Measures of running a hospital: full beds, deaths, revenue by department, and what outpatients experience."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.functions.names import title_name
from wardlake.operators.latest import latest_per_key
from wardlake.operators.occupancy import occupancy_changes


def capacity_periods(capacity: DataFrame, last: dt.date) -> DataFrame:
    """Periods (``hospital_id``, ``day``, ``next_day``, ``beds``) with one number of beds, up to ``last``.

    Of several entries for one day the one with the largest id holds; it lasts until the hospital's next change, so
    looking up a night's beds needs no join of nights with changes.
    """
    changes = capacity.groupBy("hospital_id", F.col("valid_from").alias("day")).agg(F.max_by("beds", "capacity_id").alias("beds"))
    following = F.lead("day").over(Window.partitionBy("hospital_id").orderBy("day"))
    end = F.date_add(F.lit(last), 1)
    return changes.select("hospital_id", "day", F.coalesce(following, F.greatest("day", end)).alias("next_day"), "beds")


def _by_month(periods: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each period cut at month ends, with ``nights``, its nights from ``first`` to ``last`` in that ``month``."""
    start = F.greatest("day", F.lit(first))
    end = F.least("next_day", F.date_add(F.lit(last), 1))
    clipped = periods.withColumns({"day": start, "next_day": end}).where(F.col("day") < F.col("next_day"))
    months = F.sequence(month_start("day"), F.date_sub("next_day", 1), F.expr("interval 1 month"))
    cut = clipped.withColumn("month", F.explode(months))
    nights = F.datediff(F.least("next_day", F.add_months("month", 1)), F.greatest("day", "month"))
    return cut.withColumn("nights", nights.cast("bigint"))


def bed_occupancy_rate(
    stays: DataFrame,
    capacity: DataFrame,
    first: dt.date = dt.date(2023, 1, 1),
    last: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Share of the available beds that were occupied, per ``hospital_id`` and ``month``, for the nights from ``first``
    to ``last``.

    A stay occupies a bed each night from its admission up to the night before its discharge, or up to ``last`` while
    the patient is still there. ``occupancy`` is NULL when the number of beds is unknown on some night of the month,
    or when there were none. Months with neither an occupied night nor a known number of beds have no row.
    """
    nights = stays.select(
        "hospital_id",
        F.to_date("admitted_at").alias("start"),
        F.coalesce(F.to_date("discharged_at"), F.date_add(F.lit(last), 1)).alias("end"),
    )
    occupied = _by_month(occupancy_changes(nights, "hospital_id", "start", "end"), first, last).select(
        "hospital_id", "month", (F.col("occupied") * F.col("nights")).alias("occupied"),
        F.lit(0).alias("available"), F.lit(0).alias("known"),
    )
    available = _by_month(capacity_periods(capacity, last), first, last).select(
        "hospital_id", "month", F.lit(0).alias("occupied"), (F.col("beds") * F.col("nights")).alias("available"),
        F.col("nights").alias("known"),
    )
    monthly = occupied.unionByName(available).groupBy("hospital_id", "month").agg(
        F.sum("occupied").cast("bigint").alias("occupied_nights"),
        F.sum("available").cast("bigint").alias("available_nights"),
        F.sum("known").alias("known"),
    )
    in_month = F.datediff(F.least(F.add_months("month", 1), F.date_add(F.lit(last), 1)), F.greatest("month", F.lit(first)))
    rate = F.when(F.col("known") == in_month, F.try_divide("occupied_nights", "available_nights"))
    return monthly.select("hospital_id", "month", "occupied_nights", "available_nights", rate.alias("occupancy"))


def inpatient_mortality(stays: DataFrame) -> DataFrame:
    """Share of stays that ended in death, per hospital and condition. Stays whose outcome isn't known are left out."""
    known = stays.where(F.col("outcome").isNotNull())
    died = F.lower(F.trim("outcome")) == "died"
    counts = known.groupBy("hospital_id", F.coalesce("medical_condition", F.lit("Unknown")).alias("medical_condition")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(died).alias("deaths")
    )
    return counts.withColumn("mortality", F.col("deaths") / F.col("stays"))


def revenue_by_department(stays: DataFrame) -> DataFrame:
    """Stays, revenue and revenue per stay of each department and month of admission, all hospitals together. Spellings
    that differ in case or padding are one department. Stays without a bill count in the average, refunds are subtracted,
    and revenue is NULL where there is no bill at all."""
    month = month_start(F.to_date("admitted_at")).alias("month")
    totals = stays.groupBy(title_name("department").alias("department"), month).agg(
        F.count(F.lit(1)).alias("stays"), F.sum("billing_amount").alias("revenue")
    )
    return totals.withColumn("avg_billing", F.col("revenue") / F.col("stays"))


def patient_experience(appointments: DataFrame, surveys: DataFrame) -> DataFrame:
    """No-show rate, waiting time and satisfaction per hospital and month of the appointment.

    ``due`` counts kept and missed appointments. A wait counts when the patient was seen after arriving. Of several valid
    answers (1 to 10) about an appointment the latest counts, ties going to the larger id.
    """
    valid = surveys.where(F.col("score").between(1, 10))
    answers = latest_per_key(valid, ["appointment_id"], ["answered_at", "survey_id"], ["score"])
    status = F.lower(F.trim("status"))
    waited = F.timestamp_diff("MICROSECOND", "arrived_at", "seen_at") / 60_000_000
    monthly = appointments.join(answers, "appointment_id", "left").groupBy(
        "hospital_id", month_start(F.to_date("scheduled_at")).alias("month")
    ).agg(
        F.count_if(status.isin("completed", "no-show")).alias("due"),
        F.count_if(status == "no-show").alias("no_shows"),
        F.count_if(waited >= 0).alias("waits"),
        F.avg(F.when(waited >= 0, waited)).alias("avg_wait_minutes"),
        F.count("score").alias("answers"),
        F.avg("score").alias("avg_satisfaction"),
    )
    return monthly.select(
        "hospital_id", "month", "due", "no_shows", F.try_divide("no_shows", "due").alias("no_show_rate"),
        "waits", "avg_wait_minutes", "answers", "avg_satisfaction",
    )

"""Early warning of outbreaks from weekly admissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _whole(number: Column) -> Column:
    return number.cast("decimal(18,0)")


def outbreak_alerts(silver: DataFrame, weeks: int = 8, deviations: int = 3) -> DataFrame:
    """Weeks in which a condition's admissions rise well above its recent weeks.

    One row per ``condition`` (letter case and padding ignored) and ``week`` (its Monday) between silver's earliest and
    latest admission, weeks without ``cases`` included. ``baseline`` is the mean of the ``weeks`` weeks before, NULL
    where the history is shorter. ``alert`` tells whether the cases exceed it by more than ``deviations`` population
    standard deviations of those weeks.

    With n weeks, sum S and sum of squares Q, that is ``n*c > S`` and ``(n*c - S)^2 > d^2 * (n*Q - S^2)``: whole numbers
    only, so a tie is never decided by rounding.
    """
    week = F.trunc("admission_date", "week").alias("week")
    counts = silver.groupBy(F.lower(F.trim("medical_condition")).alias("condition"), week).agg(F.count(F.lit(1)).alias("cases"))
    first, last = (counts.agg(pick("week")).scalar() for pick in (F.min, F.max))
    grid = counts.select("condition").distinct().withColumn(
        "week", F.explode(F.sequence(first, last, F.expr("interval 7 days")))
    )
    filled = grid.join(counts, ["condition", "week"], "left").fillna(0, ["cases"])
    in_order = Window.partitionBy("condition").orderBy("week")
    before = in_order.rowsBetween(-weeks, -1)
    cases = _whole(F.col("cases"))
    total, squares = _whole(F.sum("cases").over(before)), F.sum(cases * cases).over(before)
    known = F.row_number().over(in_order) > weeks
    excess = _whole(weeks * F.col("cases")) - total
    spread = weeks * squares - total * total
    above = (excess > 0) & (excess * excess > deviations * deviations * spread)
    return filled.select(
        "condition",
        "week",
        "cases",
        F.when(known, F.sum("cases").over(before) / weeks).alias("baseline"),
        (known & above).alias("alert"),
    )

"""Length-of-stay prediction and admissions forecasting over silver.

Both are fit with aggregations only, so training scales with the cluster like any report.

Stay model: a decision table fit under absolute error. For each cell of admission-time attributes (condition,
admission type, age group, all compared case- and padding-insensitively) the prediction is the median stay of
the training rows in that cell, the value minimising mean absolute error. A cell with too few training rows
backs off to a coarser one (condition and type, then condition, then all rows). Medians are exact: stays are
whole days, so each cell's median comes from a histogram of counts per day.

Forecast: monthly admissions per condition as a seasonal profile (mean admissions in each calendar month over the
whole history) scaled by the recent level (the last twelve months against all).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.operators.joins import broadcast_if_small
from wardlake.operators.quantiles import exact_quantiles


def _norm(col: str) -> Column:
    return F.lower(F.trim(F.col(col)))


def stay_features(silver: DataFrame) -> DataFrame:
    """Admission-time attributes used by the stay model (known before discharge)."""
    return silver.withColumns(
        {"f_condition": _norm("medical_condition"), "f_type": _norm("admission_type"), "f_age": F.col("age_group")}
    )


# Cells from the most to the least specific.
STAY_LEVELS: tuple[tuple[str, ...], ...] = (("f_condition", "f_type", "f_age"), ("f_condition", "f_type"),
                                            ("f_condition",), ())


def fit_stay_model(train: DataFrame, levels: Sequence[Sequence[str]] = STAY_LEVELS) -> list[DataFrame]:
    """One table per level: its key columns, the training rows ``n`` and the ``median`` stay."""
    feats = stay_features(train).withColumn("_all", F.lit(0))
    tables = []
    for keys in levels:
        group = list(keys) or ["_all"]
        tables.append(exact_quantiles(feats, group, "length_of_stay", {"median": 0.5}, count_as="n"))
    return tables


def predict_stay(
    model: Sequence[DataFrame],
    rows: DataFrame,
    levels: Sequence[Sequence[str]] = STAY_LEVELS,
    min_support: int = 30,
) -> DataFrame:
    """``rows`` with ``predicted_stay``: the median of the most specific cell with ``min_support`` training
    rows. Model tables hold one row per cell (their size follows the attribute values, not the data volume),
    so the joins never multiply rows; each table is broadcast after a row-count check, else shuffle-joined."""
    out = stay_features(rows).withColumn("_all", F.lit(0))
    picks = []
    for i, (keys, table) in enumerate(zip(levels, model)):
        group = list(keys) or ["_all"]
        t = table.where(F.col("n") >= (min_support if keys else 1)).select(
            *group, F.col("median").alias(f"_m{i}")
        )
        out = out.join(broadcast_if_small(t), group, "left")
        picks.append(F.col(f"_m{i}"))
    out = out.withColumn("predicted_stay", F.coalesce(*picks).cast("double"))
    return out.drop(*[f"_m{i}" for i in range(len(picks))], "_all", "f_condition", "f_type", "f_age")


def stay_length_model(
    silver: DataFrame, split: dt.date = dt.date(2024, 1, 1), test_end: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Train on admissions before ``split``, test on those from ``split`` up to ``test_end``, and report
    ``train_rows``, ``test_rows``, the model's ``mae`` and ``baseline_mae`` of the per-condition mean stay
    (overall training mean for conditions unseen in training)."""
    train = silver.where(F.col("admission_date") < F.lit(split))
    test = silver.where((F.col("admission_date") >= F.lit(split)) & (F.col("admission_date") < F.lit(test_end)))
    train_stats = train.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("length_of_stay").cast("double")).alias("mean")
    ).first()
    predicted = predict_stay(fit_stay_model(train), test)
    cond_mean = train.groupBy("medical_condition").agg(F.avg(F.col("length_of_stay").cast("double")).alias("_cm"))
    baseline = F.coalesce(F.col("_cm"), F.lit(train_stats["mean"]).cast("double"))
    scored = predicted.join(cond_mean, "medical_condition", "left").withColumn("_baseline", baseline)
    return scored.agg(
        F.lit(train_stats["rows"]).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("predicted_stay") - F.col("length_of_stay"))).alias("mae"),
        F.avg(F.abs(F.col("_baseline") - F.col("length_of_stay"))).alias("baseline_mae"),
    )


def admissions_forecast(silver: DataFrame, history_end: dt.date | None = None, horizon: int = 12) -> DataFrame:
    """Forecast admissions per condition for the ``horizon`` months after ``history_end`` (by default the month
    of the latest admission), from the whole history.

    A condition's history runs from its first admission's month; months without admissions in it count as zero. A
    month's forecast is the condition's mean of the last twelve months, times how the same month of the year compares
    with the condition's mean month so far. A month of the year that the history doesn't hold counts as average.
    Output: ``medical_condition``, ``month`` (first day), ``forecast_admissions``.
    """
    monthly = silver.groupBy("medical_condition", month_start("admission_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    if history_end is None:
        history_end = monthly.agg(F.max("month")).first()[0]
        if history_end is None:
            return monthly.select("medical_condition", "month", F.lit(0.0).alias("forecast_admissions")).limit(0)
    end = F.lit(dt.date(history_end.year, history_end.month, 1))
    history = monthly.where(F.col("month") <= end)
    every = history.groupBy("medical_condition").agg(F.min("month").alias("first"), end.alias("history_end")).select(
        "medical_condition", F.explode(F.expr("sequence(first, history_end, interval 1 month)")).alias("month")
    )
    condition = F.col("c.medical_condition").eqNullSafe(F.col("h.medical_condition"))
    filled = every.alias("c").join(history.alias("h"), condition & (F.col("c.month") == F.col("h.month")), "left").select(
        "c.medical_condition", "c.month", F.coalesce("h.n", F.lit(0)).alias("n")
    )
    recent = F.when(F.col("month") > F.add_months(end, -12), F.col("n"))
    of_year = F.array(*[F.avg(F.when(F.month("month") == m, F.col("n"))) for m in range(1, 13)])
    levels = filled.groupBy("medical_condition").agg(F.avg("n").alias("level"), F.avg(recent).alias("recent"), of_year.alias("of_year"))
    targets = F.array(*[F.add_months(end, k) for k in range(1, horizon + 1)])
    months = levels.select("*", F.explode(targets).alias("month"))
    seasonal = F.coalesce(F.element_at("of_year", F.month("month")), F.col("level")) / F.col("level")
    return months.select("medical_condition", "month", (F.col("recent") * seasonal).alias("forecast_admissions"))

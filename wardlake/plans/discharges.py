"""How likely a patient is to be back in hospital soon, from what is known at discharge.

A logistic regression over the episode itself and the patient's earlier ones. Conditions and departments are hashed into
a fixed number of features, so any number of them can be told apart without a list on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.chains import chain_rows
from wardlake.operators.components import store
from wardlake.operators.episodes import stay_end
from wardlake.session import run_dir

# Days added to a patient's time on record, so that a first episode doesn't look like one of many.
RECORD_PRIOR_DAYS = 90
NUMBERS = ("admission_rate", "recent", "new_patient", "since_last", "stays", "length")
LABELS = ("condition", "department", "left_early")


def _days(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("HOUR", start, end) / 24


def discharge_records(stays: DataFrame) -> DataFrame:
    """One row per episode of care: patient, start, end (NULL while a stay is open), whether the patient ``died``, when
    the ``next`` episode starts, and what is known at its end, ``NUMBERS`` and ``LABELS``, to judge the risk by."""
    ended = stays.withColumn("ended_at", stay_end())
    chained = chain_rows(ended, ["patient_id"], "stay_id", "admitted_at", "ended_at", gap=dt.timedelta(days=1))
    outcome = F.lower(F.trim("outcome"))
    traits = F.struct(
        "ended_at", "stay_id",
        F.lower(F.trim("medical_condition")).alias("condition"),
        F.lower(F.trim("department")).alias("department"),
        (outcome == "left against advice").cast("string").alias("left_early"),
    )
    episodes = chained.groupBy("patient_id", "chain").agg(
        F.min("admitted_at").alias("started_at"),
        F.when(~F.max(F.col("ended_at").isNull()), F.max("ended_at")).alias("ended_at"),
        F.coalesce(F.max(outcome == "died"), F.lit(False)).alias("died"),
        F.log(F.count(F.lit(1))).alias("stays"),
        F.max(traits).alias("last"),
    )
    records_begin = stays.agg(F.min("admitted_at")).scalar()
    in_order = Window.partitionBy("patient_id").orderBy("started_at")
    earlier = F.row_number().over(in_order) - 1
    half_year = Window.partitionBy("patient_id").orderBy(F.unix_seconds(F.col("started_at").cast("timestamp"))).rangeBetween(-182 * 86400, -1)
    last_end = F.lag("ended_at").over(in_order)
    return episodes.select(
        "patient_id", "started_at", "ended_at", "died", "stays",
        F.lead("started_at").over(in_order).alias("next"),
        F.log((earlier + 1) / (_days(records_begin, "started_at") + RECORD_PRIOR_DAYS)).alias("admission_rate"),
        F.log1p(F.count(F.lit(1)).over(half_year)).alias("recent"),
        last_end.isNull().cast("double").alias("new_patient"),
        F.coalesce(F.log1p(_days(last_end, "started_at")), F.lit(0.0)).alias("since_last"),
        F.log1p(_days("started_at", "ended_at")).alias("length"),
        *[F.coalesce(F.col("last")[c], F.lit("")).alias(c) for c in LABELS],
    )


def readmission_risk(stays: DataFrame, cutoff: dt.date = dt.date(2024, 7, 1), within_days: int = 30) -> DataFrame:
    """``risk`` (0 to 1) that the patient's next episode starts at most ``within_days`` days after this one's end, for each
    episode that ended from ``cutoff`` on and not in death.

    The model learns from episodes that ended so long before the cut-off that their outcome was known by then. A score
    uses what was known a day after the episode's end, when it is clear that no transfer follows. Where the outcomes so
    far are all alike or missing, every risk is their share of readmissions, drawn towards one half.
    """
    window = F.make_dt_interval(days=F.lit(within_days))
    back = F.coalesce(F.col("next") <= F.col("ended_at") + window, F.lit(False)).cast("double")
    records = store(discharge_records(stays), "discharge-records")
    known = records.where("ended_at is not null and not died").withColumn("back", back)
    start = F.lit(cutoff).cast("timestamp_ntz")
    past = known.where(F.col("ended_at") < start - window)
    scored = known.where(F.col("ended_at") >= start)
    key = ["patient_id", "started_at", "ended_at"]

    readmitted, total = past.agg(F.coalesce(F.sum("back"), F.lit(0.0)), F.count("back")).first()
    if readmitted in (0, total):
        return scored.select(*key, F.lit((readmitted + 1) / (total + 2)).alias("risk"))
    hasher = FeatureHasher(inputCols=[*NUMBERS, *LABELS], outputCol="features", numFeatures=1 << 12)
    fitted = Pipeline(stages=[hasher, LogisticRegression(labelCol="back", regParam=0.01)]).fit(past)
    # A fitted model also holds its training summary and with it the session, which can't be sent to tasks once the session
    # has counted rows with an Observation. The saved model has no summary.
    path = run_dir(stays.sparkSession, "discharge-model")
    fitted.save(path)
    return PipelineModel.load(path).transform(scored).select(*key, vector_to_array("probability")[1].alias("risk"))

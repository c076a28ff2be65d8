"""Infection clusters and readmission risks on made-up stays."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import assert_rows_match
from tests.test_operations import DAY, START, frame, random_stays
from wardlake.operators.chains import chain_rows
from wardlake.operators.episodes import chain_stays, stay_end
from wardlake.plans.discharges import readmission_risk
from wardlake.plans.infections import ward_infection_clusters
from wardlake.schemas import HOSPITAL_STAYS

NEVER = dt.datetime.max - 2 * DAY


def infected(seed, n=120):
    rng = random.Random(seed)
    for stay in random_stays(seed, n):
        stay["admitted_at"] += rng.choice([0, 200, 400]) * DAY
        stay["discharged_at"] = None if rng.random() < 0.01 else stay["admitted_at"] + dt.timedelta(hours=rng.randrange(-3, 60))
        yield stay | {"patient_id": rng.randrange(90), "department": rng.choice([None, "Surgery", " SURGERY ", "Cardiology", "neurology"]),
                      "medical_condition": rng.choice(["Influenza", " influenza", "INFLUENZA ", "Asthma", None])}


def plain_clusters(stays):
    """Follows every pair of linked stays."""
    stays = [s for s in stays if (s["medical_condition"] or "").strip().lower() == "influenza"]

    def end(s):
        return NEVER if s["discharged_at"] is None else max(s["admitted_at"], s["discharged_at"])

    def linked(x, y):
        x, y = sorted((x, y), key=lambda s: s["admitted_at"])
        ward = [(s["hospital_id"], (s["department"] or "").strip().lower()) for s in (x, y)]
        shared = x["department"] and ward[0] == ward[1] and y["admitted_at"] <= end(x)
        return shared or (x["patient_id"] == y["patient_id"] and y["admitted_at"] <= end(x) + DAY)

    left = {s["stay_id"]: s for s in stays}
    while left:
        _, first = left.popitem()
        cluster, new = [first], [first]
        while new:
            stay = new.pop()
            near = [s for s in left.values() if linked(stay, s)]
            for s in near:
                del left[s["stay_id"]]
            cluster += near
            new += near
        patients, last = {s["patient_id"] for s in cluster}, max(map(end, cluster))
        if len(patients) > 1:
            yield (min(s["stay_id"] for s in cluster), min(s["admitted_at"] for s in cluster), None if last == NEVER else last,
                   len(cluster), len(patients), len({s["hospital_id"] for s in cluster}))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clusters_hold_every_linked_stay(spark, seed):
    stays = list(infected(seed, 400))
    expected = list(plain_clusters(stays))
    assert len(expected) > 3
    assert_rows_match(ward_infection_clusters(frame(spark, HOSPITAL_STAYS, stays)).collect(), expected)


def test_one_shared_moment_links_a_ward(spark):
    def stay(i, hospital, ward, begin, end):
        return {"stay_id": i, "patient_id": i, "hospital_id": hospital, "department": ward, "medical_condition": "Influenza",
                "admitted_at": START + begin * DAY, "discharged_at": START + end * DAY}

    stays = [stay(1, 1, "Surgery", 3, 4), stay(2, 1, "surgery", 1, 3), stay(3, 2, "Surgery", 1, 9), stay(4, 1, None, 1, 9), stay(5, 2, None, 1, 9)]
    got = ward_infection_clusters(frame(spark, HOSPITAL_STAYS, stays)).collect()
    assert [tuple(r) for r in got] == [(1, START + DAY, START + 4 * DAY, 2, 2, 1)]
    assert ward_infection_clusters(frame(spark, HOSPITAL_STAYS, stays), condition="Asthma").count() == 0


def test_chains_of_a_patient_are_episodes(spark):
    stays = frame(spark, HOSPITAL_STAYS, random_stays(4, 300)).withColumn("ended_at", stay_end())
    chained = chain_rows(stays, ["patient_id"], "stay_id", "admitted_at", "ended_at", gap=DAY)
    sizes = chained.groupBy("patient_id", "chain").agg(F.min("admitted_at"), F.count(F.lit(1)))
    assert_rows_match(sizes.drop("chain").collect(), chain_stays(stays).select("patient_id", "started_at", "stays").collect())


def returning_patients(n=250, seed=6):
    """Every fifth patient comes back within weeks, the others after many months."""
    rng, stay_id = random.Random(seed), 0
    for patient in range(n):
        at = START + rng.randrange(200) * DAY
        while at < START + 725 * DAY:
            stay_id += 1
            end = at + rng.randrange(1, 6) * DAY
            yield {"stay_id": stay_id, "patient_id": patient, "hospital_id": 1, "medical_condition": "Asthma", "admitted_at": at,
                   "discharged_at": end, "outcome": rng.choice([None, "Discharged home"])}
            at = end + rng.expovariate(1 / (25 if patient % 5 == 0 else 250)) * DAY + 2 * DAY


def test_risks_beat_the_average_and_use_nothing_from_later(spark):
    rows, cutoff = list(returning_patients()), dt.datetime(2024, 7, 1)
    stays = frame(spark, HOSPITAL_STAYS, rows)
    risks = {(r.patient_id, r.started_at): r.risk for r in readmission_risk(stays).collect()}
    episodes = sorted((r.patient_id, r.started_at, r.ended_at) for r in chain_stays(stays).collect())
    following = {a[:2]: b[1] for a, b in zip(episodes, episodes[1:]) if a[0] == b[0]}
    assert risks.keys() == {e[:2] for e in episodes if e[2] >= cutoff} and all(0 <= r <= 1 for r in risks.values())

    back = {e[:2]: e[:2] in following and following[e[:2]] <= e[2] + 30 * DAY for e in episodes}
    earlier = [back[e[:2]] for e in episodes if e[2] < cutoff - 30 * DAY]
    average = sum(earlier) / len(earlier)
    settled = [e[:2] for e in episodes if cutoff <= e[2] <= max(r["admitted_at"] for r in rows) - 30 * DAY]
    assert sum((risks[e] - back[e]) ** 2 for e in settled) < 0.9 * sum((average - back[e]) ** 2 for e in settled)

    # What became known from October on is taken away, and a patient's death is added.
    october = dt.datetime(2024, 10, 1)
    cut = [r if r["discharged_at"] < october else r | {"discharged_at": None, "outcome": None} for r in rows if r["admitted_at"] < october]
    again = {(r.patient_id, r.started_at): r.risk for r in readmission_risk(frame(spark, HOSPITAL_STAYS, cut)).collect()}
    settled = {e[:2] for e in episodes if cutoff <= e[2] < october - DAY}
    assert again.keys() >= settled
    assert {e: again[e] for e in settled} == pytest.approx({e: risks[e] for e in settled})


def test_risks_after_the_session_observed_a_load(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    risks = readmission_risk(frame(spark, HOSPITAL_STAYS, list(returning_patients(60)))).collect()
    assert len({r.risk for r in risks}) > 1


def test_deaths_and_open_stays_have_no_risk(spark):
    late = dt.datetime(2024, 8, 1)
    rows = [{"stay_id": i, "patient_id": i, "admitted_at": late, "discharged_at": end, "outcome": outcome}
            for i, (end, outcome) in enumerate([(late, " DIED"), (None, None), (late - DAY, None), (late + DAY, "Transferred")])]
    got = readmission_risk(frame(spark, HOSPITAL_STAYS, rows)).orderBy("patient_id").collect()
    assert [tuple(r) for r in got] == [(2, late, late, 0.5), (3, late, late + DAY, 0.5)]
    assert readmission_risk(frame(spark, HOSPITAL_STAYS, [])).count() == 0

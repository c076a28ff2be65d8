"""Episodes, bed occupancy, outbreak alerts and no-show risks on made-up rows, against slow but plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_match
from wardlake.operators.episodes import chain_stays
from wardlake.plans.no_shows import no_show_risk
from wardlake.plans.operations import bed_occupancy_rate, inpatient_mortality, patient_experience, revenue_by_department
from wardlake.plans.outbreaks import outbreak_alerts
from wardlake.schemas import APPOINTMENTS, BED_CAPACITY, HOSPITAL_STAYS, SILVER, SURVEYS

START = dt.datetime(2023, 1, 1)
DAY = dt.timedelta(days=1)


def frame(spark, schema, rows):
    """Rows given as dictionaries; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def random_stays(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        begin = START + dt.timedelta(minutes=rng.randrange(200 * 24 * 60))
        end = None if rng.random() < 0.03 else begin + dt.timedelta(hours=rng.randrange(-30, 200))
        bill = rng.choice([None, -5.0, 10.0, 20.5])
        rows.append({"stay_id": i, "patient_id": rng.choice([1, 1, 1, rng.randrange(40)]), "hospital_id": rng.randrange(3),
                     "admitted_at": begin, "discharged_at": end, "billing_amount": bill})
    return rows


def plain_episodes(stays):
    """Joins any two stays of a patient that lie at most a day apart, until nothing changes."""
    def end(s):
        return dt.datetime.max if s["discharged_at"] is None else max(s["admitted_at"], s["discharged_at"])

    groups = [[s] for s in stays]
    merged = True
    while merged:
        merged = False
        for i, a in enumerate(groups):
            for b in groups[i + 1:]:
                near = any(
                    x["patient_id"] == y["patient_id"] and (end(x) == dt.datetime.max or y["admitted_at"] <= end(x) + DAY)
                    for p in a for q in b for x, y in [(p, q) if p["admitted_at"] <= q["admitted_at"] else (q, p)]
                )
                if near:
                    a.extend(b)
                    groups.remove(b)
                    merged = True
                    break
            if merged:
                break
    for g in groups:
        last, bills = max(map(end, g)), [s["billing_amount"] for s in g if s["billing_amount"] is not None]
        yield (g[0]["patient_id"], min(s["admitted_at"] for s in g), None if last == dt.datetime.max else last, len(g),
               len({s["hospital_id"] for s in g}), sum(bills) if bills else None)


@pytest.mark.parametrize("seed", [1, 2])
def test_episodes_join_all_stays_within_a_day(spark, seed):
    stays = random_stays(seed, 150)
    assert_rows_match(chain_stays(frame(spark, HOSPITAL_STAYS, stays)).collect(), plain_episodes(stays))


def test_a_gap_of_exactly_a_day_still_joins(spark):
    ends = START + 3 * DAY
    stays = [
        {"patient_id": p, "hospital_id": p, "admitted_at": a, "discharged_at": b}
        for p, late in ((1, dt.timedelta(0)), (2, dt.timedelta(seconds=1)))
        for a, b in ((START, ends), (START + DAY, START + 2 * DAY), (ends + DAY + late, ends + 2 * DAY))
    ]
    got = {(r.patient_id, r.stays) for r in chain_stays(frame(spark, HOSPITAL_STAYS, stays)).collect()}
    assert got == {(1, 3), (2, 2), (2, 1)}
    with pytest.raises(ValueError):
        chain_stays(frame(spark, HOSPITAL_STAYS, stays), max_gap_hours=12)


def test_occupancy_counts_every_night(spark):
    first, last = dt.date(2023, 1, 10), dt.date(2023, 4, 20)
    stays = random_stays(3, 120)
    changes = [(1, 0, dt.date(2022, 6, 1), 20), (2, 0, dt.date(2023, 2, 10), 30), (3, 0, dt.date(2023, 2, 10), 25),
               (4, 1, dt.date(2023, 3, 1), 0), (5, 2, dt.date(2023, 3, 15), 9), (6, 2, dt.date(2023, 5, 1), 99),
               (7, 7, dt.date(2023, 4, 1), 4)]
    months = {}
    for offset in range((last - first).days + 1):
        night = first + offset * DAY
        for hospital in (0, 1, 2, 7):
            busy = sum(
                s["hospital_id"] == hospital and s["admitted_at"].date() <= night
                and (s["discharged_at"] is None or night < s["discharged_at"].date())
                for s in stays
            )
            valid = [c for c in changes if c[1] == hospital and c[2] <= night]
            beds = max(valid, key=lambda c: (c[2], c[0]))[3] if valid else None
            if busy or beds is not None:
                month = months.setdefault((hospital, night.replace(day=1)), [0, 0, 0])
                month[0] += busy
                month[1] += beds or 0
                month[2] += beds is not None
    expected = []
    for (hospital, month), (busy, beds, known) in months.items():
        nights = sum((first + i * DAY).replace(day=1) == month for i in range((last - first).days + 1))
        expected.append((hospital, month, busy, beds, busy / beds if known == nights and beds else None))
    capacity = spark.createDataFrame(changes, BED_CAPACITY)
    assert_rows_match(bed_occupancy_rate(frame(spark, HOSPITAL_STAYS, stays), capacity, first, last).collect(), expected)


def weekly_silver(spark, condition, weeks):
    monday = dt.date(2024, 1, 1)
    rows = [{"medical_condition": condition, "admission_date": monday + (7 * w + i % 7) * DAY} for w, n in enumerate(weeks) for i in range(n)]
    return frame(spark, SILVER, rows)


@pytest.mark.parametrize(
    ("weeks", "alert"),
    [
        ([4, 6, 4, 6, 4, 6, 4, 6, 8], False),  # mean 5, deviation 1: exactly three above is a tie
        ([4, 6, 4, 6, 4, 6, 4, 6, 9], True),
        ([3] * 8 + [3], False),
        ([3] * 8 + [4], True),  # nothing varied before, so any rise counts
        ([4, 6, 4, 6, 4, 6, 4, 6, 1], False),  # far below isn't an outbreak
    ],
)
def test_alert_needs_more_than_three_deviations(spark, weeks, alert):
    last = outbreak_alerts(weekly_silver(spark, "Influenza", weeks)).orderBy("week").collect()[-1]
    assert (last.cases, last.baseline, last.alert) == (weeks[-1], sum(weeks[:8]) / 8, alert)


def test_weeks_without_cases_count(spark):
    flu = weekly_silver(spark, "Influenza", [2] * 12)
    rare = weekly_silver(spark, " influenza B ", [0] * 10 + [1])
    rows = outbreak_alerts(flu.unionByName(rare)).where("condition = 'influenza b'").orderBy("week").collect()
    assert [r.cases for r in rows] == [0] * 10 + [1, 0]
    assert [r.baseline for r in rows] == [None] * 8 + [0.0, 0.0, 0.0, 0.125]
    assert [r.alert for r in rows] == [False] * 10 + [True, False]


def appointments(n=4000, seed=5):
    """Patients who are late to book rarely miss; every tenth patient misses most appointments."""
    rng = random.Random(seed)
    for i in range(n):
        patient = rng.randrange(400)
        due = START + dt.timedelta(hours=rng.randrange(24 * 700))
        ahead = rng.choice([1, 60])
        chance = 0.8 if patient % 10 == 0 else 0.3 if ahead == 60 else 0.05
        yield {"appointment_id": i, "patient_id": patient, "hospital_id": patient % 3, "department": rng.choice([None, "Surgery", "surgery "]),
               "booked_at": due - ahead * DAY, "scheduled_at": due, "reminder_sent": rng.choice([None, True, False]),
               "status": rng.choice(["cancelled", None]) if rng.random() < 0.05 else " No-Show" if rng.random() < chance else "completed"}


def test_risks_beat_the_average_and_ignore_what_comes_later(spark):
    rows, cutoff = list(appointments()), dt.datetime(2024, 7, 1)
    later = {r["appointment_id"] for r in rows if r["scheduled_at"] >= cutoff}
    risks = {r.appointment_id: r.risk for r in no_show_risk(frame(spark, APPOINTMENTS, rows)).collect()}
    assert risks.keys() == later and all(0 <= r <= 1 for r in risks.values())

    outcomes = {r["appointment_id"]: r["status"] == " No-Show" for r in rows if r["status"] in (" No-Show", "completed")}
    earlier = [y for i, y in outcomes.items() if i not in later]
    average = sum(earlier) / len(earlier)
    known = [i for i in later if i in outcomes]
    assert sum((risks[i] - outcomes[i]) ** 2 for i in known) < 0.85 * sum((average - outcomes[i]) ** 2 for i in known)

    changed = [r | {"status": "no-show"} if r["appointment_id"] in later else r for r in rows]
    again = {r.appointment_id: r.risk for r in no_show_risk(frame(spark, APPOINTMENTS, changed)).collect()}
    assert again == pytest.approx(risks)


def test_risks_without_anything_to_learn(spark):
    rows = [r | {"status": None} for r in appointments(50)]
    risks = no_show_risk(frame(spark, APPOINTMENTS, rows), dt.date(2023, 6, 1)).agg(F.min("risk"), F.max("risk")).first()
    assert tuple(risks) == (0.5, 0.5)
    assert no_show_risk(frame(spark, APPOINTMENTS, [])).count() == 0


def test_mortality_leaves_unknown_outcomes_out(spark):
    outcomes = [("Flu", " DIED"), ("Flu", "Discharged home"), ("Flu", None), (None, "Died "), ("Asthma", "Transferred"), ("Obesity", None)]
    stays = frame(spark, HOSPITAL_STAYS, [{"hospital_id": 1, "medical_condition": c, "outcome": o} for c, o in outcomes])
    assert {tuple(r) for r in inpatient_mortality(stays).collect()} == {(1, "Flu", 2, 1, 0.5), (1, "Unknown", 1, 1, 1.0), (1, "Asthma", 1, 0, 0.0)}


def test_revenue_counts_stays_without_a_bill(spark):
    bills = [("cardiology", 100.0, 0), (" CARDIOLOGY ", None, 5), ("Cardiology", -40.0, 40), ("internal medicine", None, 0), (None, 7.0, 0)]
    stays = frame(spark, HOSPITAL_STAYS, [{"department": d, "billing_amount": b, "admitted_at": START + n * DAY} for d, b, n in bills])
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert {tuple(r) for r in revenue_by_department(stays).collect()} == {
        ("Cardiology", january, 2, 100.0, 50.0), ("Cardiology", february, 1, -40.0, -40.0),
        ("Internal Medicine", january, 1, None, None), (None, january, 1, 7.0, 7.0)}


def test_experience_takes_the_latest_valid_answer(spark):
    def visit(i, status, wait=None, month=0):
        due = START + 31 * month * DAY
        return {"appointment_id": i, "hospital_id": 1, "scheduled_at": due, "status": status, "arrived_at": due,
                "seen_at": None if wait is None else due + dt.timedelta(seconds=wait)}

    visits = [visit(1, "completed", 90), visit(2, " NO-SHOW "), visit(3, "Completed", -60), visit(4, None, 30), visit(5, "cancelled", month=1)]
    answers = [(1, 1, START, 9), (2, 1, START + DAY, 4), (3, 1, START + DAY, 6), (4, 1, START + 2 * DAY, 11), (5, 3, START, None), (6, 4, START, 10), (7, 99, START, 1)]
    got = patient_experience(frame(spark, APPOINTMENTS, visits), spark.createDataFrame(answers, SURVEYS)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [(1, dt.date(2023, 1, 1), 3, 1, 1 / 3, 2, 1.0, 2, 8.0), (1, dt.date(2023, 2, 1), 0, 0, None, 0, None, 0, None)]

"""The star schema over repeated loads, and the research extract, on made-up admissions."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import assert_rows_match
from tests.rows import raw_frame, raw_row
from wardlake.plans import star as star_schema
from wardlake.plans.research import TRAITS, research_extract
from wardlake.plans.silver import clean_full
from wardlake.plans.star import DIMENSIONS, KEYS, load_star_schema


def admissions(spark, people, seed=1):
    rng = random.Random(seed)
    return clean_full(raw_frame(spark, [
        raw_row(name=name, age=rng.choice([30, 70]), gender=rng.choice(["Female", "Male"]), doctor=rng.choice([None, "D1", "D2"]),
                hospital=rng.choice([None, "North", "North", "North", "South"]), blood_type=rng.choice([None, "A+"]),
                date_of_admission=f"2023-0{rng.choice([1, 1, 2])}-05", discharge_date="2023-03-09", billing_amount=rng.choice([None, 5.0]))
        for name in people
    ]))


def test_every_admission_keeps_its_values_and_keys_stay(spark, scratch):
    first = admissions(spark, ["A", "B", "C"] * 20)
    star = load_star_schema(first, scratch + "/star")
    joined = star.joined()
    assert_rows_match(joined.drop(*KEYS).collect(), first.select(*[c for c in joined.columns if c not in KEYS]).collect())
    before = {name: {tuple(r) for r in d.collect()} for name, d in star.dimensions.items()}
    for name, rows in before.items():
        assert len({r[0] for r in rows}) == len({r[1:] for r in rows}) == len(rows)
        assert {r[1:] for r in rows} == {tuple(r) for r in first.select(*DIMENSIONS[name]).distinct().collect()}

    again = load_star_schema(first, scratch + "/star")
    assert {name: {tuple(r) for r in d.collect()} for name, d in again.dimensions.items()} == before

    more = first.unionByName(admissions(spark, ["A", "X", "Y"] * 5, seed=2).replace("North", "West"))
    later = load_star_schema(more, scratch + "/star")
    after = {name: {tuple(r) for r in d.collect()} for name, d in later.dimensions.items()}
    assert all(before[name] <= after[name] for name in before) and len(after["patient"]) > len(before["patient"])
    assert ("West",) in {r[1:] for r in after["hospital"]}
    assert all(len({r[0] for r in rows}) == len(rows) for rows in after.values())
    assert later.facts.count() == more.count()


def test_values_that_share_a_hash_have_keys_of_their_own(spark, scratch, monkeypatch):
    monkeypatch.setattr(star_schema, "hashed_key", lambda columns: F.pmod(F.xxhash64(*columns), F.lit(4)))
    before = {name: set() for name in DIMENSIONS}
    for people in (["A", "B", "C"] * 5, ["A", "B", "C", "X", "Y", "Z"] * 5):
        rows = admissions(spark, people)
        star = load_star_schema(rows, scratch + "/star")
        joined = star.joined()
        assert_rows_match(joined.drop(*KEYS).collect(), rows.select(*[c for c in joined.columns if c not in KEYS]).collect())
        after = {name: {tuple(r) for r in d.collect()} for name, d in star.dimensions.items()}
        assert all(before[name] <= after[name] and len({r[0] for r in after[name]}) == len(after[name]) for name in after)
        before = after


def test_admissions_get_their_keys_without_a_shuffle(spark, scratch):
    rows = admissions(spark, ["A", "B"] * 5).localCheckpoint()
    dimension = star_schema.extend_dimension(rows, scratch + "/dim", "patient_key", DIMENSIONS["patient"])
    keyed = star_schema.with_key(rows, dimension, "patient_key", DIMENSIONS["patient"])
    assert "Exchange" not in keyed._jdf.queryExecution().toString() and keyed.where("patient_key is null").isEmpty()


def released_by_hand(rows, patients):
    """Releases rows step by step, counting names among those left over."""
    left = [(r.age_group, r.gender, r.admission_date.year, r.admission_date.month, r.hospital_name, r) for r in rows]
    for withheld in (0, 1, 2):
        left = [tuple(None if 5 - withheld <= i < 5 else v for i, v in enumerate(t)) for t in left]
        names = defaultdict(set)
        for t in left:
            names[t[:5]].add(t[5].patient_name)
        yield from (t[:5] + (t[5].medical_condition, t[5].length_of_stay, t[5].test_results) for t in left if len(names[t[:5]]) >= patients)
        left = [t for t in left if len(names[t[:5]]) < patients]


def test_released_traits_fit_enough_patients(spark):
    silver = admissions(spark, [f"P{i % 90}" for i in range(150)], seed=3)
    got = research_extract(silver, patients=10).collect()
    expected = list(released_by_hand(silver.collect(), 10))
    assert 0 < len(expected) < silver.count() and {r[4] is None for r in expected} == {True, False}
    assert_rows_match(got, expected)
    assert list(got[0].asDict())[:5] == list(TRAITS)

"""Operators checked against brute-force Python on small made-up inputs, odd rows included."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

from wardlake.operators.linkage import link_by_year
from wardlake.operators.occupancy import nightly_occupancy, peak_occupancy
from wardlake.operators.quantiles import approx_quantiles, exact_quantiles


def _stays(seed=7, n=300):
    rnd = random.Random(seed)
    base = dt.date(2024, 1, 1)
    rows = []
    for _ in range(n):
        start = base + dt.timedelta(days=rnd.randint(0, 60))
        rows.append((rnd.choice(["H1", "H2", "H3", None]), start, start + dt.timedelta(days=rnd.randint(0, 9))))
    rows.append(("H1", base, base))        # same-day stay occupies nothing
    rows.append(("H4", base, None))        # no discharge
    return rows


def test_nightly_occupancy_equals_night_by_night_count(spark):
    rows = _stays()
    df = spark.createDataFrame(rows, "unit string, start date, end date")
    got = {(r.unit, r.night): r.occupied for r in nightly_occupancy(df, "unit", "start", "end").collect()}
    want = collections.Counter()
    for unit, start, end in rows:
        if unit is None or end is None:
            continue
        d = start
        while d < end:
            want[(unit, d)] += 1
            d += dt.timedelta(days=1)
    assert got == dict(want)
    peaks = {r.unit: (r.peak_occupied, r.peak_night) for r in peak_occupancy(df, "unit", "start", "end").collect()}
    for unit in {u for u, _ in want}:
        best = max(v for (u, _), v in want.items() if u == unit)
        first = min(n for (u, n), v in want.items() if u == unit and v == best)
        assert peaks[unit] == (best, first)
    assert set(peaks) == {u for u, _ in want}


def _chains(years, tol):
    groups = []
    for y in sorted(years):
        if groups and y - groups[-1][-1] <= tol:
            groups[-1].append(y)
        else:
            groups.append([y])
    return groups


def test_linkage_matches_union_find(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["Ana", "Bo"]), rnd.choice(["F", "M"]), rnd.randint(1950, 1965)) for _ in range(400)]
    rows += [("Ana", "F", 1990), ("Ana", "F", 1990), ("Ana", "F", 1992)]
    df = spark.createDataFrame(rows, "name string, sex string, birth_year int")
    got = sorted(
        (r.name, r.sex, r.first_birth_year, r.last_birth_year, r.admissions)
        for r in link_by_year(df, ["name", "sex"], "birth_year").collect()
    )
    # Brute force: union-find over all pairs within each key.
    want = []
    by_key = collections.defaultdict(list)
    for name, sex, y in rows:
        by_key[(name, sex)].append(y)
    for (name, sex), ys in by_key.items():
        parent = list(range(len(ys)))

        def find(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i in range(len(ys)):
            for j in range(i + 1, len(ys)):
                if abs(ys[i] - ys[j]) <= 1:
                    parent[find(i)] = find(j)
        comps = collections.defaultdict(list)
        for i, y in enumerate(ys):
            comps[find(i)].append(y)
        want += [(name, sex, min(c), max(c), len(c)) for c in comps.values()]
    assert got == sorted(want)


def test_exact_quantiles_pick_rank_ceil_qn(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("abc"), rnd.randint(0, 30)) for _ in range(500)] + [("d", 5), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    quantiles = exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, "n")
    got = {r.g: (r.n, r.p50, r.p90) for r in quantiles.collect()}
    for g in "abcd":
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        assert got[g] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1])
    assert "e" not in got


def test_approx_quantiles_within_rank_tolerance(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("xy"), round(rnd.uniform(-500, 90000), 2)) for _ in range(3000)] + [("z", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in approx_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, "n").collect()}
    for g in "xy":
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        for name, q in (("p50", 0.5), ("p95", 0.95)):
            value = got[g][name]
            positions = [i + 1 for i, v in enumerate(vals) if v == value]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n
    assert got["z"].n == 0 and got["z"].p50 is None


def test_readmissions_match_pairwise_check(spark):
    from tests.rows import raw_frame, raw_row
    from wardlake.plans.kpis import readmissions
    from wardlake.plans.silver import clean_full

    # Made-up stays of a few patients, with same-day stays, equal admission days and look-alike patients.
    stays = [
        ("Ana", "A+", 40, "2024-01-01", "2024-01-05", "North"),
        ("Ana", "A+", 40, "2024-01-20", "2024-01-22", "South"),   # 15 days after a discharge
        ("Ana", "A+", 40, "2024-03-01", "2024-03-03", "North"),   # 8 days after the 02-22 discharge: yes
        ("Ana", "A+", 40, "2024-03-01", "2024-03-01", "North"),   # same: yes (its same-day twin does not count)
        ("Ana", "A+", 40, "2024-03-02", "2024-03-04", "North"),   # a day after a same-day stay: yes
        ("Ana", "B+", 40, "2024-01-21", "2024-01-23", "South"),   # other blood type: another patient
        ("Ana", "A+", 70, "2024-01-25", "2024-01-26", "South"),   # other birth year: another patient
        ("Ana", "A+", 40, "2024-02-21", "2024-02-22", "South"),   # exactly 30 days after 01-22: yes
    ]
    raw = raw_frame(spark, [raw_row(name=n, blood_type=b, age=a, date_of_admission=s, discharge_date=e,
                                    hospital=h, room_number=i) for i, (n, b, a, s, e, h) in enumerate(stays)])
    got = {r.hospital_name: (r.admissions, r.readmissions) for r in readmissions(clean_full(raw)).collect()}
    d = [(b, 2024 - a, dt.date.fromisoformat(s), dt.date.fromisoformat(e), h) for _, b, a, s, e, h in stays]
    want = collections.Counter()
    for b, y, s, e, h in d:
        hit = any(b2 == b and abs(y2 - y) <= 1 and s2 < s and e2 <= s and (s - e2).days <= 30
                  for b2, y2, s2, e2, _ in d)
        want[(h, "n")] += 1
        want[(h, "r")] += int(hit)
    assert got == {h: (want[(h, "n")], want[(h, "r")]) for h in ("North", "South")}
    assert got == {"North": (4, 3), "South": (4, 2)}

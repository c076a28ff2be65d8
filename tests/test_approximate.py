"""Approximate queries against exact answers computed in DuckDB from the reference silver."""

from __future__ import annotations

import bisect
import math
import os

import pytest

from tests.conftest import data_root, duck_for
from wardlake import jobs
from wardlake.plans.reference_sql import reference_sql


def _silver(tables):
    con = duck_for(tables)
    con.execute("CREATE TABLE silver AS " + reference_sql("silver_full_load"))
    return con


def _within_rank(sorted_vals, value, q):
    """The value occurs in the group at a 1-based position within 0.01 n of ceil(q n)."""
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    target = math.ceil(q * n)
    return lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_billing_quantiles_within_allowed_rank_error(spark, scale):
    tables = os.path.join(data_root(), scale)
    con = _silver(tables)
    bills = {}
    for provider, bill in con.sql("SELECT insurance_provider, billing_amount FROM silver").fetchall():
        bills.setdefault(provider, [])
        if bill is not None:
            bills[provider].append(bill)
    got = {r.insurance_provider: r for r in jobs.approx_billing_quantiles(spark, tables).collect()}
    assert set(got) == set(bills)
    for provider, vals in bills.items():
        vals.sort()
        row = got[provider]
        assert row.billed == len(vals)
        if not vals:
            assert row.p50_billing is None and row.p95_billing is None
            continue
        assert _within_rank(vals, row.p50_billing, 0.5)
        assert _within_rank(vals, row.p95_billing, 0.95)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_patient_estimates_within_five_percent(spark, scale):
    tables = os.path.join(data_root(), scale)
    exact = dict(
        (h, (n, d))
        for h, n, d in _silver(tables).sql(
            "SELECT hospital_name, count(*), count(DISTINCT patient_name) FROM silver "
            "WHERE hospital_name IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.hospital_name: r for r in jobs.approx_unique_patients(spark, tables).collect()}
    assert set(got) == set(exact)
    for h, (n, d) in exact.items():
        assert got[h].admissions == n
        assert abs(got[h].patients_estimate - d) <= 0.05 * d
        assert got[h].patients_estimate <= n * 1.05


def test_preview_rows_is_a_sub_multiset_of_silver(spark):
    tables = os.path.join(data_root(), "odd")
    con = _silver(tables)
    cols = "patient_name, age, age_group, medical_condition, length_of_stay, admission_date"
    counts = {}
    for row in con.sql(f"SELECT {cols} FROM silver").fetchall():
        counts[row] = counts.get(row, 0) + 1
    preview = [tuple(r) for r in jobs.preview_rows(spark, tables).collect()]
    assert len(preview) == min(10, sum(counts.values()))
    for row in preview:
        counts[row] -= 1
        assert counts[row] >= 0

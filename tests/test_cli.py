"""The command-line entry point."""

from __future__ import annotations

import os

from tests.conftest import data_root
from wardlake.__main__ import available_queries, main


def test_lists_the_queries(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "early_warning_ranked" in listed and "silver" not in listed
    assert set(listed) == set(available_queries())


def test_writes_a_query_result(spark, scratch):
    out = scratch + "/ew"
    assert main(["vw_early_warning", os.path.join(data_root(), "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0

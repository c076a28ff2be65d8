"""Table and CSV sources and sinks."""

from __future__ import annotations

import logging

import pytest

from tests.conftest import assert_rows_match
from tests.rows import raw_frame, raw_row
from wardlake.plans.silver import clean_full
from wardlake.schemas import SILVER
from wardlake.sources import compaction, files
from wardlake.sources.files import read_csv, read_table, write_csv, write_table
from wardlake.sources.versions import publish, read_published


def test_empty_partitioned_table_reads_back_with_its_columns(spark, scratch):
    empty = clean_full(raw_frame(spark, [raw_row(age=-5)]))
    write_table(empty, scratch + "/t", partition_by=("age_group",))
    back = read_table(spark, scratch + "/t", SILVER)
    assert back.columns == SILVER.fieldNames() and back.count() == 0


def test_rewrite_replaces_partitions(spark, scratch):
    first = clean_full(raw_frame(spark, [raw_row(name="A", age=10), raw_row(name="B", age=70)]))
    second = clean_full(raw_frame(spark, [raw_row(name="C", age=40)]))
    write_table(first, scratch + "/t", partition_by=("age_group",))
    write_table(second, scratch + "/t", partition_by=("age_group",))
    back = read_table(spark, scratch + "/t", SILVER)
    assert [(r.patient_name, r.age_group) for r in back.collect()] == [("C", "Adult")]


def test_csv_keeps_empty_text_apart_from_null(spark, scratch):
    df = spark.createDataFrame([("", None, " x ", 'a"b,c')], "e string, n string, p string, q string")
    write_csv(df, scratch + "/c")
    back = read_csv(spark, scratch + "/c", schema=df.schema)
    assert back.collect() == df.collect()


def test_csv_files_have_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 10)
    write_csv(spark.range(35).coalesce(1), scratch + "/csv")
    copy = read_csv(spark, scratch + "/csv", multi_line=True)
    assert len(copy.inputFiles()) == 4 and copy.count() == 35


def test_inferred_csv_types(spark, scratch):
    df = spark.createDataFrame([("A", 10, 2.5)], "country string, cases bigint, rate double")
    write_csv(df, scratch + "/c")
    back = read_csv(spark, scratch + "/c", infer_schema=True)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "int", "double"]


def test_no_warning_for_clean_names(spark, scratch, caplog):
    with caplog.at_level(logging.WARNING):
        write_table(spark.range(2), scratch + "/r")
    assert not [r for r in caplog.records if "contains the character" in r.getMessage()]


def test_compressed_csv_reads_back_the_same(spark, scratch):
    rows = spark.createDataFrame([(i, f'a "line",\nand another {i % 3}') for i in range(500)], "id int, text string")
    write_csv(rows, scratch + "/csv", compression="gzip")
    back = read_csv(spark, scratch + "/csv", schema=rows.schema, multi_line=True)
    assert all(name.endswith(".csv.gz") for name in back.inputFiles())
    assert_rows_match(back.collect(), rows.collect())


def test_compaction_sizes_files_by_bytes(spark, scratch, monkeypatch):
    for name, size in (("TARGET", 40_000), ("SMALL", 10_000), ("MOST", 80_000)):
        monkeypatch.setattr(compaction, name, size)
    rows = spark.range(9000).selectExpr("uuid() as text", "case when id < 8900 then 'many' when id < 8999 then 'few' end as part")
    publish(rows.unionByName(rows.limit(1)).repartition(30), scratch + "/t", ["part"])
    before = read_published(spark, scratch + "/t", rows.schema).collect()
    report = {r.part: r for r in compaction.compact(spark, scratch + "/t", rows.schema, "part").collect()}
    assert_rows_match(read_published(spark, scratch + "/t", rows.schema).collect(), before)
    assert sum(r.row_count for r in report.values()) == 9001
    assert {p: r.files_before for p, r in report.items()} == {"many": 30, "few": pytest.approx(30, abs=3), None: 1}
    assert 4 < report["many"].files_after < 20 and report["few"].files_after == report[None].files_after == 1


def test_files_of_even_sizes_are_joined_without_dealing_out_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(compaction, "_rewrite", lambda *_: pytest.fail("rows were dealt out"))
    for name, size in (("TARGET", 40_000), ("SMALL", 10_000), ("MOST", 80_000)):
        monkeypatch.setattr(compaction, name, size)
    rows = spark.range(6000).selectExpr("sha2(string(id), 256) as text", "if(id % 6 = 0, null, 'a') as part")
    publish(rows.repartition(24), scratch + "/t", ["part"])
    small = {"spark.sql.files.maxPartitionBytes": "40000", "spark.sql.files.openCostInBytes": "1000"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        report = {r.part: r for r in compaction.compact(spark, scratch + "/t", rows.schema, "part").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {p: (r.row_count, r.files_before) for p, r in report.items()} == {None: (1000, 24), "a": (5000, 24)}
    assert 4 < report["a"].files_after < 20
    assert_rows_match(read_published(spark, scratch + "/t", rows.schema).collect(), rows.collect())


def test_a_stopped_compaction_changes_nothing(spark, scratch, monkeypatch):
    rows = spark.range(50).selectExpr("id", "id % 2 as part")
    publish(rows.repartition(9), scratch + "/t", ["part"])
    monkeypatch.setattr(compaction, "switch_to", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        compaction.compact(spark, scratch + "/t", rows.schema, "part")
    assert_rows_match(read_published(spark, scratch + "/t", rows.schema).collect(), rows.collect())

"""Restart behaviour of the streaming jobs: stop, deliver more files, resume; no row lost or repeated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_rows_match
from tests.rows import raw_frame, raw_row
from wardlake.plans.silver import clean_full
from wardlake.schemas import DISEASE_PAYLOADS
from wardlake.sources.versions import publish, read_published
from wardlake.streaming.admissions import daily_counts, ingest_admissions
from wardlake.streaming.disease import latest_counts, status_windows


def _deliver(spark, rows, folder):
    raw_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(folder)


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    src = scratch + "/landing"
    first = [raw_row(name="A"), raw_row(name="B", hospital=None), raw_row(name="A")]
    second = [raw_row(name=" a "), raw_row(name="C", date_of_admission="2019-03-01",
                                            discharge_date="2019-03-04"), raw_row(name="D", age=-1)]
    _deliver(spark, first, src + "/part1")
    silver, ckpt = scratch + "/silver", scratch + "/ckpt"
    ingest_admissions(spark, src + "/part1", silver, ckpt)
    # The second delivery lands in the same folder the stream watches from now on.
    _deliver(spark, second, src + "/part2")
    spark.read.parquet(src + "/part1").unionByName(spark.read.parquet(src + "/part2")).coalesce(1) \
        .write.parquet(src + "/all")
    got = ingest_admissions(spark, src + "/all", scratch + "/silver2", scratch + "/ckpt2",
                            max_files_per_trigger=1)
    expected = clean_full(raw_frame(spark, first + second), "yyyy-MM-dd")
    assert_rows_match(got.collect(), expected.collect())
    # Restarting on the same checkpoint with nothing new changes nothing.
    again = ingest_admissions(spark, src + "/all", scratch + "/silver2", scratch + "/ckpt2")
    assert again.count() == expected.count()


def test_ingest_dedups_across_batches_and_restarts(spark, scratch):
    src = scratch + "/landing"
    batches = [
        [raw_row(name="A"), raw_row(name="B")],
        [raw_row(name="a"), raw_row(name="C"), raw_row(name="N", medical_condition=None)],  # copy of A
        [raw_row(name="B"), raw_row(name="E", date_of_admission="2019-01-01", discharge_date="2019-01-02"),
         raw_row(name="N", medical_condition="Unknown"), raw_row(name="N", medical_condition=None)],
    ]
    silver, ckpt = scratch + "/silver", scratch + "/ckpt"
    for i, rows in enumerate(batches):
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(src)
        got = ingest_admissions(spark, src, silver, ckpt, max_files_per_trigger=1)
        seen = [r for b in batches[: i + 1] for r in b]
        assert_rows_match(got.collect(), clean_full(raw_frame(spark, seen), "yyyy-MM-dd").collect())
    counts = daily_counts(spark, silver, scratch + "/counts", scratch + "/counts-ckpt")
    assert sorted((r.admission_date, r.admissions) for r in counts.collect()) == [
        (dt.date(2019, 1, 1), 1), (dt.date(2024, 1, 5), 5)]
    # A late record for an old date, then a restart of the counting stream.
    raw_frame(spark, [raw_row(name="F", date_of_admission="2019-01-01", discharge_date="2019-01-03")]) \
        .coalesce(1).write.mode("append").parquet(src)
    ingest_admissions(spark, src, silver, ckpt)
    counts = daily_counts(spark, silver, scratch + "/counts", scratch + "/counts-ckpt")
    assert sorted((r.admission_date, r.admissions) for r in counts.collect()) == [
        (dt.date(2019, 1, 1), 2), (dt.date(2024, 1, 5), 5)]


def test_ingest_keeps_its_state_on_disk_and_resumes_older_checkpoints(spark, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    src = scratch + "/landing"
    _deliver(spark, [raw_row(name="A"), raw_row(name="B")], src + "/part1")
    spark.conf.set(provider, heap)
    try:
        ingest_admissions(spark, src + "/*", scratch + "/old", scratch + "/old-ckpt")
    finally:
        spark.conf.unset(provider)
    ingest_admissions(spark, src + "/*", scratch + "/new", scratch + "/new-ckpt")
    assert spark.conf.get(provider, None) is None
    _deliver(spark, [raw_row(name="a"), raw_row(name="C")], src + "/part2")
    for sink, store in (("old", "HDFSBacked"), ("new", "RocksDB")):
        got = ingest_admissions(spark, src + "/*", f"{scratch}/{sink}", f"{scratch}/{sink}-ckpt")
        assert sorted(r.patient_name for r in got.collect()) == ["A", "B", "C"]
        offsets = spark.read.text(f"{scratch}/{sink}-ckpt/offsets")
        assert offsets.where(F.col("value").contains(store + "StateStoreProvider")).count() == 2


def _payload_rows(spark, rows):
    return spark.createDataFrame(rows, DISEASE_PAYLOADS)


def test_a_single_file_is_found_by_its_uri(spark, scratch):
    _deliver(spark, [raw_row(name="A"), raw_row(name="B")], scratch + "/landing")
    (file,) = spark.read.parquet(scratch + "/landing").inputFiles()
    for path in (file, file.removeprefix("file://")):
        sink = scratch + f"/{len(path)}"
        assert ingest_admissions(spark, path, sink + "/silver", sink + "/ckpt").count() == 2


def test_readers_keep_the_result_they_opened(spark, scratch):
    assert read_published(spark, scratch + "/numbers", spark.range(0).schema).count() == 0
    publish(spark.range(3), scratch + "/numbers")
    opened = read_published(spark, scratch + "/numbers", spark.range(0).schema)
    publish(spark.range(5), scratch + "/numbers")
    assert opened.count() == 3
    assert read_published(spark, scratch + "/numbers", spark.range(0).schema).count() == 5

"""The two cleaning profiles that turn raw admission records into silver.

The full profile is the production one: renames, name cleaning, whole-row deduplication, required columns,
defaults, the age range, one date pattern for the whole table, stay and derived bands. Its output feeds every
view, report and measure. The light profile keeps the raw column names and fewer rules.

Step order matters and is kept: names are cleaned before deduplication, so copies that differ only in name
case or padding merge, and defaults are filled after it, so a row with a NULL condition and its copy with
``Unknown`` both survive.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.bands import full_age_group, light_age_group, season
from wardlake.functions.dates import iso_calendar_date
from wardlake.functions.names import title_name
from wardlake.operators.cleaning import (
    deal_evenly,
    dedup_rows,
    detect_date_pattern,
    drop_nulls,
    fill_defaults,
    filter_range,
    in_range,
    length_of_stay,
    normalize_names,
    not_null,
    parse_dates,
    rename_columns,
    row_hash,
)
from wardlake.schemas import (
    AGE_RANGE,
    DATE_PATTERNS,
    FILL_DEFAULTS,
    FULL_RENAMES,
    NAME_COLUMNS,
    REQUIRED_COLUMNS,
    SILVER,
    SILVER_LIGHT,
)
from wardlake.sources.admissions import read_admissions
from wardlake.sources.files import check_column_names, read_table, write_table

log = logging.getLogger(__name__)

# Rows that a task of a load compares and writes: some hundred MB of memory, and a file of about 30 MB.
PARTITION_ROWS = 1_000_000

# Raw columns that decide whether a row can reach silver before its dates are parsed.
_RAW_REQUIRED = tuple({v: k for k, v in FULL_RENAMES.items()}.get(c, c) for c in REQUIRED_COLUMNS)


def raw_admission_candidates(raw: DataFrame) -> DataFrame:
    """Raw rows that pass the full profile's row-level rules before date parsing (required columns present,
    age in range), which are exactly the rows whose admission text decides the date pattern.

    Deduplication keeps one row of every set of copies, so it cannot change whether some row matches;
    probing raw rows therefore avoids a shuffle and reads only five columns.
    """
    return raw.where(not_null(_RAW_REQUIRED) & in_range("age", *AGE_RANGE))


def detect_full_date_pattern(raw: DataFrame, patterns: Sequence[str] = DATE_PATTERNS) -> str:
    """Date pattern of the full profile: the first of ``patterns`` that reads some admission date.

    When none does, every admission date fails whichever pattern is used, so the first one is returned and
    the date filter removes all rows.
    """
    chosen = detect_date_pattern(raw_admission_candidates(raw), "date_of_admission", patterns)
    return chosen if chosen is not None else patterns[0]


def _count(obs: Mapping[str, Observation] | None, name: str, df: DataFrame) -> DataFrame:
    if obs and name in obs:
        return df.observe(obs[name], F.count(F.lit(1)).alias("rows"))
    return df


def clean_full(
    raw: DataFrame,
    date_pattern: str | None = None,
    observations: Mapping[str, Observation] | None = None,
    gather_by_age_group: bool = False,
) -> DataFrame:
    """Full-profile silver from raw admission records.

    ``date_pattern`` skips detection. ``observations`` may hold :class:`Observation` objects named
    ``deduplicated``, ``required``, ``age_filtered``, ``dated`` and ``cleaned``; each receives a
    ``rows`` count when an action runs the returned plan, so one write fills them all without re-reading the
    input. ``gather_by_age_group`` gives each partition rows of one age group only, for a write partitioned by it. Copies
    have the same age, so the shuffle that brings them together does this too; it comes before the counts, so a repeated
    stage never counts rows twice.
    """
    pattern = date_pattern or detect_full_date_pattern(raw)
    df = rename_columns(raw, FULL_RENAMES)
    df = normalize_names(df, NAME_COLUMNS, trim=True)
    if gather_by_age_group:
        lot = row_hash(df)[0]
        df = df.withColumn("age_group", full_age_group("age"))
        sizes = df.groupBy("age_group").count().collect()
        df = deal_evenly(df, "age_group", {r["age_group"]: -(-r["count"] // PARTITION_ROWS) for r in sizes}, lot)
        df = df.dropDuplicates().drop("_piece")
    else:
        df = dedup_rows(df).withColumn("age_group", full_age_group("age"))
    df = _count(observations, "deduplicated", df)
    df = _count(observations, "required", drop_nulls(df, REQUIRED_COLUMNS))
    df = fill_defaults(df, FILL_DEFAULTS)
    df = _count(observations, "age_filtered", filter_range(df, "age", *AGE_RANGE))
    df = parse_dates(df, ("admission_date", "discharge_date"), pattern)
    df = _count(observations, "dated", drop_nulls(df, ("admission_date", "discharge_date")))
    df = df.withColumn("length_of_stay", length_of_stay("admission_date", "discharge_date"))
    df = filter_range(df, "length_of_stay", 0, None)
    df = df.withColumn("admission_season", season("admission_date"))
    return _count(observations, "cleaned", df.select(*SILVER.fieldNames()))


def clean_light(raw: DataFrame) -> DataFrame:
    """Light-profile silver: raw column names, the patient name title-cased without trimming, whole-row
    deduplication, and every row with a NULL anywhere removed. The stay is read from ISO calendar dates and
    is NULL (the row stays) when either date is not one; negative stays and any age stay; dates stay text."""
    df = raw.withColumn("name", title_name("name", trim=False))
    df = dedup_rows(drop_nulls(df))
    df = df.withColumns(
        {
            "Length_of_Stay": F.datediff(
                iso_calendar_date("discharge_date"), iso_calendar_date("date_of_admission")
            ),
            "Age_Group": light_age_group("age"),
        }
    )
    return df.select(*SILVER_LIGHT.fieldNames())


@dataclass
class SilverLoad:
    """Outcome of a silver load: the table read back and what the run reported."""

    table: DataFrame
    path: str
    date_pattern: str | None = None
    loaded_rows: int | None = None
    duplicate_rows: int | None = None
    required_rows: int | None = None
    age_filtered_rows: int | None = None
    dated_rows: int | None = None
    written_rows: int | None = None
    read_back_rows: int | None = None
    bad_column_names: list[tuple[str, str]] = field(default_factory=list)


def load_silver_full(
    spark: SparkSession,
    raw: DataFrame,
    path: str,
    date_pattern: str | None = None,
) -> SilverLoad:
    """Clean ``raw`` with the full profile, write it to ``path`` partitioned by ``age_group`` (replacing earlier output)
    and read it back. The number of files follows the bytes in each age group, not the tasks that clean them.

    The raw input is read twice at most: once by the date-pattern probe (a few columns, usually a fraction
    of one partition) and once by the write. Row counts after deduplication, after the age filter and at write are
    collected by observers during that single write.
    """
    pattern = date_pattern or detect_full_date_pattern(raw)
    log.info("date pattern: %s", pattern)
    obs = {k: Observation(k) for k in ("deduplicated", "required", "age_filtered", "dated", "cleaned")}
    silver = clean_full(raw, pattern, obs, gather_by_age_group=True)
    bad = check_column_names(silver)
    write_table(silver, path, partition_by=("age_group",), on_bad_names="skip")
    counts = {k: o.get.get("rows", 0) for k, o in obs.items()}
    table = read_table(spark, path, SILVER)
    loaded, read_back = raw.count(), table.count()
    result = SilverLoad(
        table=table,
        path=path,
        date_pattern=pattern,
        loaded_rows=loaded,
        duplicate_rows=loaded - counts["deduplicated"],
        required_rows=counts["required"],
        age_filtered_rows=counts["age_filtered"],
        dated_rows=counts["dated"],
        written_rows=counts["cleaned"],
        read_back_rows=read_back,
        bad_column_names=bad,
    )
    log.info(
        "silver load: %d rows loaded, %d duplicates removed, %d after the age filter, %d written, %d read back",
        result.loaded_rows,
        result.duplicate_rows,
        result.age_filtered_rows,
        result.written_rows,
        result.read_back_rows,
    )
    return result


def load_silver_from_csv(spark: SparkSession, export: str, landed: str, path: str) -> SilverLoad:
    """Load the hospital's CSV export at ``export`` into full-profile silver at ``path``. The export is parsed once, into
    a typed raw table at ``landed``, which later loads and data-quality reports can read too."""
    write_table(read_admissions(spark, export, fmt="csv"), landed)
    return load_silver_full(spark, read_admissions(spark, landed), path)


def load_silver_light(spark: SparkSession, raw: DataFrame, path: str) -> SilverLoad:
    """Clean ``raw`` with the light profile, write it unpartitioned to ``path`` (replacing earlier output)
    and read it back."""
    silver = clean_light(raw)
    write_table(silver, path)
    table = read_table(spark, path, SILVER_LIGHT)
    return SilverLoad(table=table, path=path)

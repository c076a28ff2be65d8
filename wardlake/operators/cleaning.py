"""Cleaning steps of the admission profiles, each a plain DataFrame -> DataFrame transformation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import strict_date
from wardlake.functions.names import title_name
from wardlake.schemas import DATE_PATTERNS


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact-case name in a single projection; names absent from ``df`` are skipped."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def underscore_columns(df: DataFrame) -> DataFrame:
    """Replace each space in every column name with ``_``, keeping case (``Blood Type`` -> ``Blood_Type``)."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def normalize_names(df: DataFrame, cols: Iterable[str], trim: bool = True) -> DataFrame:
    """Trim (optionally) and title-case the given name columns; see :func:`title_name`."""
    return df.withColumns({c: title_name(c, trim=trim) for c in cols})


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column, NULLs comparing equal.

    Rows are dealt out by all their columns first, so one busy hospital or patient cannot skew it. Comparing them before
    that would make each task hold nearly all rows that it reads, as few have a copy, and spill them.
    """
    return df.repartition(*df.columns).dropDuplicates()


def row_hash(df: DataFrame) -> list[Column]:
    """128 bits in two columns that are the same for equal rows only, NULLs comparing equal. Hashing skips NULLs, so
    where they are is hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return [F.xxhash64(F.lit(seed), nulls, *df.columns).alias(f"_hash{seed}") for seed in (1, 2)]


def deal_evenly(df: DataFrame, column: str, pieces: Mapping[str | None, int], lot: Column) -> DataFrame:
    """Give each value of ``column`` as many partitions of its own as ``pieces`` says, and deal its rows among them by the
    whole number ``lot``."""
    place, count, total = F.lit(0), F.lit(1), 0
    for value, n in pieces.items():
        here = F.col(column).eqNullSafe(F.lit(value))
        place, count = F.when(here, total).otherwise(place), F.when(here, n).otherwise(count)
        total += n
    return df.withColumn("_piece", (place + F.pmod(lot, count)).cast("int")).repartitionById(max(total, 1), "_piece")


def not_null(cols: Iterable[str]) -> Column:
    """True when none of ``cols`` is NULL (NaN is a value here, not a NULL)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL in any of ``subset`` (all columns by default)."""
    return df.where(not_null(subset if subset is not None else df.columns))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULLs with per-column defaults."""
    return df.na.fill(dict(defaults))


def in_range(col: str, low: int | None, high: int | None) -> Column:
    """``low <= col <= high`` with either bound optional; NULL counts as outside."""
    c = F.col(col)
    cond = c.isNotNull()
    if low is not None:
        cond = cond & (c >= low)
    if high is not None:
        cond = cond & (c <= high)
    return cond


def filter_range(df: DataFrame, col: str, low: int | None, high: int | None) -> DataFrame:
    """Keep rows with ``low <= col <= high``, both inclusive and either optional."""
    return df.where(in_range(col, low, high))


def detect_date_pattern(
    df: DataFrame,
    col: str,
    patterns: Sequence[str] = DATE_PATTERNS,
    where: Column | None = None,
) -> str | None:
    """The first pattern in which some value of ``col`` (among rows matching ``where``) is wholly a real date.

    Each probe stops at its first hit and scans partitions incrementally, so a common pattern is found after
    reading a little of the input; only a pattern with no hit at all costs a full scan of the few columns
    involved. Returns None when no pattern reads any value.
    """
    base = df if where is None else df.where(where)
    for pattern in patterns:
        if base.where(strict_date(col, pattern).isNotNull()).select(F.lit(1)).take(1):
            return pattern
    return None


def parse_dates(df: DataFrame, cols: Iterable[str], pattern: str) -> DataFrame:
    """Parse text date columns with one pattern; text that is not wholly a real date becomes NULL."""
    return df.withColumns({c: strict_date(c, pattern) for c in cols})


def length_of_stay(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; a same-day stay is 0 and a discharge before admission negative."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s)

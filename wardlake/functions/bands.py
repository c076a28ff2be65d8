"""Banding of ages and months.

A NULL input falls through to the last label (``Senior`` or ``Fall``), as the cleaning profiles expect; both
profiles remove NULL ages and dates before banding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.schemas import FULL_AGE_BANDS, LAST_SEASON, LIGHT_AGE_BANDS, OLDEST_BAND, SEASONS


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def age_band(col: Column | str, bands: Sequence[tuple[int, str]], otherwise: str) -> Column:
    """Label of the first band whose exclusive upper bound exceeds the value, else ``otherwise``."""
    c = _c(col)
    expr = None
    for upper, label in bands:
        expr = F.when(c < upper, label) if expr is None else expr.when(c < upper, label)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def full_age_group(col: Column | str) -> Column:
    """Child under 18, Young_Adult under 35, Adult under 50, Middle_Age under 65, else Senior."""
    return age_band(col, FULL_AGE_BANDS, OLDEST_BAND)


def light_age_group(col: Column | str) -> Column:
    """Young under 35, Middle under 60, else Senior."""
    return age_band(col, LIGHT_AGE_BANDS, OLDEST_BAND)


def season(date_col: Column | str) -> Column:
    """Winter for December to February, Spring March to May, Summer June to August, else Fall."""
    month = F.month(_c(date_col))
    expr = None
    for months, label in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(LAST_SEASON)

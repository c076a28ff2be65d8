"""Quantiles per group.

For a value with few distinct levels (whole days of stay) the exact quantile comes from a histogram: counts
per (group, value) are aggregated map-side, a running count over each group's levels finds the first level
reaching rank ceil(q * n). For continuous values (bills) Spark's mergeable quantile sketch is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank(q: float, total: Column) -> Column:
    # ceil(q * n) in exact decimal arithmetic (0.9 * 10 must give 9, not 10), at least 1.
    return F.greatest(F.ceil(F.lit(str(q)).cast("decimal(12,10)") * total), F.lit(1))


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, quantiles: Mapping[str, float], count_as: str
) -> DataFrame:
    """Per group: ``count_as`` (rows with a non-NULL value) and, per output name, the value at 1-based rank
    ceil(q * n) in ascending order. Suited to values with a bounded number of distinct levels."""
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*groups).orderBy(value)
    hist = hist.withColumns(
        {
            "_cum": F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_total": F.sum("_n").over(Window.partitionBy(*groups)),
        }
    )
    picks = [
        F.min(F.when(F.col("_cum") >= _rank(q, F.col("_total")), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return hist.groupBy(*groups).agg(F.max("_total").cast("bigint").alias(count_as), *picks)


def approx_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_as: str,
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: ``count_as`` (non-NULL values) and approximate quantiles whose rank error is at most
    n / ``accuracy``; each returned value is one of the group's values, NULL when there is none."""
    qs = list(quantiles.values())
    sketch = F.percentile_approx(F.col(value), qs, accuracy)
    agg = df.groupBy(*groups).agg(F.count(value).alias(count_as), sketch.alias("_q"))
    return agg.select(
        *groups, count_as, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]
    )

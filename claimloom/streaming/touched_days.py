"""Date filters that limit a table scan to the dates a batch can affect."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_DAYS = 16
# Above this limit, the closest ranges are merged, which can only widen the filter.
MAX_RANGES = 32


def build_date_range_filter(df: DataFrame, column: str, margin_days: int = 0) -> Column:
    """Build a predicate on ``column`` that matches at least all dates within ``margin_days`` of any date in ``df``.

    Nulls match if ``df`` has a null date. The predicate is a few literal ranges, so it is pushed down to the Parquet
    scan and skips unaffected history. An outlying placeholder date adds one range instead of spanning a century.
    """
    bucket = F.floor(F.unix_date(column) / SPAN_DAYS).alias("span")
    buckets = {row.span for row in df.select(bucket).distinct().collect()}
    ordered = sorted(buckets - {None})
    gaps = [
        (before, after)
        for before, after in zip(ordered, ordered[1:])
        if after - before > 1
    ]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1])
    starts = ordered[:1] + [after for _, after in gaps]
    ends = [before for before, _ in gaps] + ordered[-1:]

    def date_lit(epoch_day: int) -> Column:
        return F.date_from_unix_date(F.lit(epoch_day))

    ranges = [
        F.col(column).between(
            date_lit(start * SPAN_DAYS - margin_days),
            date_lit((end + 1) * SPAN_DAYS - 1 + margin_days),
        )
        for start, end in zip(starts, ends)
    ]
    in_range = reduce(or_, ranges, F.lit(False))
    return (
        F.isnull(column) | in_range
        if None in buckets
        else F.isnotnull(column) & in_range
    )

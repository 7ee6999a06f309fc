"""Keyed time-series operators: deduplication, lags, rolling windows, gap
filling, grid completion, peaks and top-k.

Windows here are always partitioned by a series key (zone, station, run).
After deduplication a series holds at most one row per hour of its time
span, so the largest window partition is bounded by the span (8,784 rows per
year), not by the size of the table; scale comes from the number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence, latest: bool = False) -> DataFrame:
    """One whole row per key: the row with the smallest ``order`` tuple
    (or the largest, with ``latest=True``); the other columns decide ties.

    Rows are shuffled and sorted once. A grouped ``min`` of a struct would sort
    them before the shuffle too, and so would a filtered row number; as few keys
    repeat, neither would have much to drop there.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    named = {c for c in order if isinstance(c, str)}
    ranked = [c.desc() if latest else c.asc() for c in _cols([*order, *[c for c in others if c not in named]])]
    before = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*ranked))
    return df.withColumn("_before", before).filter(F.col("_before").isNull()).select(*keys, *others)


def lag_rows(df: DataFrame, keys: Sequence[str], order: str, col: str, n: int, out: str) -> DataFrame:
    """Value ``n`` rows earlier within the series (null for the first ``n`` rows)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(out, F.lag(col, n).over(w))


def rolling_columns(keys: Sequence[str], order: str, col: str, k: int = 24, include_current: bool = True) -> dict[str, Column]:
    """Rolling mean and max over ``k`` rows, null unless all ``k`` values exist."""
    w = Window.partitionBy(*keys).orderBy(order)
    frame = w.rowsBetween(-(k - 1), 0) if include_current else w.rowsBetween(-k, -1)
    full = F.count(col).over(frame) == k
    return {
        "mean": F.when(full, F.avg(col).over(frame)),
        "max": F.when(full, F.max(col).over(frame)),
    }


def fill_linear(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Linear interpolation by row position between the nearest non-null
    neighbours; edge gaps take the nearest value; an all-null series stays null.

    Uses two running frames (ascending and descending) rather than a frame
    ending at unbounded following, which costs quadratic time per partition.
    """
    asc = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    run_asc = asc.rowsBetween(Window.unboundedPreceding, 0)
    run_desc = desc.rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("_pos", F.row_number().over(asc))
    prev = {c: F.last(F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))), True).over(run_asc) for c in cols}
    out = out.withColumns({f"_prev_{c}": e for c, e in prev.items()})
    nxt = {c: F.last(F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))), True).over(run_desc) for c in cols}
    out = out.withColumns({f"_next_{c}": e for c, e in nxt.items()})
    filled = {}
    for c in cols:
        p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        frac = (F.col("_pos") - p.p) / (n.p - p.p)
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(p.isNotNull() & n.isNotNull(), (F.lit(1.0) - frac) * p.v + frac * n.v)
            .otherwise(F.coalesce(p.v, n.v))
        )
    out = out.withColumns(filled)
    return out.drop("_pos", *[f"_prev_{c}" for c in cols], *[f"_next_{c}" for c in cols])


def fill_carry(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Carries text forward, then backward; the empty string counts as missing."""
    asc = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumns({f"_fwd_{c}": F.last(F.nullif(F.col(c), F.lit("")), True).over(asc) for c in cols})
    out = out.withColumns({f"_bwd_{c}": F.last(F.nullif(F.col(c), F.lit("")), True).over(desc) for c in cols})
    out = out.withColumns({c: F.coalesce(F.col(f"_fwd_{c}"), F.col(f"_bwd_{c}")) for c in cols})
    return out.drop(*[f"_fwd_{c}" for c in cols], *[f"_bwd_{c}" for c in cols])


def complete_grid(df: DataFrame, group_keys: Sequence[str], grid: DataFrame, grid_join: Sequence[str], time_col: str) -> DataFrame:
    """Adds a null row for every grid time missing from an existing group.

    ``grid`` lists the expected ``time_col`` values per ``grid_join`` key (for
    example the target hours of each forecast run), so each group meets only
    the hours of its own key; groups come only from ``df``. Rows of ``df`` off
    the grid are dropped.
    """
    if not grid_join:
        raise ValueError("complete_grid needs the key that ties groups to their grid")
    groups = df.select(*group_keys).distinct()
    expected = groups.join(grid, list(grid_join), "inner")
    return expected.join(df, list(group_keys) + [time_col], "left")


def peak_of(value: str, hour: str, ts: str) -> Column:
    """Aggregate: ``hour`` of the greatest non-null ``value``, earliest ``ts`` on ties."""
    key = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), (-F.unix_micros(F.col(ts).cast("timestamp"))).alias("t")))
    return F.max_by(F.col(hour), key)


def rank_top(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Row number within each key group by ``order`` (ties broken by ``order``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))

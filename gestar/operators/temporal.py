"""Reusable table helpers for dated records.

* ``fan_out_snapshots`` attaches every requested snapshot date whose look-back
  window holds an event, by filtering a literal date array and exploding it:
  no join, and the date list is the only thing shipped to tasks.
* ``interval_join`` is an equi-join on a key plus a date range. The range side
  is split into fixed-width date buckets, so a key that holds a large share of
  the rows (a placeholder patient, say) spreads over many join keys instead of
  landing in one task; the exact range test runs after the equi-join.
* ``day_join`` is the same join for a range side whose other side holds few rows per
  key and day. A key then has no more rows than its history has days, so
  the range is a plain condition and no row is copied.
* ``sequence_number`` numbers rows per group by date without sorting a whole
  group in one task: it counts rows per (group, date), runs a window over the
  (bounded) distinct dates, and numbers rows only within one date.
* ``top_per_group`` keeps the first row of each group under a total order.
  It is an aggregate, ``min(struct(sort keys, row))``, so it combines on the
  map side: a key holding a third of all rows is reduced within each input
  task before the shuffle instead of being sorted whole in one task.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise_dates(dates: Iterable[date | str]) -> list[date]:
    out = {date.fromisoformat(d) if isinstance(d, str) else d for d in dates}
    if not out:
        raise ValueError("at least one snapshot date is required")
    return sorted(out)


def dates_array(dates: Sequence[date]) -> Column:
    return F.array(*[F.lit(d) for d in dates])


def fan_out_snapshots(df: DataFrame, event_date: str, dates: Sequence[date], lookback_days: int) -> DataFrame:
    """One copy of each row per snapshot ``s`` with ``s - lookback <= event_date <= s``.

    Rows outside every window are pruned first with literal bounds, which also
    reach the Parquet scan when ``event_date`` is a plain column.
    """
    lo, hi = min(dates), max(dates)
    d = F.col(event_date)
    kept = df.where(d.isNotNull() & (d <= F.lit(hi)) & (d >= F.date_sub(F.lit(lo), lookback_days)))
    snaps = F.filter(
        dates_array(dates), lambda s: (d <= s) & (d >= F.date_sub(s, lookback_days))
    )
    return kept.withColumn("data_snapshot", F.explode(snaps))


def dated_near(df: DataFrame, day: str, dates: Sequence[date] | None, before: int = 0, after: int = 0) -> DataFrame:
    """Rows whose ``day`` lies between ``before`` days ahead of the first snapshot date and
    ``after`` days past the last; all rows when ``dates`` is None.

    The bounds are literals, so they reach the Parquet scan when ``day`` is a plain column."""
    if dates is None:
        return df
    lo, hi = min(dates) - timedelta(days=before), max(dates) + timedelta(days=after)
    return df.where(F.col(day).between(F.lit(lo), F.lit(hi)))


def _bucket(d: Column, width: int) -> Column:
    return F.floor(F.unix_date(d) / F.lit(width)).cast("long")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    lo: Column,
    hi: Column,
    right_date: str,
    bucket_days: int = 31,
    how: str = "inner",
) -> DataFrame:
    """Join ``left`` and ``right`` on ``key`` and ``lo <= right[right_date] <= hi``.

    ``lo`` and ``hi`` are expressions over ``left``. Each left row is copied to
    the date buckets its range covers, each right row goes to the bucket of its
    date, and the join is an equi-join on (key, bucket) with the exact range as
    a residual condition. Rows with a NULL bound or date never match.

    With ``how="left"`` every left row is kept once per bucket it covers, with
    NULL right columns where nothing matched; callers aggregate back to one row
    per left row (see ``first_match``).
    """
    l = left.withColumn("_lo", lo).withColumn("_hi", hi)
    if how == "inner":
        l = l.where(F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & (F.col("_lo") <= F.col("_hi")))
    span = F.sequence(_bucket(F.col("_lo"), bucket_days), _bucket(F.col("_hi"), bucket_days))
    valid = F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & (F.col("_lo") <= F.col("_hi"))
    l = l.withColumn("_bucket", F.explode(F.when(valid, span).otherwise(F.array(F.lit(None).cast("long")))))
    r = right.where(F.col(right_date).isNotNull()).withColumn("_bucket", _bucket(F.col(right_date), bucket_days))
    lb, rb = l.alias("_l"), r.alias("_r")
    rd = F.col(f"_r.{right_date}")
    cond = (
        (F.col(f"_l.{key}") == F.col(f"_r.{key}")) & (F.col("_l._bucket") == F.col("_r._bucket"))
        & (rd >= F.col("_l._lo")) & (rd <= F.col("_l._hi"))
    )
    joined = lb.join(rb, cond, how)
    right_only = [c for c in r.columns if c not in ("_bucket",) and c not in l.columns]
    shared = [c for c in r.columns if c in l.columns and c not in (key, "_bucket")]
    if shared:
        raise ValueError(f"interval_join: columns {shared} exist on both sides")
    cols = [F.col(f"_l.{c}") for c in l.columns if c not in ("_bucket", "_lo", "_hi")]
    return joined.select(*cols, *[F.col(f"_r.{c}") for c in right_only])


def day_join(left: DataFrame, right: DataFrame, key: str, lo: Column, hi: Column, right_date: str,
             how: str = "inner") -> DataFrame:
    """``interval_join`` for a ``right`` that has been reduced to a few rows per ``key`` and day.

    Both sides meet on ``key`` alone. The result stays partitioned by it, so steps that group by
    the key and more columns need no further shuffle. With ``how="left"`` a left row without a
    match is kept once.
    """
    shared = [c for c in right.columns if c in left.columns and c != key]
    if shared:
        raise ValueError(f"day_join: columns {shared} exist on both sides")
    l = left.withColumn("_lo", lo).withColumn("_hi", hi).alias("_l")
    day = F.col(f"_r.{right_date}")
    cond = (F.col(f"_l.{key}") == F.col(f"_r.{key}")) & (day >= F.col("_l._lo")) & (day <= F.col("_l._hi"))
    return l.join(right.alias("_r"), cond, how).select(
        *[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in right.columns if c != key])


def first_match(joined: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str],
                present: str, name: str = "m") -> DataFrame:
    """Collapse a left ``interval_join`` to one row per ``keys``: ``name`` is the smallest
    struct(order..., payload...) among matched rows (``present`` not NULL), else NULL."""
    best = F.min(F.when(F.col(present).isNotNull(), F.struct(*order, *payload)))
    return joined.groupBy(*keys).agg(best.alias(name))


def sequence_number(df: DataFrame, keys: Sequence[str], date_col: str, tie_col: str | Sequence[str],
                    name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``keys`` in (``date_col``, ``tie_col``...) order.

    Equivalent to ``row_number()`` over the whole group, computed in three
    bounded steps so that a group with millions of rows is not sorted in one task.
    """
    keys = list(keys)
    ties = [tie_col] if isinstance(tie_col, str) else list(tie_col)
    per_day = df.groupBy(*keys, date_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    within = Window.partitionBy(*keys, date_col).orderBy(*ties)
    return (
        df.join(offsets, [*keys, date_col], "inner")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_offset")
    )


class SortKey:
    """One sort key of ``top_per_group``: a column, its direction and where NULLs go."""

    def __init__(self, col: Column | str, descending: bool, nulls_first: bool):
        self.col = F.col(col) if isinstance(col, str) else col
        self.descending = descending
        self.nulls_first = nulls_first


def asc(col: Column | str, nulls_first: bool = True) -> SortKey:
    return SortKey(col, False, nulls_first)


def desc(col: Column | str, nulls_first: bool = False) -> SortKey:
    return SortKey(col, True, nulls_first)


def _ascending_value(c: Column, data_type: T.DataType) -> Column | None:
    """An expression whose ascending order is the descending order of ``c``, or None
    when the type has no such form (text)."""
    if isinstance(data_type, T.BooleanType):
        return ~c
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.bitwise_not(c)  # -x - 1: reverses the order and cannot overflow
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.struct((~F.isnan(c)).alias("a"), (-c).alias("b"))  # NaN sorts above every number
    if isinstance(data_type, T.DecimalType):
        return -c
    if isinstance(data_type, T.DateType):
        return -F.unix_date(c)
    if isinstance(data_type, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(data_type, T.TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return None


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[SortKey]) -> DataFrame:
    """First row of each ``keys`` group under ``order`` (which should be total).

    Computed as ``min(struct(k0, k1, ..., row))`` per group, where each sort key
    becomes a NULL-placement flag and a value whose ascending order is the
    requested one. The aggregate is partial on the map side, so a hot key never
    gathers in one task. Descending text keys have no such form; with one of
    them the first row comes from a ``row_number()`` window instead.
    """
    keys = list(keys)
    types = df.select(*[k.col for k in order]).schema.fields
    fields: list[Column] = []
    for i, (k, f) in enumerate(zip(order, types)):
        value = _ascending_value(k.col, f.dataType) if k.descending else k.col
        if value is None:
            w = Window.partitionBy(*keys).orderBy(*[_window_order(x) for x in order])
            return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
        flag = k.col.isNotNull() if k.nulls_first else k.col.isNull()
        fields += [flag.alias(f"_n{i}"), value.alias(f"_v{i}")]
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*fields, F.struct(*rest).alias("_row")) if rest else F.struct(*fields)
    best = df.groupBy(*keys).agg(F.min(row).alias("_best"))
    return best.select(*[F.col(c) for c in keys], *[F.col("_best._row")[c].alias(c) for c in rest]).select(
        *df.columns
    )


def _window_order(k: SortKey) -> Column:
    if k.descending:
        return k.col.desc_nulls_first() if k.nulls_first else k.col.desc_nulls_last()
    return k.col.asc_nulls_first() if k.nulls_first else k.col.asc_nulls_last()

"""Row selection operators: one row per key, top rows per group, global positions.

Picking one row per key is written as an aggregate of ``min(struct(sort key, row))``
rather than a window.  The aggregate is combined map-side (partial aggregation), so
a key holding a third of all rows (a trending video polled all day) is reduced in
every task before the shuffle instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstat.session import new_table_dir
from pyspark.sql import types as T


@dataclass(frozen=True)
class By:
    """One ordering term: a column (name or Column), direction and null placement."""
    col: str | Column
    desc: bool = False
    nulls_last: bool | None = None  # None means nulls last

    def column(self) -> Column:
        return F.col(self.col) if isinstance(self.col, str) else self.col


def asc(col, nulls_last: bool = True) -> By:
    return By(col, False, nulls_last)


def desc(col, nulls_last: bool = True) -> By:
    return By(col, True, nulls_last)


def _negatable(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                              T.DoubleType, T.DecimalType, T.DateType, T.TimestampType,
                              T.TimestampNTZType, T.BooleanType))


def _flip(c: Column, dtype: T.DataType) -> Column:
    """A value that orders in reverse of ``c``."""
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.BooleanType):
        return ~c
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return -c.cast("long")
    return -c


def _dtype(df: DataFrame, o: By) -> T.DataType:
    if isinstance(o.col, str) and o.col in df.columns:
        return df.schema[o.col].dataType
    return df.select(o.column().alias("_x")).schema["_x"].dataType


def _sort_struct(df: DataFrame, order: Sequence[By], use_max: bool) -> Column | None:
    parts = []
    for i, o in enumerate(order):
        c = o.column()
        dtype = _dtype(df, o)
        want_reverse = o.desc != use_max
        nulls_last = True if o.nulls_last is None else o.nulls_last
        # With min(): a flag that is false for values sorts them before nulls.
        flag = c.isNull() if nulls_last else c.isNotNull()
        if use_max:
            flag = ~flag
        if want_reverse:
            if not _negatable(dtype):
                return None
            c = _flip(c, dtype)
        parts.append(flag.alias(f"n{i}"))
        parts.append(c.alias(f"v{i}"))
    return F.struct(*parts)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[By],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first row under ``order`` (a full tie-break makes it
    deterministic).  Returns ``columns`` (default all) of that row."""
    cols = list(columns) if columns is not None else df.columns
    payload = F.struct(*[F.col(c) for c in cols])
    for use_max in (False, True):
        key = _sort_struct(df, order, use_max)
        if key is not None:
            agg = F.max if use_max else F.min
            picked = df.groupBy(*keys).agg(agg(F.struct(key.alias("k"), payload.alias("r"))).alias("p"))
            return picked.select(*[F.col("p.r")[c].alias(c) for c in cols])
    # Mixed directions on text columns: fall back to a window (sort within key).
    w = Window.partitionBy(*keys).orderBy(*[_window_order(o) for o in order])
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*cols))


def _window_order(o: By) -> Column:
    c = o.column()
    nulls_last = True if o.nulls_last is None else o.nulls_last
    if o.desc:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def order_columns(order: Sequence[By]) -> list[Column]:
    return [_window_order(o) for o in order]


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[By], n: int,
                    position: str = "position") -> DataFrame:
    """The first ``n`` rows per group under ``order``, numbered 1..n in ``position``.

    A ``row_number() <= n`` filter lets Spark insert a partial group limit before
    the shuffle, so a huge group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order_columns(order))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def global_position(df: DataFrame, order: Sequence[By], position: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n under a total ``order`` without a single-task sort.

    Rows are range-partitioned and sorted by the order; each row's index inside its
    partition comes from ``monotonically_increasing_id`` (partition id in the upper
    bits).  The rows are stored with these numbers once, because a second evaluation
    would sample other range boundaries; a per-partition count table (one row per
    partition) gives the offsets, which a broadcast join adds back.
    """
    cols = df.columns
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = (df.repartitionByRange(n, *order_columns(order))
               .sortWithinPartitions(*order_columns(order))
               .withColumn("_mid", F.monotonically_increasing_id()))
    path = new_table_dir(df.sparkSession, "numbered")
    ordered.write.parquet(path)
    ordered = df.sparkSession.read.parquet(path)
    ordered = ordered.withColumn("_pid", F.shiftright(F.col("_mid"), 33)) \
                     .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    out = ordered.join(F.broadcast(offsets), "_pid", "left")
    return out.select(*cols, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1)
                      .alias(position))


def mode_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per key; ties go to the smallest value."""
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    picked = first_per_key(counted, keys, [desc("_n"), asc(value)], list(keys) + [value])
    return picked.withColumnRenamed(value, out) if out else picked


def count_at_most(df: DataFrame, bound: int) -> int | None:
    """Row count of ``df`` if it is at most ``bound``, else None.

    Reads at most ``bound + 1`` rows, so checking the size of a side before
    broadcasting it costs no more than the broadcast would.
    """
    n = df.limit(bound + 1).count()
    return n if n <= bound else None



def key_scope(keys: DataFrame, on: str, bound: int):
    """A function restricting a frame to the ``on`` values of ``keys``.

    When ``keys`` holds at most ``bound`` distinct values (checked) the restriction
    is a broadcast semi join, so the large frame is filtered where it is read and
    only its matching rows reach later shuffles.  Beyond the bound it returns the
    frame unchanged; callers then rely on their own later join with the keys,
    after map-side-combined aggregates.
    """
    distinct_keys = keys.select(on).distinct()
    if count_at_most(distinct_keys, bound) is None:
        return lambda df: df
    small = F.broadcast(distinct_keys)
    return lambda df: df.join(small, on, "left_semi")


def later_extremes(df: DataFrame, group: str, pos: str, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``later_max`` / ``later_min``: the max / min of ``value`` over the rows of the
    same ``group`` with a larger ``pos`` (null for a group's last row).

    ``pos`` must number rows so that each group is one contiguous run (a global
    numbering).  Rows are range-partitioned by ``pos`` and the range index is stored,
    so a large group is spread over many partitions; each partition takes running
    extremes inside its piece of a group, and a small table of per-piece extremes
    (one row per partition and group) carries the later pieces' extremes back.
    No group is sorted in a single task.
    """
    from clipstat.operators.maintain import stage

    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parted = stage(df.repartitionByRange(n, F.col(pos)).withColumn("_pid", F.spark_partition_id()),
                   "range_pieces")
    inside = Window.partitionBy("_pid", group).orderBy(F.col(pos).desc()) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_lmax", F.max(value).over(inside)).withColumn("_lmin", F.min(value).over(inside))
    pieces = parted.groupBy("_pid", group).agg(F.max(value).alias("_pmax"), F.min(value).alias("_pmin"))
    later_pieces = Window.partitionBy(group).orderBy(F.col("_pid").desc()) \
                         .rowsBetween(Window.unboundedPreceding, -1)
    carry = pieces.select("_pid", group, F.max("_pmax").over(later_pieces).alias("_cmax"),
                          F.min("_pmin").over(later_pieces).alias("_cmin"))
    out = local.join(carry, ["_pid", group], "left")
    return out.select(*df.columns, F.greatest("_lmax", "_cmax").alias("later_max"),
                      F.least("_lmin", "_cmin").alias("later_min"))

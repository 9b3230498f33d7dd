"""Table maintenance: insert-ignore, upsert, slice and key replacement, tiering,
retention, backups and mirrors.

Parquet tables have no MERGE, so changes are computed as joins and unions and written as new
versions of the table, or of the partitions they touch (see ``stored_table``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.operators.select import By, first_per_key
from clipstat.operators.stored_table import StoredTable
from clipstat.session import move, new_table_dir, path_exists


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> DataFrame:
    """One row per key: the first under ``order``."""
    return first_per_key(df, keys, order)


def insert_ignore(existing: DataFrame | None, new: DataFrame, keys: Sequence[str],
                  order: Sequence[By]) -> DataFrame:
    """Rows of ``new`` to append under insert-ignore semantics: the first new row per
    key wins among new rows, and keys already present in ``existing`` are ignored."""
    first = dedupe(new, keys, order)
    if existing is None:
        return first
    return first.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def upsert(existing: DataFrame, new: DataFrame, keys: Sequence[str],
           order: Sequence[By] | None = None) -> DataFrame:
    """New version of ``existing`` where rows of ``new`` replace rows of equal key.

    ``order`` picks one new row per key when ``new`` repeats a key.
    """
    fresh = dedupe(new, keys, order) if order else new
    kept = existing.join(fresh.select(*keys), list(keys), "left_anti")
    return kept.select(*existing.columns).unionByName(fresh.select(*existing.columns))


def replace_keys(existing: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """All rows of keys in ``changed`` are replaced by the rows of ``changed``."""
    kept = existing.join(changed.select(key).distinct(), key, "left_anti")
    return kept.unionByName(changed.select(*existing.columns))


def rank_within(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Number the distinct values of each key 1.. in ascending value order."""
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(F.col(value).asc_nulls_last())
    return df.select(key, value).distinct().withColumn(out, F.row_number().over(w).cast("int"))


def pending(run: DataFrame, done: DataFrame, key: str) -> DataFrame:
    """Rows of a run whose key is not yet in the progress output, each key once."""
    return run.join(done.select(key).distinct(), key, "left_anti").dropDuplicates([key])


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                columns: dict[str, str]) -> DataFrame:
    """Keyed column update: ``columns`` maps target column -> source column; targets
    without a source row keep their value."""
    src = source.select(*keys, *[F.col(s).alias(f"_new_{t}") for t, s in columns.items()])
    joined = target.join(src, list(keys), "left")
    return joined.select(*[
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(target.schema[c].dataType).alias(c)
        if c in columns else F.col(c)
        for c in target.columns])


def set_flags(target: DataFrame, key: str, flags: dict[str, tuple[DataFrame, object]]) -> DataFrame:
    """Set flag columns for keys listed in message frames: ``flags`` maps a column to
    (frame of keys, value).  Other rows and flags keep their values, nulls included."""
    out = target
    for col, (keys_df, value) in flags.items():
        marker = f"_hit_{col}"
        hits = keys_df.select(F.col(key)).where(F.col(key).isNotNull()).distinct() \
                      .withColumn(marker, F.lit(True))
        out = (out.join(hits, key, "left")
               .withColumn(col, F.when(F.col(marker), F.lit(value)).otherwise(F.col(col))
                           .cast(target.schema[col].dataType))
               .drop(marker))
    return out.select(*target.columns)


def replace_slice(spark: SparkSession, table_path: str, new_rows: DataFrame,
                  slice_cols: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """Replace the day partitions present in ``new_rows`` and leave every other slice
    untouched (rerunning gives the same table)."""
    return StoredTable(spark, table_path).replace_parts(new_rows, slice_cols)


def materialize_partitioned(spark: SparkSession, df: DataFrame, name: str,
                            partition_by: Sequence[str]) -> str:
    """Write ``df`` as a fresh partitioned table under the shared folder; returns its path."""
    path = new_table_dir(spark, name)
    put_table(df, path, partition_by)
    return path


def split_by_cut(df: DataFrame, date_col: Column, cut) -> tuple[DataFrame, DataFrame]:
    """(older, rest): rows with ``date_col`` strictly before ``cut`` and all others
    (null dates included), so that the two parts always cover the input."""
    older = date_col < F.lit(cut)
    return df.where(older), df.where(~F.coalesce(older, F.lit(False)))


def cold_tier(spark: SparkSession, hot_path: str, cold_path: str, date_col: Column, cut: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Append the rows older than ``cut`` to the cold table, then take them out of the hot one.

    Both tables note the move.  If a run stops between the two, the next one finds the move in the cold table
    alone and first takes the rows that have arrived there out of the hot table.  Partitions of the hot table
    with old rows only are dropped, not rewritten.  Returns (cold, hot).
    """
    hot, cold = StoredTable(spark, hot_path), StoredTable(spark, cold_path)
    moved, left = (v.steps.get("tier", "") if v else "" for v in (cold.version()[1], hot.version()[1]))
    if moved > left:
        rows = hot.read()
        arrived = F.coalesce(date_col < F.lit(_dt.date.fromisoformat(moved.split()[1])), F.lit(False))
        there = cold.read()
        waiting = rows.where(arrived)
        waiting = waiting.join(there, _same(waiting, there, rows.columns), "left_anti")
        version = hot.version()[1]
        hot.replace(rows.where(~arrived).unionByName(waiting), version.partition_by if version else (), ("tier", moved))
    rows = hot.read()
    older, _ = split_by_cut(rows, date_col, cut)
    if cold.read() is not None and older.isEmpty():
        return cold.read(), rows
    version = hot.version()[1]
    step = ("tier", f"{int(moved.split()[0] if moved else 0) + 1:010d} {cut}")
    cold.append(older, version.partition_by if version else (), step)
    _take_out(hot, date_col < F.lit(cut), step)
    return cold.read(), hot.read()


def _take_out(table: StoredTable, gone: Column, step: tuple[str, str]) -> None:
    """Remove the rows that meet a condition, whole partitions without reading their other columns."""
    rows, by = table.read(), table.version()[1].partition_by if table.version()[1] else []
    gone = F.coalesce(gone, F.lit(False))
    if by:  # a day's partition is old as a whole
        parts = rows.groupBy(*by).agg(F.bool_and(gone).alias("all"), F.bool_or(gone).alias("any")).where("any").collect()
        if all(r["all"] for r in parts):
            table.drop_parts([part_name(r, by) for r in parts], step)
            return
    table.replace(rows.where(~gone), by, step)


def part_name(values, by: Sequence[str]) -> str:
    """Folder of the partition with these values."""
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if values[c] is None else values[c]}" for c in by)


def _same(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> Column:
    """Null-safe equality of the columns of two frames."""
    out = F.lit(True)
    for c in columns:
        out = out & a[c].eqNullSafe(b[c])
    return out


def put_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the table at ``path``, which it may read from, and read it back."""
    return StoredTable(df.sparkSession, path).replace(df, partition_by)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that a job keeps at ``path``, or None before its first run."""
    return StoredTable(spark, path).read()


def set_aside(spark: SparkSession, path: str) -> None:
    """Move an export folder, if it exists, to the shared folder."""
    if path_exists(spark, path):
        move(spark, path, new_table_dir(spark, "replaced"))


def drop_slices(spark: SparkSession, path: str, days: Sequence[tuple[int, int, int]]) -> None:
    """Take single (year, month, day) partitions out of a table; the others stay untouched."""
    StoredTable(spark, path).drop_parts([f"year={y}/month={m}/day={d}" for y, m, d in days])


def backup_copy(spark: SparkSession, source: DataFrame, backup_path: str) -> DataFrame:
    """Full copy of a table to its backup, created or replaced; a failed run never leaves
    a partial backup."""
    return put_table(source, backup_path)


def as_text_columns(df: DataFrame, strip: str | None = None) -> DataFrame:
    """Every column as text: numbers in plain decimal form, null as '', control
    characters removed when ``strip`` (a regex class) is given."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        name = f.dataType.simpleString()
        if name in ("float", "double") or name.startswith("decimal"):
            txt = F.regexp_replace(c.cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
        else:
            txt = c.cast("string")
        txt = F.coalesce(txt, F.lit(""))
        if strip:
            txt = F.regexp_replace(txt, strip, "")
        out.append(txt.alias(f.name))
    return df.select(*out)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh table under the shared folder and read it back.

    Used where a plan is read several times (a size check, then the main query;
    the sample, counts and rows of a global numbering): the stored copy is computed
    once, and it also cuts the lineage, so a lost executor does not recompute the
    whole plan behind it.
    """
    spark = df.sparkSession
    path = new_table_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)

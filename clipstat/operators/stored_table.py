"""Parquet tables that always have one whole current version.

Rows are written to a fresh folder first.  A small version file then names, for each partition, the
folders that hold its rows; creating that file is the change.  A job that stops before leaves the
table as it was, and one that stops after has finished.  Partitions that a change does not touch
keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.session import list_files, make_folder, path_exists, subfolders, write_text

VERSIONS = "_versions"


@dataclass
class Version:
    """What a version file holds: the columns, by which of them the table is partitioned, the folders of each
    partition, and the last step that every job has applied."""

    schema: str
    partition_by: list[str]
    parts: dict[str, list[str]] = field(default_factory=dict)
    steps: dict[str, str] = field(default_factory=dict)


class StoredTable:
    """The table in the folder ``path``.

    Changes take an optional ``step`` (job, number or date as sortable text).  A step that the job has already
    applied to this table is skipped, so a repeated run neither loses nor doubles rows.  One job may change a
    table at a time.  Replaced folders stay for readers that still use them; ``unused_folders`` lists them.
    A plain Parquet folder can be read as it is and is taken over by its first change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def version(self) -> tuple[int, Version | None]:
        """Number and contents of the current version; (0, None) where there is none."""
        numbers = [int(name) for name, _ in list_files(self.spark, f"{self.path}/{VERSIONS}") if name.isdigit()]
        if not numbers:
            return 0, None
        text = self.spark.read.text(f"{self.path}/{VERSIONS}/{max(numbers):010d}", wholetext=True).first()[0]
        return max(numbers), Version(**json.loads(text))

    def read(self) -> DataFrame | None:
        """All rows, or None if the table does not exist."""
        version = self.version()[1]
        if version is None:
            return self._plain_rows() if self._is_plain() else None
        return self._rows(version, version.parts)

    def read_parts(self, parts: Iterable[str]) -> DataFrame | None:
        """The rows of some partitions, such as ``bucket=3``; None if the table does not exist."""
        version = self.version()[1]
        return None if version is None else self._rows(version, [p for p in parts if p in version.parts])

    def _rows(self, version: Version, parts: Iterable[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(version.schema))
        paths = [f"{self.path}/{folder}/{part}".rstrip("/") for part in parts for folder in version.parts[part]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.names)

    def applied(self, step: tuple[str, str] | None) -> bool:
        version = self.version()[1]
        return bool(step and version and version.steps.get(step[0], "") >= step[1])

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = (), step: tuple[str, str] | None = None) -> DataFrame:
        """Make ``rows``, which may be read from this table, the whole table."""
        return self._change(rows, list(partition_by), step, lambda old, new: new)

    def append(self, rows: DataFrame, partition_by: Sequence[str] = (), step: tuple[str, str] | None = None) -> DataFrame:
        """Add ``rows``; nothing that is stored is written again."""
        return self._change(rows, self._partitioning(partition_by), step,
                            lambda old, new: old | {part: old.get(part, []) + folders for part, folders in new.items()})

    def replace_parts(self, rows: DataFrame, partition_by: Sequence[str] = (), step: tuple[str, str] | None = None) -> DataFrame:
        """Replace the partitions that ``rows`` has rows for; the others stay untouched."""
        return self._change(rows, self._partitioning(partition_by), step, lambda old, new: old | new)

    def drop_parts(self, parts: Iterable[str], step: tuple[str, str] | None = None) -> None:
        """Take partitions, such as ``year=2026/month=1/day=31``, out of the table."""
        self._take_over(())
        number, version = self.version()
        gone = set(parts)
        if version and gone & version.parts.keys() and not self.applied(step):
            version.parts = {part: folders for part, folders in version.parts.items() if part not in gone}
            self._publish(number, version, step)

    def unused_folders(self) -> list[str]:
        """Folders that the current version does not use, left by replaced versions and stopped jobs."""
        version = self.version()[1]
        used = {folder for folders in version.parts.values() for folder in folders} if version else set()
        return [f"{self.path}/{name}" for name in subfolders(self.spark, self.path, 1)
                if name.startswith("write=") and name not in used]

    def _partitioning(self, partition_by: Sequence[str]) -> list[str]:
        self._take_over(partition_by)
        version = self.version()[1]
        return version.partition_by if version else list(partition_by)

    def _is_plain(self) -> bool:
        return path_exists(self.spark, self.path) and not path_exists(self.spark, f"{self.path}/{VERSIONS}")

    def _plain_rows(self) -> DataFrame:
        """Rows of a plain folder, without those that a stopped takeover has copied."""
        names = [name for name, _ in list_files(self.spark, self.path)] + subfolders(self.spark, self.path, 1)
        paths = [f"{self.path}/{name}" for name in names if not name.startswith("write=")]
        return self.spark.read.option("basePath", self.path).parquet(*paths)

    def _take_over(self, partition_by: Sequence[str]) -> None:
        """Give a plain Parquet folder its first version."""
        if self._is_plain():
            deepest = next((name for name in subfolders(self.spark, self.path, 9) if not name.startswith("write=")), "")
            levels = [name.split("=")[0] for name in deepest.split("/") if "=" in name]
            self.replace(self._plain_rows(), levels or partition_by)

    def _change(self, rows: DataFrame, partition_by: list[str], step: tuple[str, str] | None, parts) -> DataFrame:
        if self.applied(step):
            return self.read()
        if not self._is_plain():
            make_folder(self.spark, f"{self.path}/{VERSIONS}")
        folder = f"write={uuid.uuid4().hex[:12]}"
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        writer.parquet(f"{self.path}/{folder}")
        written = subfolders(self.spark, f"{self.path}/{folder}", len(partition_by)) if partition_by else [""]
        number, old = self.version()
        version = Version(rows.schema.json(), partition_by, parts(old.parts if old else {}, {part: [folder] for part in written}),
                          old.steps if old else {})
        self._publish(number, version, step)
        return self._rows(version, version.parts)

    def _publish(self, number: int, version: Version, step: tuple[str, str] | None) -> None:
        if step:
            version.steps = version.steps | {step[0]: step[1]}
        write_text(self.spark, f"{self.path}/{VERSIONS}/{number + 1:010d}", json.dumps(version.__dict__))


def upsert_parts(table: StoredTable, rows: DataFrame, keys: Sequence[str], by: Sequence[str] = (), buckets: int = 64,
                 step: tuple[str, str] | None = None) -> DataFrame:
    """Insert ``rows``, one per key, or put them in place of the stored rows with their keys.

    The table is partitioned into ``buckets`` by a hash of the key, or of the key columns ``by`` (the day, say, where
    rows come day by day); both stay as the table was made.  Only the buckets that ``rows`` fall into are read and
    written.  Returns the table without the bucket.
    """
    stored = table.read()
    if stored is not None and "bucket" not in stored.columns:
        raise ValueError(f"{table.path} is not partitioned by bucket")
    new = rows.withColumn("bucket", F.pmod(F.xxhash64(*(by or keys)), F.lit(buckets)).cast("int"))
    if stored is not None and not table.applied(step):
        touched = [f"bucket={r['bucket']}" for r in new.select("bucket").distinct().collect()]
        before = table.read_parts(touched)
        same = [before[k].eqNullSafe(new[k]) for k in keys]
        new = before.join(new.select(*keys), same, "left_anti").unionByName(new.select(*before.columns))
    return table.replace_parts(new.hint("rebalance", F.col("bucket")), ["bucket"], step).drop("bucket")

"""Session and storage helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "clipstat", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions are coalesced or split at run time and
    skewed joins are split; the session time zone is UTC because slice days are
    calendar dates of UTC timestamps.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a cluster the setting points at shared storage.  Only when it is unset (a
    local test session) a private temporary folder is created and registered as
    the checkpoint folder.
    """
    root = _checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="clipstat-")
        spark.sparkContext.setCheckpointDir(root)
    else:
        sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if not sc_dir.isDefined():
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one table written by a job."""
    return f"{shared_dir(spark)}/clipstat/{name}-{uuid.uuid4().hex[:12]}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within its file system; raises if that fails."""
    jvm = spark.sparkContext._jvm
    src, dst = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence test through the Hadoop file system of the path (works for any store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[tuple[str, int]]:
    """(name, size) of the files directly in a folder, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            out.append((name, int(st.getLen())))
    return sorted(out)


def subfolders(spark: SparkSession, path: str, levels: int) -> list[str]:
    """Folders ``levels`` below a folder, or the deepest there are, as relative paths without hidden ones."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def below(folder, name: str, left: int) -> list[str]:
        inner = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and s.getPath().getName()[0] not in "_."] \
            if left else []
        return [found for f in inner for found in below(f, f"{name}/{f.getName()}".lstrip("/"), left - 1)] or [name] * bool(name)
    return sorted(below(root, "", levels)) if fs.exists(root) else []


def make_folder(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that is there either whole or not at all; fails if the name is taken."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex[:12]}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise OSError(f"{path} exists already")

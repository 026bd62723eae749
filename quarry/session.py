"""Session helpers: where jobs write, and how they read input tables.

Jobs that persist results (index versions, chunk tables, quarantine tables,
streaming sinks and checkpoints) write below the shared folder named by the
session setting ``spark.checkpoint.dir``. Every run takes a fresh, sortable
run folder, so a rerun never overwrites a path another reader may be using.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Whether Spark deletes the shuffle files of a query when it ends, not when the driver collects garbage.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    On a single-machine (``local``) session with no setting, a fresh folder on
    this machine is taken, since every executor shares its disk; elsewhere the
    setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
    return sc.getCheckpointDir().rstrip("/")


def run_stamp() -> str:
    """A lexically sortable, unique stamp for one run."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work root."""
    return f"{work_root(spark)}/quarry/{job}/{run_stamp()}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when a scan yields fewer partitions than cores.

    A Parquet file written as one row group is read by one task; heavy per-row
    work (tokenising, embedding) would then run on one core. Large tables with
    many row groups already split and are left alone.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | None) -> Iterator[None]:
    """A session setting that holds within a block; ``None`` changes nothing."""
    before = spark.conf.get(key, None)
    if value is not None:
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if value is not None:
            spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def persist_parquet(df: DataFrame, path: str, mode: str = "error", partition_by=None, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back.

    Reading back cuts the lineage: later stages restart from the written
    files instead of recomputing upstream work after an executor loss. So the
    shuffle files of the write are of no more use, and Spark drops them with it.
    """
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_KEY, "false")
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        writer.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, before)
    return df.sparkSession.read.parquet(path)


def stored_once(spark: SparkSession, kind: str, source: DataFrame, build: Callable[[str], object]) -> str:
    """The folder that ``build`` filled from the same rows of ``source`` in an earlier run, or fills now.

    A file named after the rows' digest names the folder. It is written last, so a
    changed table gets a new folder and half-written ones are never opened.
    """
    digest = source.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(seed), *source.columns).cast("decimal(38,0)")) for seed in (1, 2)]).first()
    entry = f"{work_root(spark)}/quarry/{kind}/" + "_".join(str(x or 0) for x in digest)
    path = read_text(spark, entry)
    if path is None:
        path = new_run_dir(spark, f"{kind}_files")
        build(path)
        write_text(spark, entry, path)
    return path


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, jpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written itself."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a cursor or a marker) through the Hadoop file system."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a new name, whole or not at all: readers never see half of it."""
    folder, _, name = path.rpartition("/")
    written = f"{folder}/unfinished/{name}-{uuid.uuid4().hex}"
    write_text(spark, written, text)
    fs, source = _fs_and_path(spark, written)
    if not fs.rename(source, _fs_and_path(spark, path)[1]):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()

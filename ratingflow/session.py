"""Session set-up and the shared folder for checkpoints, models and job state.

Jobs run on whatever session the caller passes in. ``build_session`` is a
convenience for scripts and tests; on a cluster the session normally comes
from ``spark-submit`` and only the runtime SQL settings below apply.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime settings that every job here benefits from. All are plain SQL
# settings, so they can be applied to an existing session.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ratingflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master.startswith("local"):
        # One executor holds every block, so waiting for a better locality
        # level only delays tasks; the learner's many short stages gain ~10%.
        builder = builder.config("spark.locality.wait", "0")
    for key, value in {**RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)


def is_single_machine(master: str) -> bool:
    """Whether driver and executors are one process (``local``, ``local[4]``, ``local[*]``)."""
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local session may leave both unset, as tests
    do; it gets a fresh scratch folder. Executors on other machines could not see
    such a folder, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not is_single_machine(sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share: "
                         "jobs keep their state there")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingflow-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for durable job state."""
    base = checkpoint_dir(spark)
    return "/".join([base, *parts])


def fresh_state_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run's own output."""
    return state_path(spark, "runs", f"{name}-{uuid.uuid4().hex}")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a path of its own under the shared folder, and read it back.

    The shuffle files behind it are of no more use then, and Spark deletes them.
    """
    path = fresh_state_path(df.sparkSession, name)
    df.write.parquet(path)
    release_shuffle_files(df.sparkSession)
    return df.sparkSession.read.parquet(path)


def release_shuffle_files(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files that no DataFrame needs any more.

    It does so when the driver's JVM collects garbage. With enough memory that is rare, and
    the files of all finished steps stay on the workers' disks.
    """
    spark.sparkContext._jvm.System.gc()


def local_fs_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Record ``text`` as the newest entry of the marker folder ``path``.

    Each write creates a new entry under a hidden temporary name and renames
    it into place, so a reader never sees a partial entry. Nothing is deleted:
    entries from earlier writes (and earlier runs) stay, and the newest wins.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    tmp = jvm.org.apache.hadoop.fs.Path(folder, f".tmp-{name}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(folder, name)):
        raise OSError(f"could not commit marker entry {name} under {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The newest committed entry of the marker folder ``path``, or None if there is none."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    names = sorted(str(st.getPath().getName()) for st in fs.listStatus(folder))
    entries = [n for n in names if not n.startswith(".")]
    if not entries:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, entries[-1]))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)

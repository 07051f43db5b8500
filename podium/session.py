"""Session helpers: a local session for tests and the shared work folder.

Jobs that cut lineage or write tables use the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh folder of its own, so a cluster job never writes to a machine-local
path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "podium") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC clock."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). When neither is set, a local-mode session gets a new folder under
    the system temp folder; any other master is refused.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _base_of(current)
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="podium-")
    sc.setCheckpointDir(configured)
    return configured


def _base_of(checkpoint_dir: str) -> str:
    # SparkContext.setCheckpointDir appends a random sub-folder; work next to it.
    return checkpoint_dir.rstrip("/").rsplit("/", 1)[0]


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return join_path(shared_dir(spark), "podium-work", f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/' so URIs such as hdfs:// or s3a:// stay intact."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


__all__ = [
    "local_session", "shared_dir", "work_folder", "join_path", "path_exists",
    "is_local_path",
]

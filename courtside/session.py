"""Spark session helpers and the shared work folder.

Jobs that write (stage outputs, quarantine tables, stream checkpoints) write under
the folder the cluster names in ``spark.checkpoint.dir``. Only when the session has
none (a laptop or a test) do we pick a temporary folder and set it on the session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from courtside import __version__


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "courtside",
    driver_memory: str = "16g",
) -> SparkSession:
    """A local session configured the way the jobs expect: AQE on, UTC, UI off.

    On a cluster the session comes from the cluster's own configuration instead.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def stable(df: DataFrame) -> DataFrame:
    """Materialise a table in the shared checkpoint folder and cut its lineage.

    Later steps then read the same rows, in the same partitions' numbering, however often they use them,
    and a lost executor loses nothing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none, a temporary folder is made once per application and set as
    the session's checkpoint folder, as on a laptop or in a test.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        local = tempfile.mkdtemp(prefix="courtside-ckpt-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(local)
        _LOCAL_ROOTS[app] = local
    return _LOCAL_ROOTS[app]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared checkpoint folder, for outputs that must survive a restart."""
    return "/".join([checkpoint_root(spark), "courtside", *parts])


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for outputs of one run of ``name``."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def code_version() -> str:
    """Digest of the library's own source, so outputs of other code are never resumed from."""
    digest = hashlib.sha1(__version__.encode())
    for path in sorted(Path(__file__).resolve().parent.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


class Replaced:
    """A table of which each version takes the place of the one before, which is deleted once the next is complete."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def by(self, df: DataFrame) -> DataFrame:
        """Write the next version, which may read the present one."""
        path, old = new_run_dir(self.spark, self.name), self.path
        df.write.parquet(path)
        self.path = path
        if old:
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        return self.spark.read.schema(df.schema).parquet(path)

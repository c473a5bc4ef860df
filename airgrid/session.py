"""Session helpers: where stored tables and checkpoints live.

Jobs that write tables or cut lineage put them under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session (tests, a laptop) gets its own folder when the
setting is absent.  On a cluster an absent setting is an error, because a
machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_SUBDIR = "airgrid"


def _configured(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (set for local sessions if absent)."""
    sc = spark.sparkContext
    configured = _configured(spark)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airgrid-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def store_path(spark: SparkSession, *parts: str) -> str:
    """A path for a stored table under the shared folder, the same in every application.

    Spark's own checkpoint folder has a new name in each application, so the folder that the
    setting names is used; only a local session without the setting falls back to the former.
    """
    root = spark.conf.get("airgrid.store.dir", None)
    if not root:
        root = (_configured(spark) or checkpoint_root(spark)).rstrip("/") + "/" + STORE_SUBDIR
    return "/".join([root.rstrip("/"), *parts])


def table_store(spark: SparkSession, root: str, name: str, *parts: str) -> str:
    """Where the job ``name`` stores what it makes of the tables in ``root``."""
    return store_path(spark, name, hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16], *parts)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path, unique to this call, for a run's own intermediate output."""
    return store_path(spark, "scratch", f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app: str = "airgrid", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session in UTC for tests and single-machine runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # Generated methods above the JVM's JIT size limit (8,000 bytes of bytecode) would
        # run interpreted; split them earlier, and fall back per operator beyond the limit.
        .config("spark.sql.codegen.methodSplitThreshold", "512")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .getOrCreate()
    )

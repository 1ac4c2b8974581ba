"""Session helpers: a local session for tests and scripts, and the shared work folder.

Jobs that write (staging, loads, exports, checkpoints) put their output under
the folder the cluster names in ``spark.checkpoint.dir``, which on a cluster is
shared storage that survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "starloom", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with AQE on, the UI off and UTC as session time zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        # Loads checkpoint the rows they number; let Spark delete those files once unused.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only in local mode.

    On a cluster a machine-local folder would be lost with its executor, so an
    unset ``spark.checkpoint.dir`` is an error there.
    """
    found = checkpoint_dir(spark)
    if found:
        spark.sparkContext.setCheckpointDir(found)
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running starloom jobs")
    local = tempfile.mkdtemp(prefix="starloom-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/starloom/{job}-{uuid.uuid4().hex[:12]}"

"""Session settings and scratch locations.

All jobs compute months and days in UTC, so the session time zone is pinned.
Streaming jobs and lineage cuts need a shared folder: it is taken from
``spark.checkpoint.dir`` and only invented (as a fresh temporary folder) when
the session runs in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "loginledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the login jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.codegen.hugeMethodLimit": CODEGEN_METHOD_LIMIT,
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Month and day labels are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# HotSpot does not JIT-compile methods above 8000 bytes of bytecode; Spark's
# default limit (65535) lets whole-stage codegen emit such methods, which then
# run interpreted.  Plans that check and encode messages are long, so use the JVM's limit.
CODEGEN_METHOD_LIMIT = "8000"


def tune_for_decoding(spark: SparkSession) -> None:
    """Keep generated code within what the JIT compiles (unless already lowered)."""
    current = spark.conf.get("spark.sql.codegen.hugeMethodLimit", "65535")
    if int(current) > int(CODEGEN_METHOD_LIMIT):
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", CODEGEN_METHOD_LIMIT)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package also where it runs from a source folder."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'file', 'folder' or None where nothing exists, on whichever file system the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(target):
        return None
    return "file" if system.getFileStatus(target).isFile() else "folder"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When
    neither is set and the session is local, a new temporary folder is made
    and registered; on a cluster an unset directory is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a shared folder before running streaming jobs")
    root = tempfile.mkdtemp(prefix="loginledger-")
    sc.setCheckpointDir(root)
    try:
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    except Exception:
        # Some deployments refuse runtime changes to core settings; the
        # context's checkpoint dir, set above, is then what later calls find.
        pass
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

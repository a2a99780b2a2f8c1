"""Session settings and the shared working folder.

Jobs that write tables or stream state keep them under the shared folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the running
session; closebook never invents a machine-local location on its own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from closebook import __version__

# Settings a close job wants on any cluster: adaptive execution re-plans joins
# and shuffle sizes at runtime and splits skewed partitions (one account holds
# a large share of the journal).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Small intermediate results are checkpointed; let Spark remove those
    # files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "closebook",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shuffle_partitions`` should be sized so one shuffle partition holds a
    few hundred megabytes at the target data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: tables and stream checkpoints must
    live where every executor and a restarted driver can reach them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs under the shared folder.

    The same job over the same inputs always maps to the same folder, so a
    rerun after a stop resumes from its own checkpoints and replaces its own
    tables, while a run over other inputs never mixes state with it. The
    library version is part of the key: streaming state written by other
    code need not be compatible, so a new version starts new folders.
    """
    key = "\n".join([__version__, *inputs])
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/closebook/{job}/{digest}"

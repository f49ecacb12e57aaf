"""Session settings and shared work folders.

Every job here is a plain DataFrame plan, so the only session settings that
matter are the ones that shape shuffles and joins: adaptive execution (runtime
coalescing and skew splitting), UTC as the session time zone, and the shared
folder where jobs cut lineage or write intermediate tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session running these jobs should have.  Adaptive execution
# re-plans shuffles from runtime sizes and splits skewed join partitions, which
# matters because one heavy rater can hold a large share of all rating rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints go once nothing in the session refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (running counts, seen rows) lives in RocksDB: off-heap,
    # spilling to local disk, with changelog checkpoints to the shared folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides.
    ``shuffle_partitions`` should be sized so each shuffle partition holds
    roughly 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    The cluster names it in ``spark.checkpoint.dir``; that value is used as
    is.  Only a local session with nothing configured (as in tests) gets a
    private temporary folder; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared, durable folder")
    local = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder, unique per call."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/marquee-output/{name}-{uuid.uuid4().hex[:12]}"

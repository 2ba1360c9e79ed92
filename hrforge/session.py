"""Session settings and the shared storage folder.

The library never picks a machine-local folder on its own. Published tables, Type 2 history versions
and streaming checkpoints live below the folder the cluster names in ``spark.checkpoint.dir`` unless a
caller passes an explicit path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the workload: AQE re-plans joins and partition counts from measured sizes and
# splits skewed join partitions (one survey respondent can hold a large share of all responses).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
    # Streams keep the ids seen so far; on disk, these may outgrow the executors' memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "hrforge", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Raises when the session names none: writing to a folder local to one machine would not survive
    the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and published tables"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/hrforge/{purpose}/run-{uuid.uuid4().hex}"


def checkpoint(spark: SparkSession, df, purpose: str = "stage"):
    """Cut a long lineage by writing ``df`` once as Parquet to a fresh folder below the shared root
    and reading it back: later uses read stored rows, and a lost executor re-reads them instead of
    recomputing the lineage."""
    path = run_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

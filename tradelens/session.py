"""Session settings and the shared work folder.

Jobs that write tables, stream checkpoints or lineage cuts put them under the
folder the cluster names in ``spark.checkpoint.dir``.  The library reads that
setting and never invents a machine-local folder itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins from
# measured shuffle sizes, coalesces small partitions and splits skewed join
# partitions; CSV column pruning is switched off so that dropping malformed
# rows does not depend on the selected columns.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tradelens",
                  **conf: str) -> SparkSession:
    """Create (or fetch) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and outputs of jobs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own;
    on a cluster a missing setting is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes to the context's folder.
        sc.setCheckpointDir(configured)
    root = configured or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables or "
                "checkpoints need a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradelens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and reread it.

    Cuts the lineage: what follows survives lost executors without running
    the steps before it again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_table_name(label: str) -> str:
    """A catalog table name that no earlier run used."""
    return f"{label}_{uuid.uuid4().hex[:12]}"

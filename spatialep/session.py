"""Session settings and the shared work folder.

Jobs are DataFrame plans; some write intermediate tables while they are being
built. The only session-level decisions are those Catalyst cannot make for us: adaptive execution (so
shuffle partition counts follow the data), skew-join splitting (gene-dense
regions produce far more pairs than others), and where lineage is cut.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Partition counts are left to AQE, which
# coalesces small shuffles and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "spatialep",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None (e.g. a Spark Connect client)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    return root or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their durable side outputs (exports, staged chunks, snapshots)
    under this folder so every executor sees them. On a cluster it must be
    set. Only with a ``local`` master, where every executor runs on this
    machine, is a fresh private folder taken when it is unset.
    """
    root = _configured_root(spark)
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="spatialep-"))
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when unset."""
    root = _configured_root(spark)
    if not root:
        if not fallback:
            raise RuntimeError("spark.checkpoint.dir is not set and no fallback was given")
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's side output, under the shared root."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a fresh shared folder and read it from there, with column pruning."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def freeze(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession, checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)

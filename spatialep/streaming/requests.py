"""Requests as a stream: each micro-batch recalculates the projects it makes current.

The sink is idempotent and restart-safe:

* the registry keeps, per project, the submission with the latest
  ``submitted_at`` (ties to the larger request id), so an older submission
  arriving late never displaces a newer one;
* each micro-batch computes facts only for projects whose current request
  changed and replaces exactly those projects' partitions in the
  project-partitioned fact store (other projects are not rewritten);
* the batch commits last, by one manifest row naming its registry; a
  replayed batch id that is already committed is skipped, and a batch
  interrupted after its facts were stored recomputes the same projects, so
  a restart from the streaming checkpoint adds no duplicate keys.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatialep.plans import calculation
from spatialep.session import written
from spatialep.sinks.store import read_store, upsert_snapshot

_MANIFEST_SCHEMA = "batch_id long, registry string, committed_at timestamp"


def _latest_commit(spark: SparkSession, root: str):
    try:
        m = spark.read.schema(_MANIFEST_SCHEMA).json(f"{root}/_batches")
        return m.agg(F.max(F.struct("batch_id", "registry")).alias("c")).first()["c"]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_stream_state(spark: SparkSession, root: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Facts and registry after the newest committed batch."""
    c = _latest_commit(spark, root)
    if c is None:
        return None, None
    return read_store(spark, f"{root}/facts"), spark.read.parquet(c["registry"])


class RequestBatchSink:
    """``foreachBatch`` handler recalculating and upserting per micro-batch."""

    def __init__(self, root: str, heads: DataFrame, beads: DataFrame, atlas: DataFrame,
                 annotation: DataFrame, gtf_lines: DataFrame):
        self.root = root.rstrip("/")
        self.inputs = (heads, beads, atlas, annotation, gtf_lines)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = _latest_commit(spark, self.root)
        if last is not None and last["batch_id"] >= batch_id:
            return  # already committed before a restart
        old_reg = spark.read.parquet(last["registry"]) if last is not None else None
        reqs = batch.select("request_id", "submitted_at", "project", "datasets", "configuration")
        if old_reg is not None:
            reqs = old_reg.unionByName(reqs)
        best = reqs.groupBy(F.col("project.id").alias("_pid")).agg(
            F.max(F.struct("submitted_at", "request_id")).alias("_w"))
        registry = written(reqs.join(best.select(F.col("_w.request_id").alias("request_id")), "request_id",
                                     "left_semi").dropDuplicates(["request_id"]), "stream_registry")
        changed = registry if old_reg is None else registry.join(old_reg.select("request_id"), "request_id",
                                                                 "left_anti")
        # project ids whose current request changed in this batch (a handful)
        projects = [r[0] for r in changed.select("project.id").collect()]
        if projects:
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            heads, beads, atlas, annotation, gtf = self.inputs
            new = calculation.calculate_distances(changed, heads, beads, atlas, annotation, gtf,
                                                  run_ts=now)["facts"]
            # a project's facts become exactly those of its newest request
            upsert_snapshot(f"{self.root}/facts", written(new, "stream_facts"), replace=projects)
        reg_path = f"{self.root}/registry/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        registry.coalesce(1).write.mode("errorifexists").parquet(reg_path)
        spark.createDataFrame([(batch_id, reg_path, dt.datetime.now())], _MANIFEST_SCHEMA) \
            .coalesce(1).write.mode("append").json(f"{self.root}/_batches")


def run_request_stream(spark: SparkSession, source: str, schema, root: str, heads: DataFrame, beads: DataFrame,
                       atlas: DataFrame, annotation: DataFrame, gtf_lines: DataFrame,
                       files_per_batch: int = 1) -> DataFrame:
    """Consume every request file in ``source``, a folder or pattern, and return the final facts; none if no request came."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    sink = RequestBatchSink(root, heads, beads, atlas, annotation, gtf_lines)
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    facts, _ = read_stream_state(spark, root)
    if facts is None:
        none = spark.createDataFrame([], schema)
        facts = calculation.calculate_distances(none, heads, beads, atlas, annotation, gtf_lines,
                                                run_ts=dt.datetime.now())["facts"]
    return facts.select(*calculation.PAIR_COLUMNS, *calculation.DISTANCE_COLUMNS)

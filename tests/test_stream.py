"""The request stream ends in the same facts as the batch job, whatever the arrival order,
and a restart from its checkpoint adds nothing."""

import datetime as dt

from pyspark.sql import functions as F

from spatialep.plans import calculation
from spatialep.streaming.requests import read_stream_state, run_request_stream
from spatialep.tables import read_table

KEY = ["project_id", "ensemble_id", "region_id", "gene_id", "enh_id"]


def test_stream_equals_batch_and_restarts_cleanly(spark, sf001, scratch):
    requests = read_table(spark, sf001, "project_requests")
    # newest submissions arrive first, older ones later: each request in its own file
    src = f"{scratch}/incoming"
    order = [r.request_id for r in requests.orderBy(F.col("submitted_at").desc()).collect()]
    for i, rid in enumerate(order):
        requests.filter(F.col("request_id") == rid).coalesce(1).write.parquet(f"{src}/part-{i:03d}")
    inputs = [read_table(spark, sf001, n) for n in
              ("ensemble_heads", "ensemble_beads", "enhancer_atlas", "gene_annotation", "gtf_lines")]
    root = f"{scratch}/stream"
    streamed = run_request_stream(spark, f"{src}/*", requests.schema, root, *inputs)
    batch = calculation.calculate_distances(requests, *inputs, run_ts=dt.datetime(2026, 1, 1))["facts"]
    cols = [c for c in batch.columns if c != "project_executed_at"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0
    assert streamed.groupBy(*KEY).count().filter("count > 1").count() == 0
    again = run_request_stream(spark, f"{src}/*", requests.schema, root, *inputs)
    assert again.count() == streamed.count()
    _, registry = read_stream_state(spark, root)
    assert registry.count() == requests.select("project.id").distinct().count()

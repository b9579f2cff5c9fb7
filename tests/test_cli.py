"""The command-line runner lists every job and runs one end to end."""

import pyarrow.parquet as pq

from spatialep.__main__ import available_jobs, main


def test_catalogue_lists_documented_jobs():
    catalogue = available_jobs()
    assert {"rank_gene_shift", "calculate_project_distances", "stream_project_requests"} <= set(catalogue)
    assert all(fn.__doc__ for fn in catalogue.values())


def test_runner_writes_a_job_result(spark, sf0001, scratch):
    assert main(["gene_mean_distance", sf0001, f"{scratch}/out"]) == 0
    assert pq.read_table(f"{scratch}/out").num_rows > 0

"""Bucketed tables: rows stored by the keys on which later jobs join.

A job that reads such a table joins or groups on those keys without moving its
rows again. That pays where the rows are heavy (bead tracks, per-model
distances) and are joined often. The layout is written beside the data, so a
later session can declare the table in its own catalogue.

Comparing genomes or cell lines joins on more keys than facts are bucketed by.
Spark keeps the buckets for that only in a session with
``spark.sql.requireAllClusterKeysForCoPartition`` set to false. Leave it alone in
sessions that calculate distances: salted joins need all their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatialep.sources.packed import bead_tracks

TRACK_KEY = ["ensemble_id", "bead_idx"]
PAIR_KEY = ["region_id", "gene_id", "enh_id"]
_LAYOUT = "by array<string>, buckets int"


def store_bucketed(df: DataFrame, name: str, path: str, by: list[str], buckets: int) -> DataFrame:
    """Write ``df`` to the new folder ``path``, one sorted file per bucket, and return it as table ``name``.

    ``buckets`` should keep a file near the size of a task's input (128 MB or
    so) and be the same for tables that are joined with each other.
    """
    spark = df.sparkSession
    (df.repartition(buckets, *by).sortWithinPartitions(*by).write.mode("errorifexists")
     .bucketBy(buckets, *by).sortBy(*by).option("path", path).format("parquet").saveAsTable(name))
    spark.createDataFrame([(by, buckets)], _LAYOUT).coalesce(1).write.json(f"{path}/_layout")
    return spark.table(name)


def open_bucketed(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Declare the bucketed table stored at ``path`` as ``name``, if this session has not yet, and return it."""
    if not spark.catalog.tableExists(name):
        layout = spark.read.schema(_LAYOUT).json(f"{path}/_layout").first()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        keys = ", ".join(f"`{c}`" for c in layout["by"])
        spark.sql(f"CREATE TABLE `{name}` ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                  f"INTO {layout['buckets']} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def store_tracks(beads: DataFrame, name: str, path: str, buckets: int = 200) -> DataFrame:
    """Bead tracks of packed ensembles, stored once by ensemble and bead for all later calculations."""
    return store_bucketed(bead_tracks(beads), name, path, TRACK_KEY, buckets)


def store_facts_by_pair(facts: DataFrame, name: str, path: str, buckets: int = 200) -> DataFrame:
    """Distance facts stored by region, gene and enhancer, the keys on which genomes and cell lines are compared."""
    return store_bucketed(facts.where(F.col("gene_id").isNotNull()), name, path, PAIR_KEY, buckets)

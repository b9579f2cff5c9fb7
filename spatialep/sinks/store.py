"""The distance store: a base table, settled partitions and small deltas on top.

Plain Parquet has no transactions, so an upsert never edits files in place.
A store starts from an optional **base** table (for example the existing
fact table, referenced, not copied). An upsert writes a **delta**: only those of
the new facts that the store does not hold in the same form already, so adding
one ensemble writes one ensemble and a rerun writes nothing. Readers merge: of
each key the newest row counts. ``compact_store`` folds the deltas of a project
into a new **settled** partition, after which its older files are no longer read.

Every change becomes visible by one manifest file that is written last. A
failed or interrupted upsert or compaction therefore leaves the previous state
readable. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_KEY = ["project_id", "ensemble_id", "region_id", "gene_id", "enh_id"]
_MANIFEST_SCHEMA = "version long, kind string, part string, path string, committed_at timestamp"


def _manifest(root: str) -> str:
    return f"{root}/_manifest"


def _read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        manifest = spark.read.schema(_MANIFEST_SCHEMA).json(_manifest(root))
        manifest.limit(1).collect()
        return manifest
    except Exception as exc:  # no commit yet: the manifest folder does not exist
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


class StoreState:
    """What the manifest says: the base path and, per project, its settled folder and later deltas, oldest first.

    ``settled`` maps a project to '' when it was emptied. All of it is small: one
    entry for each project changed since the base and one for each delta not yet compacted.
    """

    def __init__(self, base: str | None = None):
        self.base, self.settled, self.deltas = base, {}, {}


def _state(spark: SparkSession, root: str) -> StoreState:
    state, manifest = StoreState(), _read_manifest(spark, root)
    for entry in manifest.orderBy("version").collect() if manifest is not None else []:
        if entry["kind"] == "base":
            state.base = entry["path"]
        elif entry["kind"] == "part":
            state.settled[entry["part"]] = entry["path"]
            state.deltas.pop(entry["part"], None)
        else:
            state.deltas.setdefault(entry["part"], []).append(entry["path"])
    return state


def current_partitions(spark: SparkSession, root: str) -> dict[str, str]:
    """Projects changed since the base and the newest folder that holds rows of them."""
    state = _state(spark, root)
    newest = state.settled | {k: paths[-1] for k, paths in state.deltas.items()}
    return {k: v for k, v in newest.items() if v}


def current_snapshot(spark: SparkSession, root: str) -> int | None:
    """Version of the newest commit, or None for an empty store."""
    manifest = _read_manifest(spark, root)
    return None if manifest is None else manifest.agg(F.max("version")).first()[0]


def _read_folders(spark: SparkSession, root: str, folders: list[str], partition_col: str) -> DataFrame:
    """Rows of written folders, with the number of the version that wrote them as ``_version``."""
    # Partition values are read as strings (no type inference: "007" stays "007").
    schema = spark.read.parquet(folders[0]).schema.add("v", "string").add(partition_col, "string")
    rows = spark.read.schema(schema).option("basePath", root).parquet(*folders)
    others = [c for c in rows.columns if c not in ("v", partition_col)]
    return rows.select(partition_col, *others, F.substring_index("v", "-", 1).cast("long").alias("_version"))


def _settled_rows(spark: SparkSession, root: str, state: StoreState, partition_col: str) -> list[DataFrame]:
    frames, paths = [], sorted(p for p in state.settled.values() if p)
    if paths:
        frames.append(_read_folders(spark, root, paths, partition_col).drop("_version"))
    if state.base:
        rows = spark.read.parquet(state.base)
        frames.append(rows.filter(~F.col(partition_col).isin(list(state.settled))) if state.settled else rows)
    return frames


def read_store(spark: SparkSession, root: str, partition_col: str = "project_id",
               key: list[str] = FACT_KEY) -> DataFrame | None:
    """The store's current rows, or None when nothing has been committed.

    Rows of projects without deltas are read as they are; only projects with
    deltas are compared with them, by key.
    """
    state = _state(spark, root)
    frames = _settled_rows(spark, root, state, partition_col)
    if state.deltas:
        folders = sorted({p for paths in state.deltas.values() for p in paths})
        newer = _read_folders(spark, root, folders, partition_col)
        key = [c for c in key if c in newer.columns]
        if max(map(len, state.deltas.values())) > 1:
            newer = newer.join(newer.groupBy(*key).agg(F.max("_version").alias("_version")), [*key, "_version"], "left_semi")
        newer = newer.drop("_version")
        changed = F.col(partition_col).isin(list(state.deltas))
        frames = [part for rows in frames for part in (
            rows.filter(~changed), rows.filter(changed).join(newer.select(*key), key, "left_anti"))] + [newer]
    if not frames:
        return None
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df.select(*out.columns))
    return out


def merge_facts(old: DataFrame, new: DataFrame, key: list[str] = FACT_KEY) -> DataFrame:
    """Insert-or-replace on ``key``: old rows whose key is not in ``new``, plus ``new``."""
    kept = old.join(new.select(*key), key, "left_anti").select(*old.columns)
    return kept.unionByName(new.select(*old.columns))


def _write_partitions(rows: DataFrame, root: str, version: int, partition_col: str, order: list[str]) -> dict[str, str]:
    """Write ``rows`` into a new folder and return the folder of each partition value.

    Adaptive execution splits a partition value with most of the rows over several tasks and files.
    """
    folder = f"{root}/v={version}-{uuid.uuid4().hex[:8]}"
    out = rows.hint("rebalance", partition_col)
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("errorifexists").partitionBy(partition_col).parquet(folder)
    # Folder of each written partition as the writer named it (values may be escaped).
    schema = rows.drop(partition_col).schema.add(partition_col, "string")
    return {r[partition_col]: r["dir"] for r in (
        rows.sparkSession.read.schema(schema).parquet(folder)
        .select(partition_col,
                F.url_decode(F.regexp_extract("_metadata.file_path", r"^(.*)/[^/]*$", 1)).alias("dir"))
        .distinct().collect())}


def _next_version(spark: SparkSession, root: str) -> int:
    return max(int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000), (current_snapshot(spark, root) or 0) + 1)


def _commit(spark: SparkSession, root: str, entries: list[tuple[int, str, str, str]]) -> None:
    rows = [(*entry, dt.datetime.now()) for entry in entries]
    spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(_manifest(root))


def _default_order(columns: list[str]) -> list[str]:
    return ["ensemble_id"] if "ensemble_id" in columns else []


def upsert_snapshot(root: str, new: DataFrame, base: str | None = None,
                    key: list[str] = FACT_KEY, partition_col: str = "project_id",
                    sort_by: list[str] | None = None, replace: list | None = None) -> DataFrame:
    """Insert ``new`` into the store at ``root``, replacing rows with equal keys, and commit.

    Only rows that the store lacks or holds with other values are written.
    ``base`` (a Parquet path) seeds an empty store by reference; later upserts
    ignore it. ``replace`` lists partitions whose current rows are dropped
    rather than merged (their content becomes exactly their rows in ``new``,
    possibly none). ``new`` is read several times: pass a written table. Returns
    the store's current rows as read back from storage.
    """
    spark = new.sparkSession
    cols, replace = new.columns, [str(p) for p in replace or []]
    version, entries = _next_version(spark, root), []
    if _read_manifest(spark, root) is None and base is not None:
        entries.append((version, "base", "", base))
        old = spark.read.parquet(base).select(*cols)
    else:
        old = read_store(spark, root, partition_col, key)
    fresh = new
    if old is not None:
        # Only the touched ensembles are compared; what is equal in every column is not written again.
        touched = [c for c in (partition_col, "ensemble_id") if c in key]
        same = F.xxhash64(*[F.col(c).cast("string") if c == partition_col else F.col(c) for c in cols])
        held = old.select(*cols).join(new.select(*touched).distinct(), touched, "left_semi").filter(
            ~F.col(partition_col).isin(replace)).select(*key, same.alias("_same"))
        fresh = new.withColumn("_same", same).join(held, [*key, "_same"], "left_anti").select(*cols)
    written = _write_partitions(fresh, root, version, partition_col, sort_by if sort_by is not None else _default_order(cols))
    entries += [(version, "part" if p in replace else "delta", p, written.get(p, "")) for p in sorted({*written, *replace})]
    if entries:
        _commit(spark, root, entries)
    current = read_store(spark, root, partition_col, key)
    return current.select(*cols) if current is not None else spark.createDataFrame([], new.schema)


def compact_store(spark: SparkSession, root: str, key: list[str] = FACT_KEY, partition_col: str = "project_id",
                  least_deltas: int = 1) -> list[str]:
    """Fold the deltas of every project that has ``least_deltas`` or more into its settled rows.

    Returns the projects that were rewritten. The rows of the store stay the same.
    """
    state = _state(spark, root)
    due = sorted(p for p, paths in state.deltas.items() if len(paths) >= least_deltas)
    if due:
        version = _next_version(spark, root)
        rows = read_store(spark, root, partition_col, key).filter(F.col(partition_col).isin(due))
        written = _write_partitions(rows, root, version, partition_col, _default_order(rows.columns))
        _commit(spark, root, [(version, "part", p, written.get(p, "")) for p in due])
    return due


def register_projects(registry: DataFrame, root: str) -> DataFrame:
    """Upsert the registry by project id and write one JSON document per project.

    A newer submission replaces an older one; an older one never replaces a newer
    one. Requests without a project id are reported as Parquet under ``without_project``.
    """
    spark = registry.sparkSession
    nameless = registry.filter(F.col("project_id").isNull())
    if not nameless.isEmpty():
        nameless.write.mode("append").parquet(f"{root}/without_project")
    registry = registry.filter(F.col("project_id").isNotNull())
    old = read_store(spark, f"{root}/table", key=["project_id"])
    if old is not None:
        both = old.select(*registry.columns).unionByName(registry)
        best = both.groupBy("project_id").agg(F.max(F.struct("submitted_at", "request_id")).alias("_w"))
        registry = both.join(best.select("project_id", F.col("_w.request_id").alias("request_id")),
                             ["project_id", "request_id"]).dropDuplicates(["project_id", "request_id"])
    upsert_snapshot(f"{root}/table", registry, key=["project_id"], sort_by=[])
    registry.write.mode("overwrite").partitionBy("project_id").json(f"{root}/json")
    return registry

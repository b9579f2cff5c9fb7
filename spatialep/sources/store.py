"""The distance store: one fact per (project, ensemble, region, gene, enhancer).

Facts are read with column pruning in mind: most analyses need only the key,
the cohort columns and ``avg_dist``; the per-model ``dist`` array is read only
by the jobs that compare distributions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType, StructType

FACT_KEY = ("project_id", "ensemble_id", "region_id", "gene_id", "enh_id")

FACT_COLUMNS = (
    "project_id", "project_authors", "project_species", "project_cell_lines",
    "project_executed_at", "ensemble_id", "region_id", "region_chr", "region_start",
    "region_end", "gene_id", "gene_chr", "gene_strand", "gene_type", "gene_start",
    "gene_end", "gene_TSS_pos", "gene_model_position", "gene_model_coloring_start",
    "gene_model_coloring_end", "enh_id", "enh_chr", "enh_loci", "enh_start", "enh_end",
    "enh_center_position", "enh_center_pos", "enh_tSS_distance", "enh_score",
    "enh_model_position", "enh_model_coloring_start", "enh_model_coloring_end",
    "avg_dist", "var_dist", "dist", "number_bins",
)


# Types of the fact columns that are no text.
FACT_TYPES = {
    **dict.fromkeys(("project_authors", "project_species", "project_cell_lines"), "array<string>"),
    "project_executed_at": "timestamp_ntz", "dist": "array<double>",
    **dict.fromkeys(("region_start", "region_end", "gene_start", "gene_end", "gene_TSS_pos", "enh_start", "enh_end",
                     "enh_center_position", "enh_center_pos", "enh_tSS_distance"), "bigint"),
    **dict.fromkeys(("gene_model_position", "gene_model_coloring_start", "gene_model_coloring_end", "enh_model_position",
                     "enh_model_coloring_start", "enh_model_coloring_end", "number_bins"), "int"),
    **dict.fromkeys(("enh_score", "avg_dist", "var_dist"), "double"),
}


def _typed(name: str) -> Column:
    """A fact column read as text, in its own type; lists are JSON (``["a", "b"]``) or joined by commas."""
    text, kind = F.col(f"`{name}`"), FACT_TYPES.get(name, "string")
    if kind.startswith("array"):
        return F.when(F.ltrim(text).startswith("["), F.from_json(text, kind)).otherwise(F.split(text, ",").cast(kind)).alias(name)
    return text.cast(kind).alias(name)


def scan_results(spark: SparkSession, path: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Read saved facts or results; a compound ``_id`` struct is flattened and fact columns come in their usual order.

    Delimited files (``fmt="csv"``) have a header by default. Their fact columns get
    the types that they have in the store, other columns stay text.
    """
    delimited = fmt.lower() == "csv"
    options = {"header": "true", "escape": '"', "multiLine": "true"} | (options or {}) if delimited else options or {}
    df = spark.read.format(fmt).options(**options).load(path)
    if "_id" in df.columns and dict(df.dtypes)["_id"].startswith("struct"):
        df = df.select("_id.*", *[c for c in df.columns if c != "_id"])
    facts = [c for c in FACT_COLUMNS if c in df.columns]
    return df.select(*[_typed(c) if delimited else c for c in facts], *[c for c in df.columns if c not in facts])


def _fitted(value: Column, kind: DataType, path: Column) -> Column:
    """struct(value, misfits) of a VARIANT under a type; ``misfits`` lists the paths of what does not fit."""
    def result(fitted: Column, misfits: Column) -> Column:
        return F.struct(fitted.cast(kind).alias("value"), misfits.alias("misfits"))

    def once(made: Column, use: Callable[[Column], Column]) -> Column:
        # an array of one element binds a value that is used several times
        return F.get(F.transform(F.array(made), use), 0)

    def below(name: Column) -> Column:
        return F.when(path == "", name).otherwise(F.concat(path, F.lit("."), name))

    given = value.isNotNull() & ~F.is_variant_null(value)
    none, bad = F.array().cast("array<string>"), F.array(path)

    def unless_bad(part: Column, use: Callable[[Column], Column]) -> Column:
        return F.when(~F.coalesce(given, F.lit(False)), result(F.lit(None), none)).when(part.isNull(), result(F.lit(None), bad)).otherwise(use(part))

    if isinstance(kind, StructType):
        def fields(parts: Column) -> Column:
            made = F.struct(*[_fitted(F.try_element_at(parts, F.lit(f.name)), f.dataType, below(F.lit(f.name))).alias(f"f{k}")
                              for k, f in enumerate(kind.fields)])
            return once(made, lambda m: result(
                F.struct(*[m[f"f{k}"]["value"].alias(f.name) for k, f in enumerate(kind.fields)]),
                F.concat(*[m[f"f{k}"]["misfits"] for k in range(len(kind.fields))])))
        return once(F.try_variant_get(value, "$", "map<string,variant>"), lambda parts: unless_bad(parts, fields))
    if isinstance(kind, ArrayType):
        def elements(parts: Column) -> Column:
            made = F.transform(parts, lambda e, k: _fitted(e, kind.elementType, below(k.cast("string"))))
            return once(made, lambda m: result(F.transform(m, lambda e: e["value"]), F.flatten(F.transform(m, lambda e: e["misfits"]))))
        return once(F.try_variant_get(value, "$", "array<variant>"), lambda parts: unless_bad(parts, elements))
    if isinstance(kind, MapType):
        def entries(parts: Column) -> Column:
            made = F.transform(F.map_entries(parts), lambda e: F.struct(e["key"].alias("key"), _fitted(e["value"], kind.valueType, below(e["key"])).alias("r")))
            return once(made, lambda m: result(F.map_from_entries(F.transform(m, lambda e: F.struct(e["key"], e["r"]["value"]))),
                                               F.flatten(F.transform(m, lambda e: e["r"]["misfits"]))))
        return once(F.try_variant_get(value, "$", "map<string,variant>"), lambda parts: unless_bad(parts, entries))
    found = F.try_variant_get(value, "$", kind.simpleString())
    if isinstance(kind, IntegralType):
        # a fraction is not cut off
        found = F.when(F.try_variant_get(value, "$", "decimal(38,9)") == found, found)
    return once(found, lambda v: unless_bad(v, lambda fitting: result(fitting, none)))


def conform_documents(docs: DataFrame, column: str, schema: StructType | str, misfits: str | None = None) -> DataFrame:
    """Read JSON documents (one per row in ``column``) under a nested schema, given as a type or as DDL text.

    Structs, arrays, maps and primitive fields are converted by name; a number
    stored as text converts like any other, and decimals are rounded half up.
    What is missing or null becomes null, and so does what does not fit its type,
    which is never cut or wrapped. The result has the schema's columns and, if
    ``misfits`` names one, a sorted list of the paths that did not fit: names and
    list positions from 0, joined by dots. A text that is no JSON gives nulls and
    the empty path.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    text = F.col(column)
    parsed = F.coalesce(F.try_parse_json(text), F.when(text.isNotNull(), F.parse_json(F.lit("false"))))
    read = docs.select(_fitted(parsed, schema, F.lit("")).alias("_doc"))
    extra = [F.array_sort("_doc.misfits").alias(misfits)] if misfits else []
    return read.select(*[F.col("_doc.value").getField(f.name).alias(f.name) for f in schema.fields], *extra)

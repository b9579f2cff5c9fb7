"""An index of which Parquet files may hold a key, for fetching few facts from many files.

Per file it has the smallest and largest first key column and a Bloom filter of
all keys. Data files never change once written, so the index only grows: files
that it already has are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASHES, BITS_PER_KEY, BUCKET_BITS = 3, 12, 32_768
_FILES = "file string, low string, high string, buckets long, bucket long, bits binary"


def _read_index(spark: SparkSession, index: str) -> DataFrame:
    try:
        return spark.read.schema(_FILES).parquet(index)
    except Exception as exc:  # nothing indexed yet
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], _FILES)
        raise


def _places(by: list[str], buckets: Column) -> Column:
    """The bits of a key: for each hash, the bucket of the filter and the bit in it."""
    places = [F.pmod(F.xxhash64(*by, F.lit(k)), buckets * BUCKET_BITS) for k in range(HASHES)]
    return F.array(*[F.struct(F.lit(k).alias("hash"), F.floor(p / BUCKET_BITS).alias("bucket"), (p % BUCKET_BITS).alias("bit"))
                     for k, p in enumerate(places)])


def index_files(spark: SparkSession, paths: list[str], index: str, by: list[str]) -> DataFrame:
    """Add the Parquet files below ``paths`` to the index in folder ``index`` and return the index.

    ``by`` are the key columns. Rows with a null among them cannot be looked up.
    """
    rows = spark.read.parquet(*paths).select(*by, F.col("_metadata.file_path").alias("file"))
    known = _read_index(spark, index).select("file").distinct()
    keys = rows.join(known, "file", "left_anti").dropna().distinct()
    # Filter sizes are powers of two, so that few different ones have to be probed.
    need = F.greatest(F.lit(1.0), F.count(F.lit(1)) * BITS_PER_KEY / BUCKET_BITS)
    files = keys.groupBy("file").agg(
        F.min(F.col(by[0]).cast("string")).alias("low"), F.max(F.col(by[0]).cast("string")).alias("high"),
        F.pow(F.lit(2), F.ceil(F.log2(need))).cast("long").alias("buckets"))
    bits = keys.join(files, "file").select("file", "low", "high", "buckets", F.inline(_places(by, F.col("buckets"))))
    bits.groupBy("file", "low", "high", "buckets", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).select(
        *[c.split()[0] for c in _FILES.split(", ")]).write.mode("append").parquet(index)
    return _read_index(spark, index)


def files_with_keys(index: DataFrame, keys: DataFrame) -> list[str]:
    """Files that may hold some row of ``keys``, whose columns are those of the index in the same order.

    Every key is tried on every file in whose range it lies, so this is meant for
    short key lists; fetch long ones with a semi-join.
    """
    by = keys.columns
    first = F.col(by[0]).cast("string")
    sizes = index.select("buckets").distinct()
    wanted = keys.dropna().distinct().withColumn("key", F.monotonically_increasing_id()).join(sizes).select(
        "key", first.alias("first"), "buckets", F.inline(_places(by, F.col("buckets"))))
    byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.expr("shiftright(byte, cast(bit % 8 as int)) & 1") == 1
    found = index.join(wanted, ["buckets", "bucket"]).where((F.col("first") >= F.col("low")) & (F.col("first") <= F.col("high")))
    hits = found.withColumn("byte", byte).where(held).groupBy("file", "key").agg(F.countDistinct("hash").alias("n"))
    return sorted(r["file"] for r in hits.where(F.col("n") == HASHES).select("file").distinct().collect())


def fetch_by_keys(spark: SparkSession, index: str, keys: DataFrame) -> DataFrame | None:
    """Rows whose key is in ``keys``, read only from the files that may hold them; None if no file may."""
    files = files_with_keys(_read_index(spark, index), keys)
    return spark.read.parquet(*files).join(keys.dropna().distinct(), keys.columns, "left_semi") if files else None

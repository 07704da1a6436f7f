"""Reading the market tables stored as Parquet under one root folder.

Every table ``name`` lives at ``<root>/<name>.parquet``, which may be a single
file or a folder of part files. Batch reads let Catalyst push filters and
column selections into the scan; stream reads treat the same path as a file
source so a backfill and a live run share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored table as a file stream.

    The file source needs a folder or a glob; the one-character class in the
    pattern matches exactly the table's own path, whether that is one file or
    a folder of parts, and nothing else beside it.
    """
    configure(spark)
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it has fewer input splits than slots.

    A small or unsplittable file (one Parquet row group, say) is read by one
    or two tasks, and the JSON parsing that follows would run on as few cores.
    Below that threshold one round-robin shuffle of the raw rows lets every
    slot parse; a large input already has more splits than slots and is left
    untouched.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the scan as it is
        return df
    if splits < slots:
        return df.repartition(slots)
    return df

"""Native column expressions over text, and storage of intermediate tables."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import configure, fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"


def session_for_text(spark: SparkSession) -> SparkSession:
    """Pin the session settings and keep Arrow batches small.

    Arrow batches are counted in rows; whole documents can be long, so a batch
    of the default ten thousand rows could outgrow a Python worker.
    """
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(column: Column) -> Column:
    """A-Z to a-z; every other letter stays as it is."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def words_of(column: Column) -> Column:
    """The words of a text, in order; no word gives an empty array."""
    return F.filter(F.split(column, WORD_GAP), lambda w: w != "")


def word_count(column: Column) -> Column:
    return F.regexp_count(column, F.lit(WORD)).cast("long")


def content_key(*columns: str | Column) -> Column:
    """A 128-bit hash of a row's content, to find the row again in another table."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` or its lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, fold: Callable[[Column], Column]) -> Column:
    """``fold`` of each beginning of an array: its first element, its first two, and so on.

    ``fold`` must combine: the fold of two parts' folds is the fold of the whole. Blocks
    of 256 keep the work near-linear for long arrays.
    """
    block = 256

    def of(v: Column) -> Column:
        count = F.ceil(F.size(v) / block).cast("int")
        blocks = F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda b: fold(F.slice(v, (b - 1) * block + 1, F.lit(block)))))
        return bound(
            blocks,
            lambda done: F.transform(
                v,
                lambda _, i: fold(F.concat(F.slice(done, F.lit(1), F.floor(i / block).cast("int")), F.slice(v, i - i % block + 1, i % block + 1))),
            ),
        )

    return bound(values, of)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later steps then read only the columns they need, and a lost executor
    repeats work from here instead of from the start.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a small table to the shared folder."""
    fresh_dir(df.sparkSession, "lineage")  # makes sure that the folder is set
    return df.checkpoint(eager=True)

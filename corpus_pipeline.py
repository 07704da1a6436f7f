"""From raw documents to token ids: filter, deduplicate, sanitise, mix and encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)``, where ``docs`` is what the
step before kept and ``root`` holds the stored tables, and returns a DataFrame.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.byte_bpe import encode_texts, read_ranks
from tickwise.llm.disclosure import sanitise
from tickwise.llm.mixing import mix_sources
from tickwise.llm.near_dedup import drop_near_duplicates
from tickwise.llm.quality_model import learn_quality, score_quality
from tickwise.llm.queries import RANK_FILE, id_fold
from tickwise.llm.texts import stored
from tickwise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model learned from the stored labels calls low quality.

    Labels of fold 1 of 3 are not learned from, so they can measure the result.
    """
    trees = learn_quality(docs, read_table(spark, root, "labels").where(id_fold(3) != 1))
    return score_quality(docs, trees).where("predicted = 1").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them; every document stays."""
    return sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring the sources to weights 5, 2 and 1; a document taken twice gives two rows."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of each row, by the rank file in the folder ``TOKENIZER_DIR``."""
    return encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

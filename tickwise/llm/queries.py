"""Ready-made jobs over the stored text tables. Each is a function of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from tickwise.llm.chat import format_chats, read_turns, unescape
from tickwise.llm.decontamination import item_passages
from tickwise.llm.disclosure import disclosures
from tickwise.llm.language_id import identify_language, learn_languages
from tickwise.llm.mixing import mix_sources
from tickwise.llm.near_dedup import near_duplicate_groups
from tickwise.llm.periodic_runs import collapse_runs
from tickwise.llm.quality_model import learn_quality, score_quality
from tickwise.llm.top_k import top_k
from tickwise.llm.url_filter import UrlRule, filter_urls
from tickwise.llm.vector_clusters import cluster_vectors, with_inertia
from tickwise.sources.tables import read_table

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group to keep."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2 and 1 takes."""
    mixed = mix_sources(read_table(spark, root, "documents"), weights=(5, 2, 1), max_copies=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to fetch every page, by the longest rule that fits its URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "url")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    ``tokenizers`` is the folder of rank files; the default is the environment's ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then read turns and learned texts back from the result."""
    chats = format_chats(turns).withColumn("read", read_turns(F.col("formatted")))
    learned = F.filter("segments", lambda s: s["loss"])
    chats = chats.withColumn("learned", F.array_join(F.transform(learned, lambda s: unescape(s["text"])), ""))
    told = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def id_fold(folds: int):
    """A fixed fold of each document: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labels outside fold 1 of 3."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    trees = learn_quality(docs, read_table(spark, root, "labels").where(id_fold(3) != 1))
    return score_quality(docs, trees).select("doc_id", (id_fold(3) == 1).alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from documents outside fold 0 of 5."""
    docs = read_table(spark, root, "documents")
    model = learn_languages(docs.where(id_fold(5) != 0))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", (id_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document, and terms that give it away, as spans of its text."""
    found = disclosures(read_table(spark, root, "documents"))

    def count(kind: str):
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    told = F.array_join(F.transform("found", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    terms = F.array_join(F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"])), ",")
    both = F.concat_ws(",", F.nullif(told, F.lit("")), F.nullif(terms, F.lit("")))
    return found.select("doc_id", *(count(k) for k in ("email", "ip", "card", "phone")), F.sha2(told, 256).alias("base_sha256"), both.alias("spans"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector among eight, with how close the clusters are."""
    placed, centroids = cluster_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    return with_inertia(placed.select("vec_id", "cluster", "distance"), centroids).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in test items, and in which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = item_passages(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The repeating passages of every document, with digests of all of them and of the text without repetition."""
    found = collapse_runs(docs)
    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    strongest = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), strongest["start"].alias("start"), strongest["length"].alias("length"),
        strongest["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

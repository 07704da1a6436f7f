"""Personal data in texts, and terms that give it away by how they co-occur with it.

Everything here is a Spark expression, a join or an aggregation.

Identifiers (email and IP addresses, card and phone numbers) are found by pattern. A term
can reveal one even where the identifier is masked. How strongly, is estimated over whole
documents: with c(t) documents holding term t, c(e) holding e and c(t, e) holding both,
among n, the disclosure is pointwise mutual information over the information of e,
log(c(t,e) n / c(t) c(e)) / log(n / c(e)). It is 1 if t only ever occurs together with e, and
0 if they are independent. Here e is a single identifier, or any identifier of a kind: a
name that always comes with some phone number reveals a person, whatever the number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.texts import bound, content_key, cut_lineage, running, session_for_text, stored, text_of, total

#: Kind and pattern. Each also matches where ``\\G`` (the end of the previous match) or a character
#: outside the first class comes before; starting elsewhere cannot give the leftmost match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{M}\p{N}]++"
TERM_GAP = r"[^\p{L}\p{M}\p{N}]++"
#: Tables of up to so many rows are sent to every executor, so that texts need not be shuffled.
SMALL = 500_000
WORDINGS = 8


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return bound(digits_of(value), lambda d: F.length(d).between(16, 19) & F.call_function("luhn_check", d))
    return F.length(digits_of(value)).between(8, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """Every match as ``struct<start, end, value>``, in characters from 0, end exclusive.

    The text between matches gives their places, so the text is read twice, however many there are.
    """
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def placed(f: Column) -> Column:
        lengths = F.transform(f["values"], lambda v, i: F.length(v) + F.length(F.get(f["gaps"], i)))
        return bound(
            running(lengths, total),
            lambda ends: F.transform(
                f["values"],
                lambda v, i: F.struct((F.get(ends, i) - F.length(v)).alias("start"), F.get(ends, i).alias("end"), v.alias("value")),
            ),
        )

    return bound(found, placed)


def identifiers(text: Column) -> Column:
    """All identifiers by kind, then start: ``array<struct<kind, start, end, value>>``.

    Per kind, matches are leftmost and do not overlap; invalid ones are dropped.
    """

    def of(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), *(m[c].alias(c) for c in ("start", "end", "value"))))

    return F.concat(*(of(kind) for kind in PATTERNS))


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans array<struct<start, end, mask>>``, sorted and not empty, as its mask.

    Where spans overlap, the first one's mask stands for all.
    """

    def pieces(ends: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            begin = F.when(i == 0, 0).otherwise(F.get(ends, i - 1))
            gap = F.substring(text, begin + 1, F.greatest(s["start"] - begin, F.lit(0)))
            return F.concat(gap, F.when(s["start"] >= begin, s["mask"]).otherwise(""))

        rest = F.substring(text, F.get(ends, F.size(ends) - 1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    return bound(running(F.transform(spans, lambda s: s["end"]), F.array_max), pieces)


def _masks(found: Column, mask: Callable[[Column], Column]) -> Column:
    return F.transform(found, lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), mask(f).alias("mask")))


def _wordings(words: Column) -> Column:
    """The smallest of all hashes of three words in a row, by ``WORDINGS`` hash functions.

    Copies agree in all of them, near copies in most, and other texts in none.
    """
    runs = bound(words, lambda w: F.transform(w, lambda v, i: F.xxhash64(v, F.get(w, i + 1), F.get(w, i + 2))))

    def smallest(r: Column, k: int) -> Column:
        return F.array_min(F.transform(r, lambda v: F.xxhash64(F.lit(k), v)))

    return bound(runs, lambda r: F.array(*(smallest(r, k) for k in range(WORDINGS))))


def _identity(found: Column) -> Column:
    digits = found["kind"].isin("card", "phone")
    return F.concat_ws(":", found["kind"], F.when(digits, digits_of(found["value"])).otherwise(F.lower(found["value"])))


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= SMALL else table


def _revealing(base: DataFrame, generalise: float, remove: float, contexts: int) -> DataFrame:
    """The ``term`` and ``action`` of every term that reveals an identifier or a kind of them."""
    exact = F.array_distinct(F.transform("found", _identity))
    holders = base.where(F.size("found") > 0)
    single = holders.select("own", F.explode(exact).alias("entity"))
    repeated = single.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= contexts)
    repeated = single.join(_small(cut_lineage(repeated)), "entity").groupBy("own").agg(F.collect_set("entity").alias("repeated"))
    kinds = F.array_distinct(F.transform("found", lambda f: f["kind"]))
    known = holders.join(repeated, "own", "left").withColumn("entities", F.concat(kinds, F.coalesce("repeated", F.array().cast("array<string>"))))

    n = base.count()
    entities = known.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("with_entity"))
    pairs = known.select("wordings", "entities", F.explode("words").alias("term")).select("wordings", "term", F.explode("entities").alias("entity"))
    together = pairs.groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= contexts)
    corpus = base.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    joint = F.log(F.col("together") * F.lit(float(n)) / (F.col("with_term") * F.col("with_entity")))
    information = F.log(F.lit(float(n + 1)) / F.col("with_entity"))
    strength = together.join(entities, "entity").join(corpus, "term").select("entity", "term", (joint / information).alias("disclosure"))
    strong = _small(cut_lineage(strength.where(F.col("disclosure") >= generalise)))

    counts = F.array(*(F.countDistinct(F.get("wordings", F.lit(k))) for k in range(WORDINGS)))
    seen = F.get(F.sort_array(counts), F.lit(WORDINGS // 2 - 1))  # the median: single hashes can fall on a shared phrase
    proven = pairs.join(strong, ["entity", "term"]).groupBy("entity", "term").agg(F.max("disclosure").alias("disclosure"), seen.alias("seen"))
    action = F.when(F.max("disclosure") >= remove, "remove").otherwise("generalise")
    return proven.where(F.col("seen") >= contexts).groupBy("term").agg(action.alias("action"))


def disclosures(docs: DataFrame, generalise: float = 0.8, remove: float = 0.95, contexts: int = 3) -> DataFrame:
    """Where ``docs(doc_id, text)`` hold identifiers and terms that reveal them.

    Returns one row per row of ``docs``: ``doc_id``, ``own`` (a hash of id and text), ``found`` (see
    ``identifiers``) and ``terms array<struct<start, end, action>>``. The action is ``generalise`` or
    ``remove``, by the term's highest disclosure. Any word of letters and digits can be a term.
    It counts only if it occurs together with the identifier, or with some identifier of the
    kind, in at least ``contexts`` differently worded texts, so copying alone reveals nothing.
    A revealing term is marked wherever it stands, also in texts without identifiers.

    Null and empty texts have neither. Repeated rows are documents of their own.
    """
    session_for_text(docs.sparkSession)
    text = text_of("text")
    found = docs.select("doc_id", "text", content_key("doc_id", text).alias("own"), identifiers(text).alias("found"))
    holds = F.size("found") > 0
    blanks = F.array_sort(_masks(F.col("found"), lambda f: F.lit(" ")))
    split = found.withColumn("words", F.filter(F.split(F.when(holds, replaced(text, blanks)).otherwise(text), TERM_GAP), lambda w: w != ""))
    distinct = F.array_distinct(F.transform(F.array_distinct("words"), F.lower))
    base = stored(split.select("doc_id", "own", "found", distinct.alias("words"), F.when(holds, _wordings(F.col("words"))).alias("wordings")), "terms")

    revealing = _small(cut_lineage(_revealing(base, generalise, remove, contexts)))
    hits = base.select("own", F.explode("words").alias("term")).join(revealing, "term")
    hits = _small(cut_lineage(hits.groupBy("own").agg(F.map_from_entries(F.collect_set(F.struct("term", "action"))).alias("actions"))))
    placed = F.transform(matches(text, TERM), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.try_element_at("actions", F.lower(m["value"])).alias("action")))
    texts = docs.select(content_key("doc_id", text).alias("own"), "text").join(hits, "own")
    terms = texts.select("own", F.filter(placed, lambda t: t["action"].isNotNull()).alias("terms")).dropDuplicates(["own"])
    outside = F.filter("terms", lambda t: ~F.exists("found", lambda f: (f["start"] < t["end"]) & (t["start"] < f["end"])))
    none = F.array().cast("array<struct<start:int,end:int,action:string>>")
    return base.select("doc_id", "own", "found").join(terms, "own", "left").withColumn("terms", F.coalesce(outside, none))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with identifiers masked as ``[KIND]`` and revealing terms as ``[TERM]`` or left out.

    Where spans overlap, the first one's mask stands for all. All other text, columns and
    rows stay as they are; so do null texts. ``n_chars``, where it exists, is counted anew
    for changed texts.
    """
    found = disclosures(docs, **thresholds)
    mask = _masks(F.col("found"), lambda f: F.concat(F.lit("["), F.upper(f["kind"]), F.lit("]")))
    term_mask = _masks(F.col("terms"), lambda t: F.when(t["action"] == "remove", "").otherwise("[TERM]"))
    spans = found.select("own", F.array_sort(F.concat(mask, term_mask)).alias("spans")).where(F.size("spans") > 0).dropDuplicates(["own"])
    columns = docs.columns
    keyed = docs.withColumn("own key", content_key("doc_id", text_of("text"))).join(spans.withColumnRenamed("own", "own key"), "own key", "left")
    masked = keyed.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(replaced(F.col("text"), F.col("spans"))))
    if "n_chars" in columns:
        masked = masked.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return masked.select(*columns)

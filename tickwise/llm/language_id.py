"""Language identification by word frequencies that back off to shorter character n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.texts import session_for_text

UNKNOWN = "und"
LONGEST = 4
_LETTERS = regex.compile(r"\p{L}+")


class LanguageModel(NamedTuple):
    """Log frequencies per language of words (order 0) and n-grams (order n)."""

    languages: tuple[str, ...]
    frequencies: dict[tuple[int, str], tuple[float, ...]]


def letters_of(text: str | None) -> list[str]:
    return _LETTERS.findall((text or "").lower())


def n_grams(word: str, n: int) -> list[str]:
    """Runs of n characters, with a blank before and after the word; single letters without."""
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: Counter = Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            for word, times in Counter(letters_of(text)).items():
                words[lang, word] += times
        counts: Counter = Counter()
        for (lang, word), times in words.items():
            counts[lang, 0, word] += times
            for n in range(1, LONGEST + 1):
                for gram in n_grams(word, n):
                    counts[lang, n, gram] += times
        rows = list(zip(*((*key, times) for key, times in counts.items()), strict=True)) or [[]] * 4
        kinds = (pa.string(), pa.int32(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, kinds, strict=True)], ["lang", "size", "term", "times"])


def learn_languages(docs: DataFrame, sample_rows: int = 8000, terms: int = 60_000) -> LanguageModel:
    """Learn from up to ``sample_rows`` rows of ``docs(doc_id, text, lang)`` with a language.

    The languages share the sample equally; what small ones leave goes to the others, so that
    none is missed. Each gives its smallest hashes of the ids, so reruns agree. The model keeps
    the ``terms`` most frequent words and n-grams, which bounds what each task holds.
    """
    spark = session_for_text(docs.sparkSession)
    known = docs.where("lang is not null").select("lang", "text", F.xxhash64("doc_id").alias("draw"))
    sizes = known.groupBy("lang").count().orderBy("count", "lang").collect()
    shares, left = [], sample_rows
    for i, (lang, size) in enumerate(sizes):
        quota = min(size, max(left // (len(sizes) - i), 1))
        shares.append((lang, quota, (quota + 6 * quota**0.5 + 20) / size))  # hashes are uniform: so many surely hold the smallest
        left -= quota
    shares = F.broadcast(spark.createDataFrame(shares, "lang string, quota int, share double"))
    draws = known.select("lang", "draw").join(shares, "lang").where(F.col("draw") / 2.0**64 + 0.5 <= F.col("share"))  # reads no text
    smallest = F.sort_array(F.collect_set("draw"))
    limits = draws.groupBy("lang", "quota").agg(smallest.alias("draws")).select("lang", F.element_at("draws", F.least("quota", F.size("draws"))).alias("last"))
    sample = known.join(F.broadcast(limits), "lang").where(F.col("draw") <= F.col("last")).limit(max(sample_rows, len(sizes)))
    counted = sample.select("lang", "text").mapInArrow(_counts, "lang string, size int, term string, times long")
    summed = counted.groupBy("lang", "size", "term").agg(F.sum("times").alias("times"))
    totals = {(r["lang"], r["size"]): r["times"] for r in summed.groupBy("lang", "size").agg(F.sum("times").alias("times")).collect()}
    by_term = summed.groupBy("size", "term").agg(F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("by_lang"), F.sum("times").alias("times"))
    rows = by_term.where("times > 1").orderBy(F.desc("times"), "size", "term").limit(terms).collect()
    languages = tuple(sorted({lang for lang, _ in totals}))
    frequencies = {
        (r["size"], r["term"]): tuple(
            float(np.log((r["by_lang"].get(lang, 0) + 0.1) / (totals.get((lang, r["size"]), 0) + 1000))) for lang in languages
        )
        for r in rows
    }
    return LanguageModel(languages, frequencies)


class LanguageScorer:
    """Scores texts; remembers the scores of up to ``most`` unseen words."""

    def __init__(self, model: LanguageModel, most: int = 100_000):
        self.languages, self.frequencies, self.most = model.languages, model.frequencies, most
        self.words = {term: score for (size, term), score in model.frequencies.items() if size == 0}
        self.seen: dict[str, tuple[float, ...]] = {}

    def word(self, word: str) -> tuple[float, ...]:
        """Log frequency of a known word; else the mean of its longest known n-grams."""
        if (found := self.words.get(word) or self.seen.get(word)) is None:
            found = (0.0,) * len(self.languages)
            for n in range(LONGEST, 0, -1):
                if grams := [s for g in n_grams(word, n) if (s := self.frequencies.get((n, g)))]:
                    found = tuple(sum(values) / len(grams) for values in zip(*grams, strict=True))
                    break
            if len(self.seen) >= self.most:
                self.seen.clear()
            self.seen[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        words = letters_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        total = np.array([self.word(word) for word in words]).sum(axis=0)
        chance = np.exp(total - total.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and the chance ``score`` that it is right among the known languages.

    Only the text counts. Null texts and texts without letters give ``und`` and 0; ties go to the
    language first in the alphabet. Earlier columns of these names are replaced; all others
    and repeated rows stay.
    """
    shared = session_for_text(docs.sparkSession).sparkContext.broadcast(tuple(model))  # bounded by its number of terms

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(LanguageModel(*shared.value))
        for texts in batches:
            yield pd.DataFrame([scorer.predict(text) for text in texts], columns=["lang_pred", "score"])

    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*own, judge("text").alias("judged")).select(*own, "judged.lang_pred", "judged.score")

"""Passages of test items in training texts, found by a suffix automaton of the items.

The automaton holds every stretch of words that occurs in any item. A text is read word by word:
the state tells the longest stretch ending at the current word that some item contains. Once that is as
long as a window, the window is in an item; the suffix links of the state lead to the items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.texts import cut_lineage, session_for_text, stored, text_of

WINDOW = 10
PIECE_WORDS, AUTOMATON_WORDS = 10_000, 200_000
SPAN = "struct<start:bigint,end:bigint>"
# Letters and digits of ASCII, A-Z as a-z, and all bytes of other characters are parts of words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_in(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """All stretches of words of ``items(name, words)``, and the items that each window of words is in.

    A window is ``window`` words of an item, or all words of a shorter item.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.after: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extended(state, word)
        # The state of the last ``window`` words of a longer stretch, and the short items that end a stretch.
        by_length = sorted(range(len(self.length)), key=self.length.__getitem__)
        self.last_window = [0] * len(self.length)
        for state in by_length:
            if self.length[state] >= window:
                above = self.link[state]
                self.last_window[state] = state if self.length[above] < window else self.last_window[above]
        self.items_of: dict[int, set[str]] = {}
        short: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.after[state][word]
                if at >= window:
                    self.items_of.setdefault(self.last_window[state], set()).add(name)
            if 0 < len(words) < window:
                short.setdefault(state, {}).setdefault(len(words), set()).add(name)
        self.short: dict[int, dict[int, set[str]]] = {}
        if short:
            for state in by_length[1:]:
                above, own = self.short.get(self.link[state]), short.get(state)
                if above or own:
                    self.short[state] = {**(above or {}), **(own or {})}
        self.least = min((n for lengths in short.values() for n in lengths), default=window)

    def _extended(self, last: int, word: bytes) -> int:
        """The state of the stretch at ``last`` with ``word`` after it, added where it is new."""
        known = self.after[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1)
        while last >= 0 and word not in self.after[last]:
            self.after[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.after[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, after: dict[bytes, int], length: int) -> int:
        self.after.append(after)
        self.length.append(length)
        self.link.append(0)
        return len(self.length) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter stretches of the state ``known`` a state of their own."""
        part = self._state(dict(self.after[known]), self.length[last] + 1)
        self.link[part], self.link[known] = self.link[known], part
        while last >= 0 and self.after[last].get(word) == known:
            self.after[last][word] = part
            last = self.link[last]
        return part

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Start and end of the passages of ``words`` that consist of windows, and the items they are in.

        No match goes on over a word that no item has, so only stretches of known words are read.
        """
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        known = bytes(map(self.after[0].__contains__, words))
        for stretch in re.finditer(rb"\x01{%d,}" % self.least, known):
            start = stretch.start()
            new, names = self._read(words[start : stretch.end()])
            spans += [(start + s, start + e) for s, e in new]
            items |= names
        return merged(spans), items

    def _read(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The windows that end at each word, and their items."""
        spans: list[tuple[int, int]] = []
        windows: set[int] = set()
        items: set[str] = set()
        after, link, length, window, least = self.after, self.link, self.length, self.window, self.least
        state = matched = 0
        for end, word in enumerate(words, 1):
            following = after[state].get(word)
            if following is None:
                while state and following is None:
                    state = link[state]
                    following = after[state].get(word)
                matched = length[state]
                if following is None:
                    continue
            state = following
            matched += 1
            if matched < least:
                continue
            covered = 0
            if matched >= window:
                covered = window
                windows.add(self.last_window[state])
            for size, names in self.short.get(state, {}).items():
                if size <= matched:
                    covered = max(covered, size)
                    items |= names
            if covered:
                spans.append((end - covered, end))
        for at in windows:
            items |= self.items_of[at]
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``docs`` with the passages of its column ``text`` that stand in ``items(item_id, text)``.

    Adds ``n_words``; ``n_hit``, the words inside a window of an item; ``spans``, the passages as word numbers, end
    exclusive; and ``items``, the ids of all items with a window in the text, as sorted texts. A window is
    ``window`` words of an item in a row, or a shorter item as a whole.

    Null texts, and texts or items without words, match nothing. Items with a null id count under an empty id. Without
    items nothing is hit. Earlier columns of these names are replaced; all others and repeated rows stay.

    Items are dealt to automatons of about ``automaton_words`` words, so that one fits in a task however many
    there are. Each reads all texts in turn and adds to what those before it found.
    """
    spark = session_for_text(docs.sparkSession)
    added = ("n_words", "n_hit", "spans", "items")
    own = F.struct(*(c for c in docs.columns if c not in added)).alias("own")
    found = docs.select(own, text_of("text").alias("text"), F.lit(None).cast(f"struct<n_words:bigint,spans:array<{SPAN}>,items:array<string>>").alias("found"))

    pieces = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").mapInArrow(
        _pieces(window), "item_id string, words binary, n long"
    )
    pieces = cut_lineage(pieces)
    parts = -(-2 * (pieces.agg(F.sum("n")).first()[0] or 0) // automaton_words) or 1
    part = F.pmod(F.xxhash64("item_id", "words"), F.lit(parts))
    for i in range(parts):
        words = [(r.item_id, bytes(r.words).split()) for r in pieces.where(part == i).select("item_id", "words").collect()]
        shared = spark.sparkContext.broadcast(ItemAutomaton(words, window))
        found = (stored(found, "item-passages") if i else found).withColumn("found", _matched(shared)("text", "found"))
    hits = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("own.*", "found.n_words", hits.alias("n_hit"), "found.spans", "found.items")


def _pieces(window: int):
    """Cut long items into pieces that overlap by all but one word of a window, so none is lost."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = PIECE_WORDS - window + 1
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = words_in(text)
                for at in range(0, max(len(words) - window + 1, min(len(words), 1)), step):
                    piece = words[at : at + PIECE_WORDS]
                    rows.append({"item_id": name, "words": b" ".join(piece), "n": len(piece)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("item_id", pa.string()), ("words", pa.binary()), ("n", pa.int64())]))

    return run


def _matched(shared):
    """A function of text and earlier result that adds the matches of one automaton."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])

    def match(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, earlier in zip(texts.to_pylist(), before.to_pylist(), strict=True):
            words = words_in(text)
            spans, items = shared.value.matches(words)
            if earlier:
                spans = merged(spans + [(s["start"], s["end"]) for s in earlier["spans"]])
                items |= set(earlier["items"])
            rows.append({"n_words": len(words), "spans": [{"start": s, "end": e} for s, e in spans], "items": sorted(items)})
        return pa.array(rows, kind)

    return F.arrow_udf(match, f"n_words bigint, spans array<{SPAN}>, items array<string>")


def remove_item_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, longest: int = 0, coverage: float = 0.5
) -> DataFrame:
    """``docs`` without the passages that stand in ``items``; the columns stay the same.

    Passages of more than ``longest`` words are cut from ``text``. Documents of which passages cover more than the share
    ``coverage`` are dropped. See ``item_passages`` for what counts and for odd rows.
    """
    span = pa.string()

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t and _cut(t, [s for s in found if s["end"] - s["start"] > longest]) for t, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], span)

    whole = docs.select(F.struct(*docs.columns).alias("whole"), "text")
    found = item_passages(whole, items, window).where(F.col("n_hit") <= coverage * F.col("n_words"))
    clean = F.arrow_udf(cut, "string")("text", "spans")
    return found.select(*(clean.alias(c) if c == "text" else F.col("whole")[c].alias(c) for c in docs.columns))


def _cut(text: str, spans: list[dict]) -> str:
    """``text`` without the words of the spans and what stands between them."""
    if not spans:
        return text
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_WORD_BYTES))]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")

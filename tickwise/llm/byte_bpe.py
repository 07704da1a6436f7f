"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A text is encoded in halves, recursively down to pieces of ``PIECE`` characters. Two
neighbours are joined by encoding a window around their border anew. Outside the window
the tokens stay as they are: the window ends where a blank follows a character that
is not white space. The split pattern has a boundary there in any context, and no token
crosses a boundary. The window grows until it finds such a place on either side, or the end.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tickwise.llm.texts import session_for_text

#: Contractions, words, numbers, other signs, and white space, each with its leading blank.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE, WINDOW = 512, 64
MOST_BYTES = 1 << 26
_BOUNDARY = re.compile(r"(?<=\S)[ \n]")


def read_ranks(path: str) -> bytes:
    """A rank file: on each line a token in base64 and its id. Every task gets a copy."""
    with open(path, "rb") as f:
        data = f.read(MOST_BYTES + 1)
    if len(data) > MOST_BYTES:
        raise ValueError(f"{path} is larger than {MOST_BYTES} bytes")
    return data


class ByteBpe:
    """Encodes and decodes single texts."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in ranks.splitlines() if line)
        by_token = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in by_token.items()}
        self.piece = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=by_token, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        if len(text) <= PIECE:
            return self.piece(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        start, end, window = None, None, WINDOW
        while start is None or end is None:
            low, high = max(0, middle - window), min(len(text), middle + window)
            if start is None:
                found = [m.start() for m in _BOUNDARY.finditer(text, low, middle)]
                start = found[-1] if found else 0 if low == 0 else None
            if end is None:
                found = _BOUNDARY.search(text, middle + 1, high)
                end = found.start() if found else len(text) if high == len(text) else None
            window *= 2
        keep = len(left) - self._count(reversed(left), len(text[start:middle].encode()))
        skip = self._count(iter(right), len(text[middle:end].encode()))
        return left[:keep] + self.piece(text[start:end]) + right[skip:]

    def _count(self, ids: Iterator[int], size: int) -> int:
        """How many of the tokens make up ``size`` bytes."""
        n = 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.tokens[token])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= PIECE:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and the token ``ids array<int>`` of each row's whole ``text``; null counts as empty.

    Strings that look like special tokens are ordinary text. Repeated rows stay, and
    other columns are left out.
    """
    shared = session_for_text(docs.sparkSession).sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value, pattern)
        for batch in batches:
            ids = [bpe.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded binary`` of each row's token ids; null counts as none."""
    shared = session_for_text(encoded.sparkSession).sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        for batch in batches:
            decoded = [bpe.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")

"""Packing tokenized documents into sequences of a fixed length with little padding.

Tokens are counted with a public byte-level BPE tokenizer. What is left of a document
after its full sequences goes, online, into the open sequence that keeps the numbers of
open sequences at each fill level most even: the sum of their squares is minimised. The
state is one array of counts, and the waste stays small for any mix of lengths.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

END_ID = 0
_WIDTH = 4
#: How the tokenizer splits a text before it merges bytes, and its one special token.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = {"<|endoftext|>": 50256}
#: The splitter recurses over a run of white space, so much longer runs go in parts.
_LONG_SPACE = re.compile(r"\s{100000}(?=\s\s)")


class Encoder:
    """Byte-level BPE from a table of ranks. Ids come as little-endian unsigned 32-bit bytes."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=_PATTERN, mergeable_ranks=table, special_tokens=_SPECIAL
        )

    def encode(self, text: str) -> bytes:
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            parts.append(text[at : run.end()])
            at = run.end()
        found = [self._encoding.encode_to_numpy(p, allowed_special="all") for p in (*parts, text[at:])]
        return b"".join(ids.astype("<u4").tobytes() for ids in found)


class Packer:
    """Open sequences by fill level, and the pieces they hold."""

    def __init__(self, length: int):
        self.length = length
        self.made = 0
        self.counts = np.zeros(length + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(length + 1)]

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        at = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids) // _WIDTH, ids, total, self.made, at
            at += len(ids) // _WIDTH
        self.made += 1

    def _level(self, size: int) -> int:
        """Fill level whose sequence takes the piece at the least sum of squared counts;
        0 opens a new one, and equal sums prefer the fullest."""
        last = self.length - size
        before, after = self.counts[: last + 1], self.counts[size:]
        change = 2 * (after - before) + 2
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * after[0] + 1
        if before[last] and last:
            change[last] = 1 - 2 * before[last]
        return last - int(change[::-1].argmin())

    def add(self, doc: object, ids: bytes) -> Iterator[tuple]:
        total, step = len(ids) // _WIDTH, self.length * _WIDTH
        whole = total // self.length
        for i in range(whole):
            yield from self._emit([(doc, i * self.length, ids[i * step : (i + 1) * step], total)])
        size = total - whole * self.length
        if not size:
            return
        level = self._level(size)
        held = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        held.append((doc, whole * self.length, ids[whole * step :], total))
        if level + size == self.length:
            yield from self._emit(held)
        else:
            self.open[level + size].append(held)
            self.counts[level + size] += 1

    def close(self) -> Iterator[tuple]:
        """Pour the sequences still open into full ones, cutting documents where one
        ends. The rest is cut into powers of two, which need no padding."""
        rest = [piece for level in reversed(self.open) for held in level for piece in held]
        left = sum(len(p[2]) for p in rest) // _WIDTH
        rest.reverse()
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            held = []
            while room:
                doc, start, ids, total = rest.pop()
                cut = min(room, len(ids) // _WIDTH)
                held.append((doc, start, ids[: cut * _WIDTH], total))
                if cut * _WIDTH < len(ids):
                    rest.append((doc, start + cut, ids[cut * _WIDTH :], total))
                room -= cut
            yield from self._emit(held)


def pack(
    docs: DataFrame, ranks_file: str, id: str = "doc_id", text: str = "text", length: int = 1024
) -> DataFrame:
    """One row per piece of a document: which tokens lie where in which sequence.

    Every document ends with token 0; a null text has that token alone. Pieces carry their
    token ids as little-endian unsigned 32-bit ``ids``, the number of the document's
    tokens before them (``start``), and their ``offset`` in the sequence, whose pieces
    leave no gap. Each task packs its own documents, so memory does not grow with the
    table; sequence numbers are unique but not consecutive. Repeated rows are packed as
    often as they occur.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [docs.schema[id].dataType, T.LongType(), T.LongType(), T.BinaryType(), *[T.LongType()] * 3]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = Encoder(ranks), Packer(length)
        base = TaskContext.get().partitionId() << 36
        end = END_ID.to_bytes(_WIDTH, "little")

        def frame(rows: list[tuple]) -> pd.DataFrame:
            found = pd.DataFrame(rows, columns=columns)
            return found.astype({"id": object}).assign(sequence_id=found["sequence_id"].astype("int64") + base)

        for batch in batches:
            yield frame([
                row
                for doc, t in zip(batch["id"].astype(object).where(batch["id"].notna(), None), batch["text"])
                for row in packer.add(doc, encoder.encode(t or "") + end)
            ])
        yield frame(list(packer.close()))

    schema = T.StructType([T.StructField(c, k) for c, k in zip(columns, kinds)])
    chosen = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    return chosen.mapInPandas(packed, schema).withColumnRenamed("id", id)

"""Removal of passages that occur earlier in the corpus.

A passage is found by its windows of consecutive words. Grouping every window of a
corpus would shuffle far more than the corpus itself, so a count-min sketch comes first:
each task sketches its windows, the sketches are merged, and only windows whose count
is estimated at two or more are grouped exactly. A sketch never underestimates, so no
repeated window is lost; one that outgrows the sketch only lets more windows through.

A window enters the sketch through its anchor, the sub-sequence of half its length with
the smallest hash. Equal windows have equal anchors at equal offsets, so an anchor occurs
at least as often as each of its windows, while neighbouring windows share one: the
sketch takes about a sixth of the entries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

#: Words handled at once in a task; a longer document is handled whole.
WORDS_AT_ONCE = 1 << 17
#: Rows of the sketch, and bits of the cell number in each. One bit a cell reaches the
#: executors, so 2 * 2**27 cells make a broadcast of 32 MB, whatever the input.
ROWS, CELL_BITS = 2, 27
#: Each row of the sketch is merged in this many slices.
SLICE_BITS = 6

_SEGMENT = re.compile(r"[^ \t-\r]+[ \t-\r]*")
_LOW = np.uint64(0xFFFFFFFF)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def _rolled(hashes: np.ndarray, size: int, factor: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive entries, by prefix sums modulo 2**64."""
    n = len(hashes)
    up = np.cumprod(np.full(n + 1, factor, np.uint64))
    down = np.cumprod(np.full(n + 1, pow(factor, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:n])])
    return _mixed((sums[size:] - sums[:-size]) * down[: n - size + 1])


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` consecutive entries."""
    have = 1
    while have * 2 <= width:
        keys = np.minimum(keys[:-have], keys[have:])
        have *= 2
    return np.minimum(keys[: len(keys) - (width - have)], keys[width - have :])


def _hashed_words(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes of several texts at a time, with the texts' numbers and word counts."""
    words, numbers, sizes = [], [], []
    for i, text in enumerate(texts):
        own = (text or "").encode().split()
        words += own
        numbers.append(i)
        sizes.append(len(own))
        if len(words) >= WORDS_AT_ONCE or i == len(texts) - 1:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            yield hashes, np.array(numbers), np.array(sizes)
            words, numbers, sizes = [], [], []


def _windows(hashes: np.ndarray, sizes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window that lies in one text, the place of its anchor, and the
    hashes of all anchors by place."""
    part = max(size // 2, 1)
    if len(hashes) < size:
        none = np.empty(0, np.int64)
        return none, none, np.empty(0, np.uint64)
    anchors = _rolled(hashes, part, 0x5851F42D4C957F2D)
    keys = (anchors & ~_LOW) | np.arange(len(anchors), dtype=np.uint64)
    place = (_smallest(keys, size - part + 1) & _LOW).astype(np.int64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    starts = np.flatnonzero(np.arange(len(place)) + size <= ends[: len(place)])
    return starts, place[starts], anchors


def _cells(anchors: np.ndarray) -> Iterator[np.ndarray]:
    for row in range(ROWS):
        yield _mixed(anchors + np.uint64(row)) >> np.uint64(64 - CELL_BITS)


def _sketch(texts: DataFrame, size: int) -> np.ndarray:
    """Per row of the merged sketch, a bit for every cell that counted two or more."""
    within = CELL_BITS - SLICE_BITS

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, _, sizes in _hashed_words(batch["text"]):
                _, place, anchors = _windows(hashes, sizes, size)
                found = anchors[np.unique(place)] if len(place) else anchors[:0]
                for row, cells in enumerate(_cells(found)):
                    cells = np.sort(cells)
                    # A cell's third entry and later ones change nothing.
                    cells = cells[np.append(np.full(min(2, len(cells)), True), cells[2:] != cells[:-2])]
                    cuts = np.searchsorted(cells, np.arange(1, 1 << SLICE_BITS, dtype=np.uint64) << np.uint64(within))
                    low = (cells & np.uint64((1 << within) - 1)).astype("<u4")
                    parts = [(row << SLICE_BITS | i, p.tobytes()) for i, p in enumerate(np.split(low, cuts)) if len(p)]
                    yield pd.DataFrame(parts, columns=["slice", "cells"])

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, data in zip(batch["slice"], batch["cells"]):
                count = counts.setdefault(number, np.zeros(1 << within, np.uint8))
                cells, n = np.unique(np.frombuffer(data, "<u4"), return_counts=True)
                count[cells] = np.minimum(count[cells] + n, 2)
        for number, count in counts.items():
            yield pd.DataFrame({"slice": [number], "cells": [np.packbits(count > 1, bitorder="little").tobytes()]})

    schema = "slice int, cells binary"
    slices = texts.mapInPandas(counted, schema).repartition(ROWS << SLICE_BITS, "slice").mapInPandas(merged, schema)
    bits = np.zeros((ROWS << SLICE_BITS, (1 << within) // 8), np.uint8)
    for row in slices.collect():
        bits[row["slice"]] = np.frombuffer(row["cells"], np.uint8)
    return bits.reshape(ROWS, -1)


def _candidates(texts: DataFrame, size: int) -> DataFrame:
    """``(h, doc, spot)`` of every window that the sketch takes for repeated.

    ``spot`` packs 15 further bits of the window's hash, 16 bits that tell apart texts
    with one document number, and the window's start.
    """
    bits = texts.sparkSession.sparkContext.broadcast(_sketch(texts, size))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, marks = batch["doc"].to_numpy(np.int64), batch["mark"].to_numpy(np.int64)
            for hashes, numbers, sizes in _hashed_words(batch["text"]):
                starts, place, anchors = _windows(hashes, sizes, size)
                if not len(starts):
                    continue
                repeated = np.ones(len(anchors), bool)
                for row, cells in enumerate(_cells(anchors)):
                    cells = cells.astype(np.int64)
                    repeated &= (bits.value[row][cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
                starts = starts[repeated[place]]
                owner = np.repeat(np.arange(len(sizes)), sizes)[starts]
                more = _rolled(hashes, size, 0x2545F4914F6CDD1D)[starts] >> np.uint64(49)
                start = starts - (np.cumsum(sizes) - sizes)[owner]
                number = numbers[owner]
                yield pd.DataFrame({
                    "h": _rolled(hashes, size, 0x5851F42D4C957F2D)[starts].view(np.int64),
                    "doc": docs[number],
                    "spot": more.astype(np.int64) << 48 | marks[number] << 32 | start,
                })

    return texts.mapInPandas(candidates, "h long, doc long, spot long")


#: A repeated window, or with a task number, that task's first window and outer hashes.
_LATER = ("doc", "spot", "task", "opens_h", "opens_more", "closes_h", "closes_more")


def _rows(doc: object, spot: object, task: int = -1, opens: tuple = (0, 0), closes: tuple = (0, 0)) -> pd.DataFrame:
    values = (doc, spot, task, *opens, *closes)
    return pd.DataFrame(dict(zip(_LATER, values)), columns=list(_LATER)).astype("int64")


def _later(windows: DataFrame) -> DataFrame:
    """``(doc, spot)`` of every window that has an equal one before it.

    The windows are sorted over all partitions, so that one found in very many documents
    spreads over several tasks. Each task compares neighbours; whether its first window
    continues the last one of the task before is settled from one row per task.
    """
    order = [F.col("h"), F.expr("shiftright(spot, 48)"), F.col("doc"), F.col("spot")]
    parts = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = windows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("task", F.spark_partition_id())

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opening, last, first = None, None, None
        for batch in batches:
            if batch.empty:
                continue
            h, doc, spot = (batch[c].to_numpy() for c in ("h", "doc", "spot"))
            more = spot >> 48
            fresh = np.append(True, (h[1:] != h[:-1]) | (more[1:] != more[:-1]))
            fresh[0] = last != (h[0], more[0])
            heads = np.maximum.accumulate(np.where(fresh, np.arange(len(h)), -1))
            own = heads >= 0
            head_doc, head_spot = doc[heads], spot[heads]
            if not own.all():
                head_doc[~own], head_spot[~own] = first
            opening = opening or (int(batch["task"].iloc[0]), int(h[0]), int(doc[0]), int(spot[0]))
            last, first = (h[-1], more[-1]), (head_doc[-1], head_spot[-1])
            # A row stored twice gives equal rows; neither comes before the other.
            after = (doc != head_doc) | (spot != head_spot)
            yield _rows(doc[after], spot[after])
        if opening:
            task, h0, doc0, spot0 = opening
            yield _rows([doc0], [spot0], task, (h0, spot0 >> 48), last)

    found = stored(ordered.mapInPandas(compared, ", ".join(f"{c} long" for c in _LATER)), "repeated-windows")
    continued = Window.orderBy("task")
    opening = found.where("task >= 0").select(
        "doc", "spot", "opens_h", "opens_more",
        F.lag("closes_h").over(continued).alias("h"), F.lag("closes_more").over(continued).alias("more"),
    ).where("h = opens_h AND more = opens_more")
    return found.where("task < 0").select("doc", "spot").unionByName(opening.select("doc", "spot"))


def _cut(texts: pd.Series, starts: pd.Series, size: int) -> Iterator[tuple[str | None, int, int]]:
    for text, own in zip(texts, starts):
        words = len((text or "").encode().split())
        if own is None or not len(own):
            yield text, words, 0
            continue
        edges = np.zeros(words + 1, np.int64)
        own = np.unique(own)
        np.add.at(edges, own, 1)
        np.add.at(edges, own + size, -1)
        gone = np.cumsum(edges)[:-1] > 0
        kept = [s for s, out in zip(_SEGMENT.findall(text), gone.tolist()) if not out]
        yield "".join(kept), words, int(gone.sum())


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller (integral) id or further ahead in the same
    one; documents without an id come last. All windows are judged on the texts as given.
    Every row stays, with what is left of its text, white space included, and two more
    columns, ``n_words`` and ``n_removed``, which replace columns of these names. Rows
    that repeat both id and text count as one document. A null text stays null.

    Windows are told apart by 79-bit hashes of their words.
    """
    mark = F.crc32(F.coalesce(F.col(text), F.lit(""))).bitwiseAND(0xFFFF)
    nameless = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).bitwiseAND((1 << 61) - 1) + (1 << 62)
    doc = F.coalesce(F.col(id).cast("long"), nameless)
    texts = docs.select(doc.alias("doc"), mark.alias("mark"), F.col(text).alias("text"))
    later = _later(_candidates(texts, window))
    starts = later.groupBy(
        F.col("doc").alias("_tillroll_at_doc"), F.expr("shiftright(spot, 32) & 65535").alias("_tillroll_at_mark")
    ).agg(F.collect_list(F.expr("int(spot & 4294967295L)")).alias("_tillroll_starts"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_cut(texts, starts, window), columns=["text", "n_words", "n_removed"])

    def part(name: str) -> Column:
        return F.col("_tillroll_cut")[name]

    found = docs.withColumns({"_tillroll_doc": doc, "_tillroll_mark": mark}).join(
        starts, (F.col("_tillroll_doc") == F.col("_tillroll_at_doc")) & (F.col("_tillroll_mark") == F.col("_tillroll_at_mark")), "left"
    )
    return (
        found.withColumn("_tillroll_cut", cut(F.col(text), F.col("_tillroll_starts")))
        .withColumns({text: part("text"), "n_words": part("n_words"), "n_removed": part("n_removed")})
        .drop("_tillroll_doc", "_tillroll_mark", "_tillroll_at_doc", "_tillroll_at_mark", "_tillroll_starts", "_tillroll_cut")
    )

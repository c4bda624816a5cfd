"""A text quality classifier on word vectors from random indexing.

Every word has a fixed random direction, and its vector is the sum of the directions of the
words around it, over the whole corpus. The mean and spread of a text's word vectors go
through a two-layer network, whose scores are then scaled to match how often it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters, digits, or the same mark repeated.
_WORD = re.compile(r"[^\W\d_]+|\d+|([^\w\s]|_)\1*")
#: Rows of the vector table, a power of two; words share rows by their hash.
ROWS = 1 << 14
WIDTH = 32
#: Components, plus or minus 1, of a word's random direction.
_PARTS = 2
#: Words to either side that count as around a word.
_REACH = 2
#: Words handled at once, and distinct words whose row a task remembers.
_AT_ONCE = 1 << 18
_REMEMBERED = 500_000


class _Rows(dict):
    """Row of each word in the vector table; all numbers count as one word."""

    def __missing__(self, word: str) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
        key = "0" if word[0].isdigit() else word
        row = self[word] = zlib.crc32(key.encode("utf-8", "replace")) & (ROWS - 1)
        return row


def _words(texts: list[str | None], rows: _Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the words of some texts at a time, with the text number of each word.

    A text longer than ``_AT_ONCE`` words comes in several parts.
    """
    held: list[int] = []
    owners, lengths = [], []
    for i, text in enumerate(texts):
        for found in _WORD.finditer(text or ""):
            held.append(rows[found[0]])
            if len(held) == _AT_ONCE:
                yield np.array(held), np.repeat([*owners, i], [*lengths, len(held) - sum(lengths)])
                held, owners, lengths = [], [], []
        owners.append(i)
        lengths.append(len(held) - sum(lengths))
    yield np.array(held, np.int64), np.repeat(np.array(owners, np.int64), lengths)


def _directions() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7)
    return draw.integers(0, WIDTH, (ROWS, _PARTS)), draw.choice([-1, 1], (ROWS, _PARTS))


def learn_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The vector table, from every text of a corpus.

    Each task sends at most one row of sums for each row of the table. The sums are whole
    numbers, so the table doesn't depend on how texts are spread over tasks. Rows have the
    corpus mean taken off and length 1; those no word falls on are zero.
    """
    sums = [f"v{k}" for k in range(WIDTH)]

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        where, sign = _directions()
        table, seen, rows = np.zeros(ROWS * WIDTH), np.zeros(ROWS, np.int64), _Rows()
        for batch in batches:
            for words, owner in _words(batch["text"].tolist(), rows):
                seen += np.bincount(words, minlength=ROWS)
                for step in range(1, _REACH + 1):
                    same = owner[step:] == owner[:-step]
                    left, right = words[:-step][same], words[step:][same]
                    for a, b in ((left, right), (right, left)):
                        for k in range(_PARTS):
                            table += np.bincount(a * WIDTH + where[b, k], sign[b, k], ROWS * WIDTH)
        used = np.flatnonzero(seen)
        found = pd.DataFrame(table.reshape(ROWS, WIDTH)[used].astype(np.int64), columns=sums)
        found.insert(0, "n", seen[used])
        found.insert(0, "row", used)
        yield found

    schema = ", ".join(f"{c} long" for c in ("row", "n", *sums))
    parts = docs.select(F.col(text).alias("text")).mapInPandas(summed, schema)
    merged = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n", *sums)]).toPandas()
    table = np.zeros((ROWS, WIDTH))
    if len(merged):
        n = merged["n"].to_numpy(np.float64)[:, None]
        around = merged[sums].to_numpy(np.float64)
        around = around / n - around.sum(0) / n.sum()
        table[merged["row"]] = around / np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-9)
    return table.astype(np.float32)


def with_pooled(docs: DataFrame, vectors: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``pooled``: mean and spread of a text's word vectors, how alike those of
    neighbouring words are, and the log of its length.

    A null text, or one without words, gives zeros.
    """

    @F.pandas_udf("array<float>")
    def pooled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = _Rows()
        for texts in batches:
            sums, squares, counts = np.zeros((len(texts), WIDTH)), np.zeros((len(texts), WIDTH)), np.zeros(len(texts))
            alike = np.zeros(len(texts))
            for words, owner in _words(texts.tolist(), rows):
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                if len(starts):
                    found = vectors[words]
                    sums[owner[starts]] += np.add.reduceat(found, starts)
                    squares[owner[starts]] += np.add.reduceat(found * found, starts)
                    counts += np.bincount(owner, minlength=len(texts))
                    cosines = np.einsum("ij,ij->i", found[1:], found[:-1]) * (owner[1:] == owner[:-1])
                    alike += np.bincount(owner[1:], cosines, len(texts))
            n = np.maximum(counts, 1)[:, None]
            mean = sums / n
            spread = np.sqrt(np.maximum(squares / n - mean * mean, 0))
            yield pd.Series(list(np.hstack([mean, spread, alike[:, None] / n, np.log1p(counts)[:, None]]).astype(np.float32)))

    return docs.withColumn("pooled", pooled(F.col(text)))


@dataclass(frozen=True)
class Network:
    """Scaling of the inputs, weights of two layers, and the temperature of the scores."""

    middle: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        return np.tanh((pooled - self.middle) / self.scale @ first + first_bias) @ second + second_bias

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(pooled) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _trained(x: np.ndarray, y: np.ndarray, hidden: int, passes: int, decay: float) -> Network:
    """Minimise the log loss by Adam over small batches, with a fixed seed."""
    draw = np.random.default_rng(11)
    middle, scale = x.mean(0), x.std(0) + 1e-3
    z = (x - middle) / scale
    weights = [draw.normal(0, z.shape[1] ** -0.5, (z.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        order = draw.permutation(len(z))
        for lo in range(0, len(z), 128):
            at = order[lo : lo + 128]
            inner = np.tanh(z[at] @ weights[0] + weights[1])
            off = (_sigmoid(inner @ weights[2] + weights[3]) - y[at]) / len(at)
            back = off[:, None] * weights[2] * (1 - inner * inner)
            slopes = [z[at].T @ back + decay * weights[0], back.sum(0), inner.T @ off + decay * weights[2], off.sum(keepdims=True)]
            step += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Network(middle, scale, (weights[0], weights[1], weights[2], float(weights[3][0])))


def learn_quality(
    labelled: DataFrame, label: str = "quality", most_documents: int = 20_000, hidden: int = 24, passes: int = 60,
    decay: float = 1e-3,
) -> Network:
    """Fit the network to rows with ``pooled`` and a label of 0 or 1.

    At most about ``most_documents`` rows are used, drawn at random with a fixed seed; rows
    without a label are left out. A fifth of them sets the temperature: the one at which
    its log loss is least. With no labels every text scores 0.5.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select("pooled", F.col(label).cast("double").alias("y"))
    share = min(1.0, most_documents / max(rows.count(), 1))
    drawn = rows.where(F.rand(5) < share).toPandas() if share < 1 else rows.toPandas()
    if drawn.empty:
        width = 2 * WIDTH + 2
        return Network(np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), 0.0))
    x, y = np.stack(drawn["pooled"]).astype(np.float64), drawn["y"].to_numpy()
    # In an order of their own, as rows arrive in any.
    order = np.lexsort([*x.T[:4], y])
    x, y = x[order], y[order]
    apart = np.arange(len(y)) % 5 == 4
    fitted = _trained(x[~apart], y[~apart], hidden, passes, decay)
    if apart.any():
        logits = fitted.logits(x[apart])
        tried = np.geomspace(0.25, 8, 61)
        # log(1 + exp(-margin)), where the margin is positive if the sign is right.
        loss = [np.logaddexp(0, -(2 * y[apart] - 1) * logits / t).mean() for t in tried]
        return Network(fitted.middle, fitted.scale, fitted.weights, float(tried[int(np.argmin(loss))]))
    return fitted


def with_quality(pooled: DataFrame, model: Network) -> DataFrame:
    """Replace ``pooled`` by ``score``, the chance from 0 to 1 that a text is of quality."""

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows).astype(np.float64)) if len(rows) else [], dtype=np.float64)

    return pooled.withColumn("score", scored("pooled")).drop("pooled")

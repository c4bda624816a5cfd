"""Personal data in texts, by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. People also
write such data in ways no pattern expects: a phone number without its country code, two
card numbers in a row. A random field over each text's candidate words labels those. Words
next to each other share a potential, and so do distant words that repeat or hold the
same digits, so that evidence for one mention carries over to the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import SPANS

KINDS = ("email", "ip", "card", "phone")
_LABELS = len(KINDS) + 1  # 0 is none of them

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: A candidate word: a run of the characters that the four kinds use, with a digit or an @.
_WORD = re.compile(r"(?<![A-Za-z0-9._%+@()-])[A-Za-z._%+()-]*+[0-9@][A-Za-z0-9._%+@()-]*+")
#: A word needs this probability of its label to be added.
CERTAIN = 0.9
#: Messages have settled when none changes by more than this. From round ``_PATIENCE`` on they
#: change less and less, so that loops which would swing for ever settle too.
_SETTLED = 1e-3
_PATIENCE = 50
#: Digits of the shortest phone number without its country code.
_LEAST_PHONE = 7


def _luhn(digits: str) -> bool:
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _small(part: str) -> bool:
    """Whether a part of an address, without leading zeros, is at most 255."""
    return len(part) < 4 and int(part or 0) < 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ ends at most one local part, which reaches back to the last match at most."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _fixed(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of every pattern match, by kind, then start."""
    found = [(0, *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(_small(p.lstrip("0")) for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[ -]", "", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


@dataclass
class Words:
    """Candidate words of several texts, and the edges between them."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    label: np.ndarray
    edges: np.ndarray  # from, to, and 1 for a skip edge


def _shape(word: str) -> int:
    """What a word looks like, as bits. None of them needs the word's neighbours."""
    digits = "".join(_DIGIT.findall(word))
    n, letters = len(digits), any(map(str.isalpha, word))
    core = word.strip(".-_%+()")
    bits = (
        n < 3, 3 <= n < 5, 5 <= n < 8, 8 <= n < 16, 16 <= n < 20, n >= 20, letters, "@" in word, "-" in word,
        "(" in word, "+" in word, core.count(".") == 3, "." in core, 16 <= n < 20 and not letters and _luhn(digits),
    )
    return sum(1 << i for i, b in enumerate(bits) if b)


_FEATURES = 15  # the bits of a shape, and one that is always set


def _words(texts: list[str], fixed: list[list[tuple[int, int, int]]]) -> Words:
    """A repeated word is tied to its first occurrence, so that edges stay as few as words and
    what is known of one occurrence reaches every other in two steps."""
    rows, edges = [], []
    for number, (text, spans) in enumerate(zip(texts, fixed)):
        if not (_DIGIT.search(text) or "@" in text):
            continue
        spans = sorted((start, end, kind) for kind, start, end in spans)
        first: dict[str, int] = {}
        before, i = -2, 0
        for m in _WORD.finditer(text):
            start, end = m.span()
            while i < len(spans) and spans[i][1] <= start:
                i += 1
            kind = next((k for s, e, k in spans[i : i + 4] if s < end and e > start), None)
            at = len(rows)
            if before == start - 1:
                edges.append((at - 1, at, 0))
            digits = "".join(_DIGIT.findall(m[0]))
            key = digits if len(digits) >= 4 else m[0].lower().strip(".-_%+()")
            if first.setdefault(key, at) != at:
                edges.append((first[key], at, 1))
            rows.append((number, start, end, _shape(m[0]), 0 if kind is None else kind + 1))
            before = end
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return Words(*columns, np.array(edges, np.int64).reshape(-1, 3))


@dataclass(frozen=True)
class Field:
    """Log potentials: of shapes per label, and of label pairs for both kinds of edge."""

    shapes: np.ndarray
    pairs: np.ndarray

    def own(self, shape: np.ndarray) -> np.ndarray:
        return _unpacked(shape) @ self.shapes

    def marginals(self, words: Words) -> np.ndarray:
        """Label probabilities of every word, by loopy belief propagation.

        A word in a pattern match keeps the match's label. All texts of a batch exchange
        their messages at once.
        """
        own = self.own(words.shape)
        known = words.label > 0
        own[known] = -1e3
        own[known, words.label[known]] = 0
        a, b, skip = words.edges.T
        source, target = np.append(a, b), np.append(b, a)
        potential = np.concatenate([self.pairs[skip], self.pairs[skip].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(a))
        messages = np.zeros((len(source), _LABELS))
        change, step = float(len(source) > 0), 0.5
        for turn in count():
            if change <= _SETTLED:
                break
            if turn > _PATIENCE:
                step *= 0.9
            gathered = own.copy()
            np.add.at(gathered, target, messages)
            sent = (gathered[source] - messages[back])[:, :, None] + potential
            top = sent.max(1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
            # Part of each old message stays, which keeps loops from swinging.
            moves = step * (new - new.max(1, keepdims=True) - messages)
            messages, change = messages + moves, np.abs(moves).max()
        belief = own
        np.add.at(belief, target, messages)
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


def _unpacked(shape: np.ndarray) -> np.ndarray:
    bits = (shape[:, None] >> np.arange(_FEATURES - 1)) & 1
    return np.concatenate([bits, np.ones((len(shape), 1), np.int64)], axis=1).astype(float)


def learn(docs: DataFrame, text: str = "text", most_documents: int = 20_000) -> Field:
    """Train the field on what the patterns find in a bounded sample.

    About ``most_documents`` texts are read, drawn at random with a fixed seed. Each kind of
    potential is trained by itself: shapes by logistic regression, pairs by how much more
    often two labels meet on an edge than by chance. Only counts of shapes and label pairs
    reach the Spark driver. Without any candidate word nothing is ever added.
    """
    documents = docs.count()
    chosen = docs.select(F.col(text).alias("text")).where(F.rand(31) < most_documents / max(documents, 1))

    def observed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            words = _words(texts, [_fixed(t) for t in texts])
            a, b, skip = words.edges.T
            shapes = pd.DataFrame({"what": 2, "a": words.shape, "b": words.label})
            pairs = pd.DataFrame({"what": skip, "a": words.label[a], "b": words.label[b]})
            yield pd.concat([shapes, pairs])

    rows = chosen.mapInPandas(observed, "what long, a long, b long").groupBy("what", "a", "b").count().toPandas()
    pairs = np.full((2, _LABELS, _LABELS), 0.5)
    for what, a, b, n in rows[rows["what"] < 2].itertuples(index=False):
        pairs[what, a, b] += n / 2
        pairs[what, b, a] += n / 2
    pairs /= pairs.sum((1, 2), keepdims=True)
    alone = pairs.sum(2)
    potentials = np.log(pairs / (alone[:, :, None] * alone[:, None, :]))
    seen = rows[rows["what"] == 2].sort_values(["a", "b"])
    weights = np.zeros((_FEATURES, _LABELS))
    if seen.empty:
        weights[-1, 0] = 10
        return Field(weights, np.zeros_like(potentials))
    x, y = _unpacked(seen["a"].to_numpy()), np.eye(_LABELS)[seen["b"]]
    n = seen["count"].to_numpy(float)[:, None] / seen["count"].sum()
    speed = np.zeros_like(weights)
    for _ in range(1500):
        scores = x @ weights
        p = np.exp(scores - scores.max(1, keepdims=True))
        speed = 0.9 * speed + x.T @ (n * (y - p / p.sum(1, keepdims=True))) - 1e-4 * weights
        weights = weights + 0.5 * speed
    return Field(weights, potentials)


def _added(texts: list[str], words: Words, field: Field) -> Iterator[tuple[int, int, int, int]]:
    """``(text number, kind number, start, end)`` of words that the field is certain of,
    neighbours with one label joined."""
    if not len(words.text) or (words.label > 0).all():
        return
    chance = field.marginals(words)
    best = chance[:, 1:].argmax(1)
    sure = (words.label == 0) & (chance[np.arange(len(best)), best + 1] >= CERTAIN)
    joined = {(a, b) for a, b, skip in words.edges.tolist() if not skip}
    held = None
    for i in np.flatnonzero(sure).tolist():
        text, start, end, kind = (int(v) for v in (words.text[i], words.start[i], words.end[i], best[i]))
        # Only parts of phone numbers stand in several words.
        if held and kind == 3 and held[1] == 3 and (i - 1, i) in joined and sure[i - 1] and best[i - 1] == 3:
            held = (*held[:3], end)
            continue
        if held:
            yield held
        held = (text, kind, start, end)
    if held:
        yield held


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    while end > start and text[end - 1] in ".-_%+(":
        end -= 1
    while start < end and text[start] in ".-_%)":
        start += 1
    return start, end


def with_personal_data(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """Add ``personal_data``, the spans of personal data in a text by kind, then start; a
    column of this name is replaced. A null text has none.

    Pattern matches are always listed, those of different kinds may overlap. What the
    random field finds besides is listed as ``added`` and touches no pattern match.
    """

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        texts = [t or "" for t in texts]
        fixed = [_fixed(t) for t in texts]
        rows = [[(k, s, e, False) for k, s, e in own] for own in fixed]
        for number, kind, start, end in _added(texts, _words(texts, fixed), field):
            start, end = _trimmed(texts[number], start, end)
            if kind == 3 and len(_DIGIT.findall(texts[number], start, end)) < _LEAST_PHONE:
                continue
            rows[number].append((kind, start, end, True))
        return pd.Series(
            [[{"kind": KINDS[k], "start": s, "end": e, "added": a} for k, s, e, a in sorted(own)] for own in rows],
            dtype=object,
        )

    return docs.withColumn("personal_data", found(F.col(text)))

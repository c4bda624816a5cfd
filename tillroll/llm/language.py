"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of slots serves all languages: bit ``l`` of a slot says that some n-gram
of language ``l`` hashed there, so the AND of an n-gram's slots gives, in one look-up,
every language that contains it. A text's score for a language is the share of its
n-grams found there, corrected for the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: Lengths of the n-grams, in characters; a word's edges count as a space.
SIZES = (3, 4)
#: Slots that each n-gram sets.
PROBES = 2
#: Characters handled at once, which bounds a task's memory for texts of any length.
SPAN = 1 << 17

_SPACE = np.uint32(32)
#: The eight bits of every byte.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[i, b]`` holds languages ``8 * b`` to ``8 * b + 7`` as bits."""

    languages: tuple[str, ...]
    slots: np.ndarray

    def false_rate(self) -> np.ndarray:
        """Per language, the chance that an n-gram it lacks is found."""
        filled = np.unpackbits(self.slots, axis=1, bitorder="little").mean(0)
        return filled[: len(self.languages)] ** PROBES


def _letters_only(text: str) -> np.ndarray:
    """Code points of a text, with every character that is no letter as a space."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kept = np.zeros(0x110000, np.bool_)
    kept[codes] = True
    present = np.flatnonzero(kept)
    kept[present] = [chr(c).isalpha() for c in present]
    return np.where(kept[codes], codes, _SPACE)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _ngrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of all n-grams that have a letter second.

    The second character decides, so that an n-gram starts in a word or just before it.
    """
    wide = codes.astype(np.uint64)
    hashes, starts = [], []
    for n in SIZES:
        count = max(len(codes) - n + 1, 0)
        h = np.full(count, n, np.uint64)
        for k in range(n):
            h *= np.uint64(0x100000001B3)
            h += wide[k : k + count]
        at = np.flatnonzero(codes[1 : count + 1] != _SPACE)
        hashes.append(_mixed(h[at]))
        starts.append(at)
    return np.concatenate(hashes), np.concatenate(starts)


def _slots_of(hashes: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    for k in range(PROBES):
        yield (hashes >> np.uint64(24 * k)).astype(np.int64) & (slots - 1)


def _spans(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of several texts at a time, with the text number of each position.

    Each text stands between spaces. One longer than ``SPAN`` comes in several parts.
    """
    parts, owners, held = [], [], 0
    for i, text in enumerate(texts):
        for lo in range(0, max(len(text), 1), SPAN):
            parts.append(f" {text[lo : lo + SPAN].lower()} ")
            owners.append(i)
            held += len(parts[-1])
            if held >= SPAN:
                yield _letters_only("".join(parts)), np.repeat(owners, [len(p) for p in parts])
                parts, owners, held = [], [], 0
    if parts:
        yield _letters_only("".join(parts)), np.repeat(owners, [len(p) for p in parts])


def _score(texts: list[str], model: LanguageFilter, false: np.ndarray) -> tuple[list[str], np.ndarray]:
    found = np.zeros((8 * model.slots.shape[1], len(texts)))
    total = np.zeros(len(texts))
    for codes, owner in _spans(texts):
        hashes, starts = _ngrams(codes)
        at = owner[starts]
        total += np.bincount(at, minlength=len(texts))
        first, numbers = at.min(initial=0), at.max(initial=0) - at.min(initial=0) + 1
        slots = list(_slots_of(hashes, len(model.slots)))
        for b in range(model.slots.shape[1]):
            column = model.slots[:, b]
            masks = np.bitwise_and.reduce([column[slot] for slot in slots])
            # How often each text met each combination of eight languages.
            seen = np.bincount((at - first) * 256 + masks, minlength=numbers * 256).reshape(-1, 256)
            found[8 * b : 8 * b + 8, first : first + numbers] += (seen @ _BITS).T
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    share = found[: len(model.languages)] / np.maximum(total, 1)
    share = np.clip((share - false[:, None]) / np.maximum(1 - false[:, None], 1e-9), 0, 1)
    best = share.argmax(0)
    names = [model.languages[b] if n else UNDETERMINED for b, n in zip(best, total)]
    return names, np.where(total > 0, share.max(0), 0.0)


def learn(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    most_documents: int = 4000,
    least_share: float = 0.01,
    slots: int = 1 << 18,
) -> LanguageFilter:
    """Learn which languages contain which n-grams from labelled texts.

    About ``most_documents`` texts of each language at most are read, chosen at random
    with a fixed seed; rarer languages are read in full. A language contains an n-gram if
    at least ``least_share`` of its texts do, and if they do so at least half as often
    as those of any other language; a stray foreign word thus adds nothing. Rows with a
    null text or language are left out. Without any usable row the filter is empty and
    every text is undetermined. ``slots`` is a power of two.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l")).where("t IS NOT NULL AND l IS NOT NULL")
    counts = labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("l")).agg(F.count("*").alias("n"))
    sizes = {r["l"]: r["n"] for r in counts.collect()}
    if not sizes:
        return LanguageFilter((), np.zeros((slots, 1), np.uint8))
    part = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, most_documents / n))])
    chosen = rows.where(F.rand(17) < part[F.col("l")])

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, own in batch.groupby("l"):
                seen = [np.unique(_ngrams(c)[0]) for t in own["t"] for c, _ in _spans([t])]
                h, n = np.unique(np.concatenate(seen), return_counts=True)
                yield pd.DataFrame({"l": language, "h": h.view(np.int64), "n": n, "of": 0})
                yield pd.DataFrame({"l": [language], "h": [0], "n": [0], "of": [len(own)]})

    counted = chosen.mapInPandas(grams, "l string, h long, n long, of long")
    read = {r["l"]: r["k"] for r in counted.groupBy("l").agg(F.sum("of").alias("k")).collect()}
    languages = tuple(sorted(k for k, n in read.items() if n))
    of = F.create_map(*[F.lit(x) for k in languages for x in (k, float(read[k]))])
    shares = (
        counted.where("n > 0").groupBy("l", "h").agg(F.sum("n").alias("n"))
        .withColumn("share", F.col("n") / of[F.col("l")])
        .where(F.col("share") >= least_share)
        .groupBy("h").agg(F.collect_list(F.struct("share", "l")).alias("by"))
        .withColumn("most", F.array_max("by.share"))
        .select("h", F.expr("transform(filter(by, x -> x.share >= 0.5 * most), x -> x.l)").alias("ls"))
    )
    table = np.zeros((slots, -(-len(languages) // 8)), np.uint8)
    found = shares.toPandas()
    hashes = found["h"].to_numpy(np.int64).view(np.uint64)
    for i, language in enumerate(languages):
        own = hashes[[language in ls for ls in found["ls"]]]
        for slot in _slots_of(own, slots):
            table[slot, i // 8] |= np.uint8(1 << i % 8)
    return LanguageFilter(languages, table)


def predict(text: Column, model: LanguageFilter) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    A null text, or one without a letter, is ``und`` with score 0. Equal scores go to
    the language first in alphabetical order.
    """
    false = model.false_rate()

    @F.pandas_udf("lang_pred string, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        names, score = _score([t or "" for t in texts], model, false)
        return pd.DataFrame({"lang_pred": names, "score": score})

    # A filter on the result would otherwise be pushed down and score every text twice.
    return scored.asNondeterministic()(text)


def with_language(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """The rows with ``lang_pred`` and ``score``; columns of these names are replaced."""
    return (
        docs.withColumn("_tillroll_found_language", predict(F.col(text), model))
        .withColumns({c: F.col("_tillroll_found_language")[c] for c in ("lang_pred", "score")})
        .drop("_tillroll_found_language")
    )

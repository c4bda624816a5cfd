"""Spelling variants: each word's commoner neighbour at one edit, over a whole corpus.

The vocabulary is sorted and cut into shards. A word scans the part of the list that shares
its first characters. The edit matrix of the word before is kept up to the prefix that two
neighbours in the list share, and only three diagonals of it are held, as one edit reaches
no further. Where a prefix is already two edits away, all words with that prefix are skipped.

An edit in the first half of a word changes where it is sorted. So the list also holds every
word backwards: one edit leaves either the first or the last half of two words alike.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

#: A run of letters, accented Latin ones included.
LETTERS = "[A-Za-zÀ-ÿ]+"
_RUN = re.compile(LETTERS)
#: Distinct words that a task counts before it hands them on.
_HELD = 500_000
#: Words of the sorted list in a shard, and of these how many are drawn to place its bounds.
SHARD = 8192
_DRAWN = 16
#: Cells of kept edit matrices at once, which bounds a task's memory.
_CELLS = 1 << 22


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words long and common enough.

    A word is a longest run of letters up to U+00FF, with A to Z in lower case and other
    letters as they are. Null and empty texts hold none; repeated rows count each time.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()

        def flushed() -> pd.DataFrame:
            long = [(w, n) for w, n in seen.items() if len(w) >= least_length]
            seen.clear()
            return pd.DataFrame(long, columns=["word", "n"])

        for batch in batches:
            for value in batch["text"]:
                if value:
                    # Lower-casing bytes leaves all but ASCII letters alone.
                    seen.update(_RUN.findall(value.encode().lower().decode()))
                    if len(seen) > _HELD:
                        yield flushed()
        yield flushed()

    found = docs.select(F.col(text).alias("text")).mapInPandas(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class SortedWords:
    """A sorted list of words, with how much each shares with the one before."""

    def __init__(self, words: list[str]):
        self.words = words
        self.codes, self.starts, self.lengths = _codes(words)
        n = len(words)
        # The characters that each word shares with the one before it; none at the ends.
        self.shared = np.zeros(n + 1, np.int32)
        alike = np.arange(1, n)
        while len(alike):
            at = self.shared[alike]
            here = self.codes[self.starts[alike] + at]
            alike = alike[(here == self.codes[self.starts[alike - 1] + at]) & (here != 0)]
            self.shared[alike] += 1
        self.shared[n] = -1
        # The next word that shares less with the one before it.
        self.less = np.full(n + 1, n, np.int32)
        waiting: list[int] = []
        for i, share in enumerate(self.shared.tolist()):
            while waiting and self.shared[waiting[-1]] > share:
                self.less[waiting.pop()] = i
            waiting.append(i)

    def one_edit_away(self, words: list[str], same: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions in ``words`` and in the list whose words are one edit apart.

        Only list words that share the first ``same[i]`` characters of ``words[i]`` count.
        """
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        found, lo = [], 0
        while lo < len(order):
            hi = lo + 1
            while hi < len(order) and (hi + 1 - lo) * (len(words[order[hi]]) + 3) * 3 <= _CELLS:
                hi += 1
            chunk = order[lo:hi]
            q, v = self._scan([words[i] for i in chunk], np.array([same[i] for i in chunk], np.int32))
            found.append((np.array(chunk)[q], v))
            lo = hi
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(side) for side in zip(*found))

    def _scan(self, words: list[str], same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes, starts, lengths = _codes(words)
        n = len(self.words)
        # rows[i, d] holds the edits between the first d characters of the list word and the
        # first d - 1, d and d + 1 of word i, as far as the last list word it met is valid.
        rows = np.full((len(words), lengths.max() + 3, 3), 2, np.int8)
        rows[np.arange(len(words)), same] = (1, 0, 1)
        valid = same.copy()
        at = np.array([bisect_left(self.words, w[:s]) for w, s in zip(words, same)], np.int64)
        alive = np.array([p < n and self.words[p].startswith(w[:s]) for p, w, s in zip(at, words, same)], bool)
        active = np.flatnonzero(alive)
        pairs = []
        while len(active):
            here = at[active]
            depth = valid[active].astype(np.int64)
            far = np.full(len(active), 1 << 30)
            open_ = np.flatnonzero(depth < self.lengths[here])
            while len(open_):
                i, d = active[open_], depth[open_]
                letter = self.codes[self.starts[here[open_]] + d]
                before = rows[i, d]
                own = starts[i] + d
                left = np.minimum(before[:, 0] + (letter != codes[own - 1]), before[:, 1] + 1)
                middle = np.minimum(before[:, 1] + (letter != codes[own]), np.minimum(before[:, 2], left) + 1)
                right = np.minimum(before[:, 2] + (letter != codes[own + 1]), middle + 1)
                now = np.minimum(np.stack([left, middle, right], 1), 2)
                rows[i, d + 1] = now
                depth[open_] = d + 1
                dead = now.min(1) > 1
                far[open_[dead]] = d[dead] + 1
                open_ = open_[~dead & (d + 1 < self.lengths[here[open_]])]
            ended = np.flatnonzero((far == 1 << 30) & (np.abs(self.lengths[here] - lengths[active]) <= 1))
            i, v = active[ended], here[ended]
            hit = rows[i, self.lengths[v], lengths[i] - self.lengths[v] + 1] == 1
            pairs.append((i[hit], v[hit]))
            # On to the next word that lacks the prefix found to be too far away.
            following = here + 1
            skipped = np.flatnonzero(self.shared[following] >= far)
            while len(skipped):
                following[skipped] = self.less[following[skipped]]
                skipped = skipped[self.shared[following[skipped]] >= far[skipped]]
            share = self.shared[following]
            at[active], valid[active] = following, share
            active = active[(following < n) & (share >= same[active])]
        return tuple(np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words with zeros around each, starts and lengths."""
    joined = np.frombuffer(("\0" + "\0\0".join(words) + "\0\0\0").encode("utf-32-le"), np.uint32)
    lengths = np.array([len(w) for w in words], np.int64)
    return joined, np.cumsum(lengths + 2) - lengths - 1, lengths


def _fixed(word: str) -> int:
    """Characters at either end that one edit in the other half leaves alone."""
    return max(len(word) - 1, 0) // 2


def _bounds(entries: DataFrame) -> list[str]:
    """First entry of every shard but the first, from a drawn share of the list.

    Some ``_DRAWN`` entries a shard reach the driver, one for each 512 in the list.
    """
    drawn = entries.where(F.pmod(F.xxhash64("entry"), F.lit(SHARD // _DRAWN)) == 0)
    return sorted(r["entry"] for r in drawn.collect())[_DRAWN::_DRAWN]


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form`` and ``form_n`` for a table of words and counts.

    Two words are near if one inserted, deleted or replaced character separates them.
    ``form`` is the commonest near word, the first in code-point order among equals, if it is
    at least twice as common; otherwise it and its count ``form_n`` are null. Words are
    distinct, not null, and of two characters or more.

    A word goes to the shards where words with its first (or last) characters lie, usually
    one. Each returns a count and its best match, so that a word with very many neighbours
    costs no more rows.
    """
    counts = stored(counts.select("word", "n"), "vocabulary")
    # ">" starts the entries that read forwards, "<" those that read backwards.
    entries = counts.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("entry"))
    bounds = _bounds(entries)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                for entry in (f">{word}", f"<{word[::-1]}"):
                    prefix = entry[: 1 + _fixed(word)]
                    own = bisect_right(bounds, entry)
                    first, last = bisect_left(bounds, prefix), bisect_right(bounds, prefix + "\U0010ffff")
                    rows += [(shard, entry, n, shard == own) for shard in range(first, last + 1)]
            yield pd.DataFrame(rows, columns=["shard", "entry", "n", "listed"])

    def matched(shard: pd.DataFrame) -> pd.DataFrame:
        listed = shard[shard["listed"]].sort_values("entry")
        entries, sizes = shard["entry"].tolist(), listed["n"].to_numpy()
        words = listed["entry"].tolist()
        q, v = SortedWords(words).one_edit_away(entries, [1 + _fixed(e[1:]) for e in entries])
        rows = []
        for i, j in zip(q.tolist(), v.tolist()):
            a, b = entries[i], words[j]
            half = (min(len(a), len(b)) - 1) // 2
            # Pairs that share the whole first half are found forwards, all others backwards.
            if a[0] == ">":
                if a[1 : 1 + half] == b[1 : 1 + half]:
                    rows.append((a[1:], -sizes[j], b[1:]))
            elif a[len(a) - half :] != b[len(b) - half :]:
                rows.append((a[:0:-1], -sizes[j], b[:0:-1]))
        found = pd.DataFrame(rows, columns=["word", "less_n", "form"]).sort_values(["word", "less_n", "form"])
        best = found.drop_duplicates("word")
        return best.assign(n_near=best["word"].map(found.groupby("word").size()))

    spread = counts.mapInPandas(dealt, "shard int, entry string, n long, listed boolean")
    near = spread.groupBy("shard").applyInPandas(matched, "word string, less_n long, form string, n_near long")
    # A word without neighbours takes part too, so that no join is needed.
    alone = counts.select("word", "n", F.lit(None).cast("long").alias("less_n"), F.lit(None).cast("string").alias("form"), F.lit(0).cast("long").alias("n_near"))
    best = (
        near.withColumn("n", F.lit(None).cast("long")).unionByName(alone).groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
             F.min(F.when(F.col("form").isNotNull(), F.struct("less_n", "form"))).alias("best"))
    )
    commoner = -F.col("best.less_n") >= 2 * F.col("n")
    return best.select(
        "word", "n", "n_near", F.when(commoner, F.col("best.form")).alias("form"),
        F.when(commoner, -F.col("best.less_n")).alias("form_n"),
    )


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where following ``form`` from word to word ends; the word itself without one.

    A form is at least twice as common as its word, so chains end. Each round doubles the
    steps taken, so a chain of 30 takes five.
    """
    words = stored(words, "near-words")
    linked = words.where("form IS NOT NULL")
    steps = linked.select("word", F.col("form").alias("root"))
    while True:
        steps = stored(steps, "spelling-steps")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = steps.join(onward, "root", "left")
        if longer.where("_next IS NOT NULL").isEmpty():
            break
        steps = longer.select("word", F.coalesce("_next", "root").alias("root"))
    rooted = linked.join(steps, "word")
    return rooted.unionByName(words.where("form IS NULL").withColumn("root", F.col("word")))


def variants(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Words of a corpus with their commoner spelling and the root it leads to.

    See :func:`word_counts`, :func:`near_words` and :func:`with_roots`. Columns other than
    the text are not read; a table without words gives an empty result.
    """
    return with_roots(near_words(word_counts(docs, text, least_length, least_count)))

"""Secret scanning with fixed patterns and learned credential formats.

Patterns find assignments of secrets, access keys and long hexadecimal strings. From the
values they find, grammar inference learns what credentials look like: a prefix tree of
the values' character classes is folded into a small probabilistic automaton by merging
states whose futures are statistically compatible. Other long tokens are then scored
by how much likelier they are as a credential than as ordinary text. What is ordinary is
learned from the words and numbers around them, and from long tokens unlike any credential.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import SPANS
from tillroll.session import stored

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: What can be a credential that no pattern names: every long run.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Words and numbers too short to be a candidate.
_SHORT = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{1,15}(?![A-Za-z0-9+/_=-])")
#: Characters of the longest token that formats are learned from.
_LEARNED = 128
#: Log odds, before its format is seen, of a long token being ordinary: a thousand to one.
PRIOR = math.log(1000)
_FOLDS = 4

#: Character classes: digits, letters a to f and g to z in either case, and the rest.
_CLASSES = {c: k for k, chars in enumerate(
    ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
) for c in chars}
_OTHER = 5


def _fixed(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind number, end, value)`` of every pattern match, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def _unnamed(text: str, fixed: list[tuple[int, int, int, str]], kind: re.Pattern = _CANDIDATE) -> Iterator[re.Match]:
    """Tokens, long ones unless told otherwise, that touch no pattern match."""
    starts, ends, reach = [], [], 0
    for start, _, end, _ in fixed:
        reach = max(reach, end)
        starts.append(start)
        ends.append(reach)
    for m in kind.finditer(text):
        before = bisect_right(starts, m.end() - 1) - 1
        if before < 0 or ends[before] <= m.start():
            yield m


def _classes(value: str) -> list[int]:
    return [_CLASSES.get(c, _OTHER) for c in value]


class Automaton:
    """Probabilistic automaton over character classes, learned by state merging."""

    def __init__(self, values: dict[str, int], confidence: float = 0.05):
        self.next: list[dict[int, int]] = [{}]
        self.seen: list[int] = [0]
        self.ended: list[int] = [0]
        self.taken: list[Counter] = [Counter()]
        self._slack = math.sqrt(0.5 * math.log(2 / confidence))
        for value, n in sorted(values.items()):
            self._insert(_classes(value), n)
        self._fold()

    def _insert(self, classes: list[int], n: int) -> None:
        state = 0
        for c in classes:
            self.seen[state] += n
            self.taken[state][c] += n
            if c not in self.next[state]:
                self.next[state][c] = len(self.next)
                self.next.append({})
                self.seen.append(0)
                self.ended.append(0)
                self.taken.append(Counter())
            state = self.next[state][c]
        self.seen[state] += n
        self.ended[state] += n

    def _differs(self, a: int, of_a: int, b: int, of_b: int) -> bool:
        """Hoeffding test on two observed shares."""
        return abs(a / of_a - b / of_b) > self._slack * (of_a**-0.5 + of_b**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            of_a, of_b = self.seen[a], self.seen[b]
            if not of_a or not of_b:
                continue
            if self._differs(self.ended[a], of_a, self.ended[b], of_b):
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                if self._differs(self.taken[a][c], of_a, self.taken[b][c], of_b):
                    return False
                if c in self.next[a] and c in self.next[b]:
                    waiting.append((self.next[a][c], self.next[b][c]))
        return True

    def _merge(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton from ``into`` on."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            self.seen[into] += self.seen[state]
            self.ended[into] += self.ended[state]
            self.taken[into] += self.taken[state]
            for c, child in self.next[state].items():
                if c in self.next[into]:
                    waiting.append((self.next[into][c], child))
                else:
                    self.next[into][c] = child

    def _fold(self) -> None:
        settled, i = [0], 0
        while i < len(settled):
            for c in sorted(self.next[settled[i]]):
                child = self.next[settled[i]][c]
                if child in settled:
                    continue
                alike = next((s for s in settled if self._compatible(s, child)), None)
                if alike is None:
                    settled.append(child)
                else:
                    self.next[settled[i]][c] = alike
                    self._merge(alike, child)
            i += 1
            if i == len(settled):
                # A merge may have hung new branches below states seen earlier.
                known = set(settled)
                i = next((k for k, s in enumerate(settled) if set(self.next[s].values()) - known), i)

    def score(self, value: str) -> float:
        """Log-likelihood of a value, smoothed by one unseen class per state."""
        total, state = 0.0, 0
        for c in _classes(value):
            if state is None:
                total -= math.log(_OTHER + 2)
                continue
            total += math.log((self.taken[state][c] + 0.1) / (self.seen[state] + 0.1 * (_OTHER + 2)))
            state = self.next[state].get(c)
        if state is not None:
            total += math.log((self.ended[state] + 0.1) / (self.seen[state] + 0.1 * (_OTHER + 2)))
        return total


def _surprise(automaton: Automaton, value: str) -> float:
    """Mean negative log-likelihood of a value's characters and its end."""
    return -automaton.score(value) / (len(value) + 1)


def _most_surprise(values: dict[str, int]) -> float:
    """Surprise up to which a value has a format of ``values``.

    Each value is scored by an automaton that learned from the others. The limit is the
    highest surprise of those that are recognised, which a value is if it is likelier than
    a string of arbitrary classes; a format seen once is not.
    """
    ordered, limit = sorted(values), -math.inf
    for fold in range(_FOLDS):
        others = Automaton({v: values[v] for i, v in enumerate(ordered) if i % _FOLDS != fold})
        for value in ordered[fold::_FOLDS]:
            surprise = _surprise(others, value)
            if surprise < math.log(_OTHER + 2):
                limit = max(limit, surprise)
    return limit


class CredentialFormats:
    """An automaton for each kind of credential, and one for ordinary tokens.

    ``unnamed`` are long tokens outside pattern matches. Bare credentials are among them, so
    those that look like one next to the ``short`` words and numbers of the texts do not
    count as ordinary. Plain numbers also fit formats with few letters, so they look like a
    credential only if one of ``examples`` is a number of their length. Tokens are judged
    whole, and one longer than every example of a kind does not have its format.
    """

    def __init__(self, examples: dict[str, dict[str, int]], unnamed: dict[str, int], short: dict[str, int]):
        self.kinds = {k: (Automaton(v), _most_surprise(v), max(map(len, v))) for k, v in examples.items() if v}
        self._numbers = {len(v) for values in examples.values() for v in values if v.isdecimal()}
        self.ordinary = Automaton(short)
        self.ordinary = Automaton(short | {v: n for v, n in unnamed.items() if self.kind(v, odds=0) is None})

    def kind(self, value: str, odds: float = PRIOR) -> str | None:
        """The likeliest kind of credential that a value has the format of, if any. Its log
        likelihood must exceed that of an ordinary token by ``odds``."""
        if value.isdecimal() and len(value) not in self._numbers:
            return None
        fitting = [
            (a.score(value), k) for k, (a, most, longest) in self.kinds.items()
            if len(value) <= longest and _surprise(a, value) <= most
        ]
        if not fitting:
            return None
        score, kind = max(fitting)
        return kind if score - self.ordinary.score(value) > odds else None


def learn(
    docs: DataFrame, text: str = "text", most_documents: int = 20_000, most_values: int = 400
) -> CredentialFormats:
    """Learn credential formats from what the patterns find in a bounded sample.

    About ``most_documents`` texts are read, drawn at random with a fixed seed, and up to
    ``most_values`` different values of each kind, and as many long and short tokens outside
    them, are kept; those of more than 128 characters are not. A format unlike any credential seen is left alone. A table without
    credentials gives formats that match nothing.
    """
    count = docs.count()
    chosen = docs.select(F.col(text).alias("text")).where(F.rand(29) < most_documents / max(count, 1))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch["text"].dropna():
                fixed = _fixed(t)
                rows += [(KINDS[k], v) for _, k, _, v in fixed]
                rows += [("long", m[0]) for m in _unnamed(t, fixed)]
                rows += [("short", v) for v in {m[0] for m in _unnamed(t, fixed, _SHORT)}]
            yield pd.DataFrame([(k, v) for k, v in rows if len(v) <= _LEARNED], columns=["kind", "value"])

    values = stored(chosen.mapInPandas(examples, "kind string, value string").distinct(), "credential-examples")
    found: dict[str, dict[str, int]] = {k: {} for k in (*KINDS, "long", "short")}
    for kind, kept in found.items():
        rows = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(most_values)
        kept.update({r["value"]: 1 for r in rows.collect()})
    unnamed, short = found.pop("long"), found.pop("short")
    return CredentialFormats(found, unnamed, short)


def _mask(text: str, spans: list[tuple[int, int, int, bool]], by: str) -> str:
    parts, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            parts += [text[at:start], by]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _scan(text: str, formats: CredentialFormats) -> list[tuple[int, int, int, bool]]:
    fixed = _fixed(text)
    spans = [(start, k, end, False) for start, k, end, _ in fixed]
    for m in _unnamed(text, fixed):
        kind = formats.kind(m[0])
        if kind is not None:
            spans.append((m.start(), KINDS.index(kind), m.end(), True))
    return sorted(spans)


def with_secrets(docs: DataFrame, formats: CredentialFormats, text: str = "text", by: str = "[secret]") -> DataFrame:
    """Add ``secrets``, the spans of all secrets in a text by start, then kind, and
    ``masked``, the text with each span or group of overlapping spans replaced by ``by``.
    Columns of these names are replaced.

    Pattern matches are always listed; those of different kinds may overlap. Tokens whose
    format alone gives them away are listed as ``added``, under the likeliest kind. A
    null text has no secrets and stays null.
    """

    @F.pandas_udf(f"secrets {SPANS}, masked string")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = _scan(t or "", formats)
            listed = [{"kind": KINDS[k], "start": s, "end": e, "added": a} for s, k, e, a in spans]
            rows.append((listed, _mask(t, spans, by) if spans else None))
        return pd.DataFrame(rows, columns=["secrets", "masked"])

    return (
        docs.withColumn("_tillroll_scanned", scanned(F.col(text)))
        .withColumns({
            "secrets": F.col("_tillroll_scanned.secrets"),
            "masked": F.coalesce("_tillroll_scanned.masked", F.col(text)),
        })
        .drop("_tillroll_scanned")
    )

"""Text quality rules whose thresholds follow the data.

Instead of one fixed cut-off per rule, quantile sketches of each measure are kept per
language and source. A document fails if a measure lies far outside the bulk of its
group. Sketches merge, so small groups lean on those of their whole language, and daily
sketches can be merged into longer periods without reading a text again.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WINDOW = 5

#: The measures, and for each the least distance from the group's middle half that
#: counts as far: a group of very even texts should not lose one for a trifle.
MEASURES = {"word_length": 1.0, "symbols_per_word": 0.1, "repeated_lines_per_word": 0.05}
#: Interquartile ranges beyond the quartiles at which a measure is far outside.
FENCE = 3.0
#: Documents with which a group's own quartiles weigh as much as its language's.
EVEN_DOCUMENTS = 200


def _measure(text: str) -> tuple[int, int, int, int, int]:
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    again = 0
    if "\n" in text:
        lines = Counter(text.split("\n"))
        again = sum(n - 1 for line, n in lines.items() if n > 1 and line.encode().split())
    windows = list(zip(*(words[i:] for i in range(_WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        starts = np.array([seen[w] > 1 for w in windows])
        covered = np.zeros(len(words), bool)
        for i in range(_WINDOW):
            covered[i : i + len(starts)] |= starts
        repeated = int(covered.sum())
    return len(words), chars, symbols, again, repeated


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what the rules look at, replacing columns of these names.

    ``n_words`` (split at ASCII white space), ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in runs of five that the text holds twice or more). All are
    0 for a null text.
    """

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure(t or "") for t in texts], columns=list(COUNTS))

    return (
        docs.withColumn("_tillroll_counts", counted(F.col(text)))
        .withColumns({c: F.col("_tillroll_counts")[c] for c in COUNTS})
        .drop("_tillroll_counts")
    )


def base_failed() -> Column:
    """Whether a text fails whatever its group: too short, or mostly repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    words = F.col("n_words")
    return {
        "word_length": F.try_divide("word_chars", words),
        "symbols_per_word": F.try_divide("n_symbols", words),
        "repeated_lines_per_word": F.try_divide("n_dup_lines", words),
    }


def limits(counted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Lowest and highest accepted value of each measure per language and source.

    Only documents that pass the fixed rules are sketched. The fewer a group has, the nearer
    its limits lie to those of its whole language. Null languages and sources are
    groups like others. One row per group, with its ``lang`` and ``source``.
    """
    texts = counted.where(~base_failed()).withColumns(_measures())
    own = texts.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    whole = own.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES]
    )
    groups = own.join(whole, F.col("lang").eqNullSafe(F.col("of_lang")))
    columns = []
    for m, least in MEASURES.items():
        own_weight = F.col("n") / (F.col("n") + EVEN_DOCUMENTS)
        low, high = (
            own_weight * F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
            + (1 - own_weight) * F.kll_sketch_get_quantile_double(F.col(f"all_{m}"), F.lit(q))
            for q in (0.25, 0.75)
        )
        far = F.greatest(FENCE * (high - low), F.lit(least))
        columns += [(low - far).alias(f"least_{m}"), (high + far).alias(f"most_{m}")]
    return groups.select("lang", "source", *columns)


def judged(counted: DataFrame, accepted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with counts, replacing such columns.

    A document is kept if it passes the fixed rules and each measure lies within the
    limits of its language and source; a group without limits has no further rule.
    """
    bounds = accepted.select([F.col(c).alias(f"_tillroll_{c}") for c in accepted.columns])
    same = counted[lang].eqNullSafe(F.col("_tillroll_lang")) & counted[source].eqNullSafe(F.col("_tillroll_source"))
    within = F.lit(True)
    for m, value in _measures().items():
        within &= F.coalesce(value.between(F.col(f"_tillroll_least_{m}"), F.col(f"_tillroll_most_{m}")), F.lit(True))
    found = counted.join(bounds, same, "left").withColumns({"base_failed": base_failed(), "kept": ~base_failed() & within})
    return found.drop("_tillroll_lang", "_tillroll_source", *[f"_tillroll_{e}_{m}" for e in ("least", "most") for m in MEASURES])

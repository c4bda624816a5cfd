"""SentencePiece encoding and decoding by a table of distinct marked words.

The model marks spaces, and none of its pieces holds a mark after another character. So
a text falls into marked words that are segmented independently: each task segments every
distinct one once and puts a text's ids together by looking up its words in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = "▁"
#: Spaces, and what follows up to the next space.
_MARKED = re.compile(" +[^ ]*")
#: Distinct marked words kept in each task; beyond it the table starts anew.
_REMEMBERED = 500_000
#: Characters whose new words are segmented in one call.
_AT_ONCE = 1 << 20


def _marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first mark and with spaces as marks."""
    if not text:
        return []
    text = text.replace(_MARK, " ")
    if text[0] == " " or "  " in text:
        return [w[1:] for w in _MARKED.findall(f" {text}")]
    return text.split(" ")


class MarkedWords:
    """Ids and decoded text of marked words, by a SentencePiece model that splits at marks."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        #: Ids of each word as the bytes of 32-bit integers, which join faster than lists.
        self._ids: dict[str, bytes] = {}
        self._texts: dict[str, str] = {}
        self._end = np.int32(self._model.eos_id()).tobytes()
        for i in range(self._model.get_piece_size()):
            if _MARK in self._model.id_to_piece(i).lstrip(_MARK):
                raise ValueError("this model has pieces that reach across a space")
        if self._model.decode(self._model.encode("  \n a")) != "  \n a":
            raise ValueError("this model changes white space before it splits")

    def _add(self, words: list[str]) -> None:
        # The model puts one mark before what it encodes, and drops it when it decodes.
        encoded = self._model.encode(words, num_threads=1)
        # It encodes an empty text as nothing, but a mark alone is a piece.
        encoded = [ids if word else [self._model.piece_to_id(_MARK)] for word, ids in zip(words, encoded)]
        self._ids.update(zip(words, (np.array(ids, np.int32).tobytes() for ids in encoded)))
        self._texts.update(zip(words, self._model.decode(encoded, num_threads=1)))

    def convert(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, str]]:
        """Ids of each text with the end id, and the text that they decode to."""
        first, held = 0, 0
        for i, text in enumerate(texts, 1):
            held += len(text)
            if held >= _AT_ONCE or i == len(texts):
                yield from self._convert([_marked_words(t) for t in texts[first:i]])
                first, held = i, 0

    def _convert(self, texts: list[list[str]]) -> Iterator[tuple[np.ndarray, str]]:
        if len(self._ids) > _REMEMBERED:
            self._ids.clear()
            self._texts.clear()
        new = {word for words in texts for word in words if word not in self._ids}
        if new:
            self._add(list(new))
        for words in texts:
            ids = b"".join(map(self._ids.__getitem__, words)) + self._end
            yield np.frombuffer(ids, np.int32), " ".join(map(self._texts.__getitem__, words))


def with_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the text's SentencePiece ids with an end id, and ``decoded``, the text
    that these ids stand for. Columns of these names are replaced; a null text counts as
    empty and has the end id alone.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    held: list[MarkedWords] = []

    @F.pandas_udf("ids array<int>, decoded string")
    def converted(texts: pd.Series) -> pd.DataFrame:
        if not held:
            held.append(MarkedWords(model))
        return pd.DataFrame(held[0].convert([t or "" for t in texts]), columns=["ids", "decoded"])

    def part(name: str) -> Column:
        return F.col("_tillroll_converted")[name]

    return (
        docs.withColumn("_tillroll_converted", converted(F.col(text)))
        .withColumns({"ids": part("ids"), "decoded": part("decoded")})
        .drop("_tillroll_converted")
    )

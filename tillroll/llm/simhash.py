"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in
their lower or in their upper half. Each half is therefore a table key: every
fingerprint looks up its own half and the halves one bit away, and the distance of
each match is checked in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import stored

#: Fingerprints per table key beyond which the key is refined by parts of the other half.
CROWDED = 2000


def _simhash(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < size:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        part = hashes[lo : lo + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a long.

    Words are split at ASCII white space after A-Z are lower-cased. A text with fewer
    words than a shingle is one shingle; a null text or one without words gets 0. A bit
    is set if it is set in more than half of the shingles' XXH64 values.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _around(value: str, bits: int) -> Column:
    """All values that differ from the named integral column in one bit."""
    return F.expr(f"transform(sequence(0, {bits - 1}), i -> {value} ^ shiftleft(1L, i))")


def _refined(rows: DataFrame, crowded: DataFrame | None, probing: bool) -> DataFrame:
    """Add ``sub``, a second key. It is 0 except under crowded keys.

    There the two fingerprints agree in one half but for a bit at most, so they differ
    by at most three bits in the other half and by at most one in one quarter: a row is
    listed under both quarters, and a probing row also under the quarters one bit away.
    """
    if crowded is None:
        return rows.withColumn("sub", F.lit(0).cast("long"))
    other = F.expr("CASE WHEN key < 4294967296 THEN shiftrightunsigned(fp, 32) ELSE fp & 4294967295L END")
    quarters = []
    for i, quarter in enumerate(("_other & 65535L", "shiftrightunsigned(_other, 16)")):
        near = F.concat(F.array(F.expr(quarter)), _around(f"({quarter})", 16)) if probing else F.array(F.expr(quarter))
        number = F.lit((i + 1) << 16)
        quarters.append(F.transform(near, lambda x: x + number))
    subs = F.when(F.col("_crowded"), F.concat(*quarters)).otherwise(F.array(F.lit(0).cast("long")))
    return (
        rows.join(crowded, "key", "left").withColumn("_other", other)
        .withColumn("sub", F.explode(subs)).drop("_other", "_crowded")
    )


def links(prints: DataFrame, max_distance: int = 3, crowded_beyond: int = CROWDED) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints at most ``max_distance`` (up to 3) bits apart.

    ``prints`` holds distinct fingerprints in a long column ``fp``. Every pair is found,
    some of them twice.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must lie between 0 and 3")
    halves = F.array(F.expr("fp & 4294967295L"), F.expr("shiftrightunsigned(fp, 32) + 4294967296L"))
    table = prints.select("fp", F.explode(halves).alias("key"))
    # Of two halves one bit apart, the one that lacks the bit looks up the other.
    missing = F.expr("filter(sequence(0, 31), i -> (shiftright(key, i) & 1L) = 0)")
    near = F.transform(missing, lambda i: F.struct(F.expr("key").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)).alias("key"), F.lit(True).alias("moved")))
    own = F.array(F.struct(F.col("key"), F.lit(False).alias("moved")))
    probes = table.select("fp", F.inline(F.concat(own, near)))
    sizes = table.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowded_beyond)
    crowded = stored(sizes.select("key", F.lit(True).alias("_crowded")), "crowded-keys")
    if crowded.isEmpty():
        crowded = None
    left, right = _refined(probes, crowded, True).alias("p"), _refined(table, crowded, False).alias("t")
    near_enough = F.bit_count(F.col("p.fp").bitwiseXOR(F.col("t.fp"))) <= max_distance
    once = F.col("p.moved") | (F.col("p.fp") < F.col("t.fp"))
    same = (F.col("p.key") == F.col("t.key")) & (F.col("p.sub") == F.col("t.sub"))
    return left.join(right, same & once & near_enough).select(F.col("p.fp").alias("a"), F.col("t.fp").alias("b"))


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. Equal fingerprints are compared once, however many rows share them. Rows
    without an id belong to components but never name one, so ``component_id`` is null
    only where no row of the component has an id. An empty table gives an empty result.
    """
    marked = docs.select(F.col(id).alias("id"), fingerprint(F.col(text), shingle_words).alias("fp"))
    return _grouped(stored(marked, "fingerprints"), max_distance).select(
        F.col("id").alias(id), F.col("fp").alias("fingerprint"), F.col("least").alias("component_id")
    )


def _grouped(rows: DataFrame, max_distance: int) -> DataFrame:
    """Add to rows with ``id`` and ``fp`` their component's ``root``, one of its fingerprints,
    and ``least``, its smallest id. Components that share an id differ in their root."""
    prints = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(links(prints.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    roots = stored(roots, "components")
    linked = prints.join(roots, "fp")
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    named = stored(linked.join(least, "root").select("fp", "root", "least"), "named-components")
    alone = prints.join(named, "fp", "left_anti").select("fp", F.col("fp").alias("root"), F.col("first").alias("least"))
    groups = stored(named.unionByName(alone), "groups")
    return rows.join(groups, "fp")


def keep_one(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the document with
    the smallest id stays, once. Rows without an id cannot name a component and stay.
    Different texts that share an id are judged each by itself."""
    marked = docs.select(F.col(id).alias("id"), fingerprint(F.col(text), shingle_words).alias("fp"))
    found = stored(_grouped(stored(marked, "fingerprints"), max_distance), "near-duplicates")
    gone = found.where("id != least").select(F.col("id").alias(id)).distinct()
    shared = found.where("id IS NOT NULL").groupBy(F.col("id").alias(id)).count().where("count > 1").select(id)
    shared = stored(shared, "shared-ids")
    if shared.isEmpty():
        return docs.join(gone, id, "left_anti")
    # Only rows with a shared id need their fingerprint again to be told apart.
    first = found.where("id = least").groupBy("root").agg(F.min(F.struct("id", "fp")).alias("row"))
    first = first.select(F.col("row.id").alias(id), F.col("row.fp").alias("_tillroll_fp"))
    apart = docs.join(shared, id, "left_semi").withColumn("_tillroll_fp", fingerprint(F.col(text), shingle_words))
    kept = apart.join(first, [id, "_tillroll_fp"], "left_semi").dropDuplicates([id, "_tillroll_fp"])
    return docs.join(gone.unionByName(shared), id, "left_anti").unionByName(kept.drop("_tillroll_fp"))

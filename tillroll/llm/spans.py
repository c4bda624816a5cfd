"""Marked stretches of a text: a kind, code-point offsets (end exclusive), and whether a
trained model added the stretch to those that fixed patterns find."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,added:boolean>>"


def listing(spans: Column, with_added: bool = True) -> Column:
    """``kind:start:end`` of each span in order, comma-joined; no span gives ''."""
    chosen = spans if with_added else F.filter(spans, lambda s: ~s["added"])
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str, with_added: bool = True) -> Column:
    wanted = F.filter(spans, lambda s: (s["kind"] == kind) & (F.lit(with_added) | ~s["added"]))
    return F.size(wanted).cast("long")

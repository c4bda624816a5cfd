"""Spelling variants and conversation trees against brute force.

All words and chat turns below are made up for the tests.
"""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import conversation_tree, queries, spelling


def words_one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


@pytest.fixture(scope="module")
def misspelt(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.randint(4, 9))) for _ in range(900)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(900)], k=600)) for _ in range(12)]
    texts += [None, "", "123 ,;", "Straße STRASSE straße " * 3, "aaaaaaaaa" * 3000 + " " + "aaaaaaaaa" * 3000 + "b", texts[0]] * 3
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")


def expected_variants(counts: dict[str, int]) -> dict:
    found, forms = {}, {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if words_one_edit_apart(w, v))
        form = near[0] if near and -near[0][0] >= 2 * n else None
        forms[w] = form[1] if form else None
        found[w] = (n, len(near), forms[w], -form[0] if form else None)
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        found[w] += (root,)
    return found


def test_variants_match_brute_force(spark, misspelt, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD", 64)
    counts = Counter()
    for row in misspelt.collect():
        text = "".join(c.lower() if c < "\x7f" else c for c in row["text"] or "")
        counts.update(w for w in "".join(c if c.isalpha() else " " for c in text).split() if len(w) >= 5)
    want = expected_variants({w: n for w, n in counts.items() if n >= 3})
    rows = spelling.variants(misspelt).collect()
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}
    assert len(rows) == len(got) > 300
    assert got == want


def test_no_words_give_no_variants(spark, misspelt):
    assert spelling.variants(misspelt.where("text IS NULL")).isEmpty()


def expected_nodes(turns, everyone) -> dict:
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(said[c])) for c in {*said, *everyone}}
    members = defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    found = {}
    for node, convs in members.items():
        below = [p for p in members if p[: len(node)] == node]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        ended = ",".join(map(str, sorted(c for c in convs if paths[c] == node)))
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs),
            sum(len(p) == len(node) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ended.encode()).hexdigest(),
        )
    return found


@pytest.mark.parametrize("shard", [3, 40, 10_000])
def test_conversation_tree_matches_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_tree, "SHARD", shard)
    draw = random.Random(5)
    turns = []
    for conv in range(150):
        for turn in range(draw.choice([1, 2, 3, 3, 4, 60 if conv % 50 == 0 else 2])):
            turns.append((conv, None if turn == 0 and conv % 7 == 0 else turn, draw.choice(["user", None]), draw.choice(["hi", "why?", None, "é"])))
    turns += [(conv, turn, "user", "hello" * turn) for conv in range(200, 260) for turn in range(3)]
    data = spark.createDataFrame([(*t, "kept", 0) for t in turns], "conv_id long, turn long, role string, text string, path string, n int")
    everyone = [*range(150), *range(200, 260), 300, 301]
    nodes = queries.shared_openings(data, spark.createDataFrame([(c,) for c in everyone], "conv_id long"))
    rows = nodes.collect()
    names = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    got = {(r["conv_id"], r["depth"]): tuple(r[c] for c in names) for r in rows}
    assert len(got) == len(rows)
    assert got == expected_nodes(turns, everyone)


def test_no_conversations_give_no_tree(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.shared_openings(none).isEmpty()


def test_hashing_ids_in_pieces_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "_IDS", 7)
    same = spark.range(5, 105).select(F.col("id").alias("conv_id"), F.lit("x").alias("ends"))
    want = hashlib.sha256(",".join(map(str, range(5, 105))).encode()).hexdigest()
    assert [r["ends_sha256"] for r in conversation_tree.id_digests(same).collect()] == [want]

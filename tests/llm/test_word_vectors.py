"""The quality classifier on made-up texts: plain sentences against lists and shouting."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import word_vectors


def made_up(seed: int, good: bool) -> str:
    draw = random.Random(seed)
    words = draw.choices(["the", "of", "river", "house", "walks", "green", "old", "a"], k=draw.randint(8, 60))
    if good:
        return " ".join(words) + "."
    return draw.choice([" | ".join(words), "!! ".join(words).upper(), " ".join([words[0]] * len(words))])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, made_up(i, i % 3 > 0), int(i % 3 > 0), "x", 1.0) for i in range(600)]
    rows += [(600, None, 1, "x", 1.0), (601, "", 0, "x", 1.0), (602, " 12 ", None, "x", 1.0), (603, "word " * 300_000, 0, "x", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, row string, score double").cache()


def test_held_out_texts_are_told_apart(docs):
    vectors = word_vectors.learn_vectors(docs)
    pooled = word_vectors.with_pooled(docs, vectors).cache()
    model = word_vectors.learn_quality(pooled.where("doc_id < 400"))
    rows = word_vectors.with_quality(pooled, model).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    later = [r for r in rows if 400 <= r["doc_id"] < 600]
    assert sum((r["score"] >= 0.5) == r["quality"] for r in later) >= 0.97 * len(later)
    assert {r["row"] for r in rows} == {"x"}


def test_vectors_do_not_depend_on_partitions(docs):
    one, many = (word_vectors.learn_vectors(docs.where("doc_id < 600").repartition(n)) for n in (1, 7))
    assert (one == many).all() and one.any()


def test_a_text_scores_alike_in_any_company(docs):
    vectors = word_vectors.learn_vectors(docs)
    apart = word_vectors.with_pooled(docs.where("doc_id = 5"), vectors).first()["pooled"]
    among = word_vectors.with_pooled(docs, vectors).where("doc_id = 5").first()["pooled"]
    assert apart == pytest.approx(among, abs=1e-5)


def test_without_labels_or_texts(docs):
    none = docs.where("doc_id < 0")
    vectors = word_vectors.learn_vectors(none)
    model = word_vectors.learn_quality(word_vectors.with_pooled(none, vectors))
    scored = word_vectors.with_quality(word_vectors.with_pooled(docs.limit(3), vectors), model)
    assert {r["score"] for r in scored.select(F.col("score")).collect()} == {0.5}

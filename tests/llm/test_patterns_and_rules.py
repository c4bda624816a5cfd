"""Patterns against plain regular expressions, and rules on odd cases.

All addresses, numbers and credentials below are made up for the tests.
"""

import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from tillroll.llm import credentials, personal_data, quality, url_filters


def strings(pieces: list[str], n: int = 4000):
    draw = random.Random(12)
    for _ in range(n):
        yield "".join(draw.choices(pieces, k=draw.randint(1, 14)))


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_patterns_match_plain_expressions():
    pieces = ["a", "b.", "@", "x-y", ".", "1", "0", "255", "256", "10.0.0.1", "4111111111111111", "4111 1111", "-", " ", "+", "+1 (555) 0", ")", "é", "\n"]
    for text in strings(pieces):
        want = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            want += [(1, *m.span())] if all(int(p) <= 255 for p in m[0].split(".")) else []
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            want += [(2, *m.span())] if 16 <= len(digits) <= 19 and luhn(digits) else []
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            want += [(3, *m.span())] if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else []
        assert personal_data._fixed(text) == want, text


def test_an_address_part_may_have_any_number_of_zeros():
    assert personal_data._fixed("0" * 5000 + "7.1.1.1") == [(1, 0, 5007)]
    assert personal_data._fixed("9" * 5000 + ".1.1.1") == []


def test_evidence_reaches_every_repeat_of_a_long_text(spark):
    cards = [f"card 4111111111111111 from 10.0.0.{i}" for i in range(60)]
    repeats = "pay 4111111111111111 4111111111111111 now and " * 40
    docs = spark.createDataFrame([(t,) for t in [*cards, repeats]], "text string")
    found = personal_data.with_personal_data(docs, personal_data.learn(docs)).where(F.length("text") > 100).first()
    assert len([s for s in found["personal_data"] if s["kind"] == "card"]) == 80


def test_credential_patterns_match_plain_expressions():
    pieces = ["password", "Secret", "api_key", "apikey", '"', "'", " ", ":", "=", "abc123", "AKIA", "ABCDEFGH", "12345678", "deadbeef", "0f", "é", "/", "\n"]
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for text in strings(pieces):
        want = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [found[:3] for found in credentials._fixed(text)] == sorted(want), text


def test_a_token_is_judged_to_its_end():
    draw = random.Random(1)
    keys = {"".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=128)): 1 for _ in range(60)}
    formats = credentials.CredentialFormats({"assign": keys, "access": {}, "hex": {}}, {}, {"house": 1, "2024": 1})
    key = "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=128))
    assert formats.kind(key) == "assign" and formats.kind(key + "-" * 400) is None


def test_paths_of_rules_keep_their_case(spark):
    day = datetime(2024, 1, 1)
    changes = spark.createDataFrame([("ads", " OK.example/Ads", True, day)], "list_name string, rule string, listed boolean, changed_at timestamp_ntz")
    pages = spark.createDataFrame([("http://ok.EXAMPLE/Ads/1", day), ("http://ok.example/ads/1", day)], "url string, fetched_at timestamp_ntz")
    assert {r["url"]: r["matched_rule"] for r in url_filters.judged(pages, changes).collect()} == {
        "http://ok.EXAMPLE/Ads/1": "ok.example/Ads", "http://ok.example/ads/1": None,
    }
    assert url_filters.judged(pages.limit(0), changes).isEmpty()
    assert not url_filters.judged(pages, changes.limit(0)).where("blocked").count()


def test_limits_move_smoothly_with_the_size_of_a_group(spark):
    def texts(source: str, n: int, letters: int):
        return [(" ".join(["x" * (letters + i % 3)] * 2 + [chr(97 + j) * letters for j in range(12)]), "en", source, 0.0) for i in range(n)]

    def limit(n: int) -> float:
        docs = spark.createDataFrame(texts("large", 1500, 3) + texts("small", n, 9), "text string, lang string, source string, least_word_length double")
        counted = quality.with_counts(docs)
        found = quality.limits(counted)
        assert quality.judged(counted, found).count() == 1500 + n
        return found.where("source = 'small'").first()["most_word_length"]

    at = [limit(n) for n in (150, 199, 201, 260)]
    assert at == sorted(at) and at[2] - at[1] < 0.1

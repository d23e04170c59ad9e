"""Personal data: plain matches against the patterns as written, disguised ones by example.

All addresses and numbers here are made up for the test.
"""

import random
import re
import time

import pytest

from edgelytics.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = [int(c) for c in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def by_pattern(text):
    return [
        (kind, m.start(), m.end())
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if passes(kind, m[0])
    ]


def test_plain_spans_equal_the_patterns():
    rng = random.Random(3)
    pieces = [*"@@@...+++-- ()%_é0123456789", "ab", "c.d", "1.2.3.4", "255", "300", "4111 1111 1111 1111", "+1 (407) 555-7710", "a@b.c"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(20000)]
    texts += ["x" * 200 + "@host.example", "a@b.c@d.ef", "a@b.c_x@y.zz", "1.2.3.4.5.6.7.8", "0001.2.3.004"]
    for text in texts:
        assert personal_data.plain_spans(text) == by_pattern(text), text


@pytest.mark.parametrize(
    "kind, hidden",
    [
        ("email", "anna.berg [at] mail.example [dot] com"),
        ("email", "anna.berg(at)mail.example(dot)com"),
        ("email", "anna.berg at mail dot example dot com"),
        ("email", "anna.berg @ mail.example.com"),
        ("email", "anna.bеrg@mаil.example.com"),  # with Cyrillic letters
        ("email", "anna@exam​ple.com"),
        ("email", "ａｎｎａ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("ip", "10 dot 20 dot 30 dot 40"),
        ("ip", "one nine two dot one six eight dot zero dot seven"),
        ("card", "four one one one one one one one one one one one one one one one"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("phone", "plus one four zero seven five five five seven seven one zero"),
        ("phone", "+1 407 555 seven seven one zero"),
    ],
)
def test_disguised_spans_cover_the_source(kind, hidden):
    for before, after in (("", ""), ("Né à Łódź: ", " or so."), ("one [at] a time​, ", "​")):
        plain, spans = personal_data.spans_of(before + hidden + after)
        assert (kind, len(before), len(before) + len(hidden)) in spans
        assert set(plain) <= set(spans)


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "Look at the dot com bubble, one at a time.",
        "We met at noon. The dot in the corner is at the top.",
        "One two three four (at) last.",
        "Version 1.2.3 and 16 digits: 1234 5678 9012 3456",
        "Слово о полку, глава 12.",
    ],
)
def test_clean_texts_have_no_spans(text):
    assert personal_data.spans_of(text or "") == ([], [])


def test_long_runs_take_linear_time():
    began = time.perf_counter()
    for text in ("1" * 1_000_000, "a" * 1_000_000 + "@", "1." * 500_000, "+1" + " " * 1_000_000, "@" * 1_000_000, "a@b" * 300_000, "one " * 200_000):
        personal_data.spans_of(text)
    assert time.perf_counter() - began < 30


def test_rows_of_a_table(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a@b.cc", "x"), (3, "a@b.cc", "x"), (None, "a [at] b.cc", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted(
        (r.doc_id or 0, len(r.plain), [(s.kind, s.start, s.end) for s in r.spans])
        for r in personal_data.find_personal_data(table).collect()
    )
    one = [("email", 0, 6)]
    assert found == [(0, 0, [("email", 0, 11)]), (1, 0, []), (2, 0, []), (3, 1, one), (3, 1, one)]
    assert personal_data.find_personal_data(table.limit(0)).count() == 0

"""Find personal data in texts, also where it is disguised.

Plain e-mail and IP addresses, payment cards and phone numbers are matched in
the text as it stands. A second pass rewrites disguises (look-alike letters,
invisible characters, spelled digits, "at" and "dot" in words) while it notes
where every rewritten piece came from, matches again, and maps what it finds
back to the characters of the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.llm.textblocks import bounded_blocks

KINDS = ("email", "ip", "card", "phone")

# Each pattern consumes whole runs of its characters (`++`), so that no text makes it start over again and again.
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_ADDRESS = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(
    zip(
        "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαοινκρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧɡɑı",
        "aeopcyxijsdhqwABEKMHOPCTXIJSaoivkpuABEZHIKMNOPTYXgai",
        strict=True,
    )
)
#: Characters that take no room on the page.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
DASHES = "\u2010\u2011\u2012\u2013\u2014\u2015\u2212"
#: Names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT = {name: str(i) for names in DIGIT_NAMES for i, name in enumerate(names.split())}
#: Words before "dot com" and the like that make it prose, not a host.
ARTICLES = "the|a|an|this|that|every|each|our|my|your|their|its|any|some|no"
#: Endings that make words joined by "dot" a host name: general ones and two-letter countries.
ENDINGS = "com|org|net|edu|gov|info|biz|mail|[a-z]{2}"

_NAME = rf"(?:{'|'.join(sorted(_DIGIT, key=len, reverse=True))})"
_OPEN, _CLOSE = r"[ ]?[\[({<][ ]?", r"[ ]?[\])}>][ ]?"
_AT, _DOT = "at|@|arroba|ät|arobase", r"dot|\.|punkt|punto|point"
_SPOKEN_HOST = rf"(?!(?:{ARTICLES}) )[a-z0-9-]+(?: dot [a-z0-9-]+)* dot (?:{ENDINGS})\b"
#: Invisible characters and those that compatibility forms or look-alikes turn into plain ones.
_ODD = (
    f"[{INVISIBLE}{DASHES}{''.join(LOOK_ALIKES)}"
    "\u00a0\u2000-\u200a\u202f\u2024\u3000\u3002\u0660-\u0669\u06f0-\u06f9\u0966-\u096f\ufe52\ufe6b\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
_ODD_CHARACTER = re.compile(_ODD)
_WORDED = re.compile(
    rf"(?P<at>{_OPEN}(?:{_AT}){_CLOSE}|(?<=[a-z0-9]) at (?={_SPOKEN_HOST})|(?<=[a-z0-9]) @ (?=[a-z0-9-]+(?:\.| dot )))"
    rf"|(?P<dot>{_OPEN}(?:{_DOT}){_CLOSE}|(?<=[a-z0-9]) dot (?=[a-z0-9]))"
    rf"|(?P<plus>\bplus (?=(?:[0-9]|{_NAME}\b)))"
    rf"|(?P<digits>\b{_NAME}(?:[ -]{_NAME})*\b)",
    re.IGNORECASE,
)
#: What at least one disguise in words needs: a bracketed or spoken "at" or "dot", a lone "@", or four spelled digits.
_WORDED_HINT = re.compile(
    rf"[\[({{<] ?(?:{_AT}|{_DOT}) ?[\])}}>]| dot | @ |{_NAME}[ -]{_NAME}[ -]{_NAME}[ -]{_NAME}"
)

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        host = _HOST.match(text, at + 1)
        if host:
            # The characters before the sign, read backwards up to the last match.
            start = at
            while start > done:
                first = max(done, start - 64)
                run = _LOCAL.match(text[first:start][::-1]).end()
                start -= run
                if run < 64:
                    break
            if start < at:
                yield start, host.end()
                done = host.end()
        at = text.find("@", max(at + 1, done))


def _is_address(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    digits = [ord(c) - 48 for c in text if c not in " -"]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= sum("0" <= c <= "9" for c in text) <= 15


def plain_spans(text: str) -> list[Span]:
    """Matches in the text as it stands, leftmost first and without overlaps within a kind.

    A match that fails its kind's test (address parts up to 255, 16 to 19
    card digits with a right check digit, 8 to 15 phone digits) is dropped
    whole.
    """
    found = [("email", *span) for span in _emails(text)]
    for kind, pattern, passes in (("ip", _ADDRESS, _is_address), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if passes(m[0])]
    return found


def _plain_character(character: str) -> str:
    if character in INVISIBLE:
        return ""
    if character in DASHES:
        return "-"
    if character == "\u3002":
        return "."
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    return LOOK_ALIKES.get(character) or unicodedata.normalize("NFKC", character)


def _plain_words(match: re.Match) -> str:
    if match.lastgroup == "digits":
        return "".join(_DIGIT[name] for name in re.split("[ -]", match[0].lower()))
    return {"at": "@", "dot": ".", "plus": "+"}[match.lastgroup]


class Rewritten:
    """A text with some pieces replaced, which still knows where each character came from."""

    def __init__(self, text: str, pattern: re.Pattern, replace) -> None:
        pieces, done, length = [], 0, 0
        #: Where each replaced piece begins and ends, here and in the source.
        self.here: list[int] = []
        self.edits: list[tuple[int, int, int, int]] = []
        for match in pattern.finditer(text):
            new = replace(match)
            length += match.start() - done
            pieces += [text[done : match.start()], new]
            self.here.append(length)
            self.edits.append((length, length + len(new), match.start(), match.end()))
            length += len(new)
            done = match.end()
        self.text = "".join([*pieces, text[done:]])

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source span of ``[start, end)``, and whether any of it was replaced."""
        first = bisect_right(self.here, start) - 1
        # Pieces that vanished right before the span are not part of it.
        begin = start
        if first >= 0:
            _, stop, source_start, source_stop = self.edits[first]
            begin = source_start if start < stop else source_stop + start - stop
        last = bisect_right(self.here, end - 1) - 1
        finish = end
        if last >= 0:
            _, stop, _, source_stop = self.edits[last]
            finish = source_stop if end <= stop else source_stop + end - stop
        return begin, finish, last > first or (first >= 0 and start < self.edits[first][1])


def disguised_spans(text: str) -> list[Span]:
    """Matches that only appear once disguises are rewritten, as spans of the original text."""
    odd = _ODD_CHARACTER.search(text)
    letters = Rewritten(text, _ODD_CHARACTER, lambda m: _plain_character(m[0])) if odd else None
    plain = letters.text if letters else text
    worded = _WORDED_HINT.search(plain.lower())
    if not odd and not worded:
        return []
    words = Rewritten(plain, _WORDED, _plain_words) if worded else None
    found = []
    for kind, start, end in plain_spans(words.text if words else plain):
        changed = False
        for step in (words, letters):
            if step:
                start, end, touched = step.source(start, end)
                changed |= touched
        if changed:
            found.append((kind, start, end))
    return found


def spans_of(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans of a text, and all spans: disguised ones join unless a plain one of their kind covers them."""
    plain = plain_spans(text)
    hidden = [
        (kind, start, end)
        for kind, start, end in disguised_spans(text)
        if not any(k == kind and s <= start and end <= e for k, s, e in plain)
    ]
    order = {kind: i for i, kind in enumerate(KINDS)}
    return plain, sorted({*plain, *hidden}, key=lambda span: (order[span[0]], *span[1:]))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``plain`` and ``spans`` for every row: the spans found in its whole text.

    Both are arrays of ``kind, start, end`` in code points, ``end`` exclusive,
    ordered by kind (email, ip, card, phone) and place. ``spans`` adds the
    disguised ones. Null and empty texts have none, repeated rows are each
    reported, other columns are ignored, and an empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bounded_blocks(batches, "text"):
            both = [spans_of(text or "") for text in block["text"].to_pylist()]
            columns = [
                pa.array([[dict(zip(("kind", "start", "end"), span)) for span in row[i]] for row in both], kind)
                for i in (0, 1)
            ]
            yield pa.RecordBatch.from_arrays([block["doc_id"], *columns], ["doc_id", "plain", "spans"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    spans = "array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, plain {spans}, spans {spans}")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain spans counted by kind and hashed, and all spans written out, for every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(written("plain"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
        (F.size("spans") - F.size("plain")).cast("long").alias("n_disguised"),
    )

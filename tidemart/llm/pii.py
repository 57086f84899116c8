"""Finds personal identifiers in text, disguised ones included, at their source offsets.

Plain identifiers are found in the text as it stands. Texts with signs of a
disguise are also normalised: look-alike letters, spelled digits and written-out
"at", "dot" and "plus" become the characters they stand for, while every piece
of the output remembers the source span it came from. Identifiers found in the
normalised text are mapped back through those spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

DIGIT = re.compile(r"[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches can only begin where a run of digits does; saying so keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic, Greek and other letters that look like the Latin ones below them, and all fullwidth characters.
LOOKALIKES = str.maketrans(
    "асеорхуіјѕԁАВСЕНІКМОРТХοΑΒΕΗΙΚΜΝΟΡΤΧıİſ",
    "aceopxyijsdABCEHIKMOPTXoABEHIKMNOPTXiIs") | {i + 0xFEE0: i for i in range(0x21, 0x7F)}
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

_DIGIT = "|".join(DIGIT_WORDS)
# White space before a bracket is entered at its start only, which keeps long runs linear.
_OPEN, _CLOSE = r"(?:(?<!\s)\s+)?[(\[{<]\s*", r"\s*[)\]}>]\s*"
# Bare "at" counts only where a written-out or real dot follows in the same address. With a real dot it has to
# end like a domain, and "at www.example.com" or "at example.com/news" name a site.
DISGUISE = re.compile(rf"""(?ix)
    (?P<at> {_OPEN} at {_CLOSE}
          | (?<=[a-z0-9]) \s+ at \s+ (?= [a-z0-9-]+ (?: \s+dot\s+ | {_OPEN} dot {_CLOSE} ) [a-z0-9]
                                        | (?!www\.) (?:[a-z0-9-]++\.)+ [a-z]{{2,}}+ (?![/\w-]) ) )
  | (?P<dot> {_OPEN} dot {_CLOSE} | (?<=[a-z0-9]) \s+ dot \s+ (?=[a-z0-9]) )
  | (?P<plus> \b plus \s+ (?= (?:{_DIGIT}) \b | [0-9]) )
  | \b (?P<digit> {_DIGIT} ) \b (?: [ -]+ (?= (?:{_DIGIT}) \b ) )?""")

# Every disguise that can complete an identifier leaves one of these signs in the lower-cased text: a spelled digit
# counts only beside another digit or a plus. One pattern per first word is far faster than one for all.
SIGNS = [re.compile(x) for x in (
    r"[(\[{<]\s*(?:at|dot)\s*[)\]}>]", r"dot\s", r"at\s+[a-z0-9-]+\.[a-z0-9]", rf"plus\s+(?:{_DIGIT}|[0-9])",
    rf"\+(?:{_DIGIT})", rf"[0-9][ ().-]+(?:{_DIGIT})", *(rf"{x}[ ().-]+(?:{_DIGIT}|[0-9])" for x in DIGIT_WORDS))]


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the identifiers that stand in the text undisguised, in order."""
    out = [(a, 0, b) for a, b in _emails(text)]
    if DIGIT.search(text):
        for match in IP.finditer(text):
            if all(len(x) <= 3 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in match[0].split("."))):
                out.append((match.start(), 1, match.end()))
        for match in CARD.finditer(text):
            digits = _digits(match[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((match.start(), 2, match.end()))
        for match in PHONE.finditer(text):
            if 10 <= len(_digits(match[0])) <= 15:
                out.append((match.start(), 3, match.end()))
    return sorted(out)


def normalise(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text without disguises, and its pieces as (start in the result, source start, source end).

    A piece is one replaced character or a run of kept ones.
    """
    text = text.translate(LOOKALIKES) if not text.isascii() else text
    out, pieces, done, size = [], [], 0, 0
    for match in DISGUISE.finditer(text):
        kind, start = match.lastgroup, match.start()
        if start > done:
            pieces.append((size, done, start))
            out.append(text[done:start])
            size += start - done
        pieces.append((size, start, match.end(kind)))
        out.append({"at": "@", "dot": ".", "plus": "+"}.get(kind) or DIGIT_WORDS[match[kind].lower()])
        size += 1
        done = match.end()
    pieces.append((size, done, len(text)))
    return "".join([*out, text[done:]]), pieces


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only the normalised text shows, none overlapping a plain one."""
    lower = text.lower()
    if not (any(x.search(lower) for x in SIGNS) or (not text.isascii() and text.translate(LOOKALIKES) != text)):
        return []
    clean, pieces = normalise(text)
    starts = [piece[0] for piece in pieces]

    def source(at: int) -> tuple[int, int]:
        """Source start and end of one character of the normalised text."""
        i = bisect_right(starts, at) - 1
        first, a, b = pieces[i]
        replaced = i + 1 < len(pieces) and starts[i + 1] == first + 1
        return (a, b) if replaced else (a + at - first, a + at - first + 1)

    found = [(source(a)[0], kind, source(b - 1)[1]) for a, kind, b in plain_spans(clean)]
    edges, out = sorted((a, b) for a, _, b in plain), []
    at = 0
    for a, kind, b in found:
        while at < len(edges) and edges[at][1] <= a:
            at += 1
        if at == len(edges) or edges[at][0] >= b:
            out.append((a, kind, b))
    return out


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def redact(text: str, spans: str) -> str:
    """The text with each span of the list replaced by its kind in brackets."""
    out, done = [], 0
    for item in spans.split(",") if spans else ():
        kind, a, b = item.split(":")
        if int(a) >= done:
            out += [text[done:int(a)], f"[{kind.upper()}]"]
        done = max(done, int(b))
    return "".join([*out, text[done:]])


def find_identifiers(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Identifiers of each document: counts and digest of the plain ones, and all spans.

    Returns (key, n_email, n_ip, n_card, n_phone, base_sha256, spans). Spans are
    ``kind:start:end`` in code points, end exclusive, ordered by start and then
    by kind. Null texts have none. Repeated rows are read one by one; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                content = value.as_py() or ""
                plain = plain_spans(content)
                every = sorted(plain + disguised_spans(content, plain))
                kinds = [kind for _, kind, _ in plain]
                rows.append((*map(kinds.count, range(4)), sha256(_listed(plain).encode()).hexdigest(), _listed(every)))
            columns = zip(*rows, strict=True) if rows else [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *map(pa.array, columns, types)],
                ["key", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(run, f"key long, {counts}, base_sha256 string, spans string").withColumnRenamed("key", key)


def redact_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every identifier in the text replaced by its kind; null texts stay null."""
    place, schema = documents.columns.index(text), documents.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = []
            for value in batch.column(place):
                content = value.as_py()
                if content is not None:
                    plain = plain_spans(content)
                    content = redact(content, _listed(sorted(plain + disguised_spans(content, plain))))
                clean.append(content)
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))
    return documents.mapInArrow(run, schema)

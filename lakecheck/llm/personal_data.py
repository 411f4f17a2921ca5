"""Find and mask personal data: patterns propose spans, check digits confirm them, context adjusts the score.

Kinds: email, ip, card (payment card numbers, Luhn check), phone (international numbers), iban (mod-97 check, and
the length of its country), and two that count only with a context word nearby: local_phone (national numbers, after
words such as "tel" or "call") and secret (long random-looking keys, after words such as "token" or "password").
Positions count Unicode code points; the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.text_arrays import returns_memory

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "secret")

#: Words that make a kind more likely when they stand shortly before a span.
CONTEXT_WORDS = {
    "email": ("email", "e-mail", "mail", "contact", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "tarjeta", "carte", "karte"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "teléfono", "téléphone", "telefon"),
    "iban": ("iban", "account", "bank", "konto", "cuenta", "compte"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax", "teléfono", "téléphone", "telefon"),
    "secret": ("token", "secret", "password", "passwd", "key", "api_key", "apikey", "access_key", "secret_key", "private_key"),
}
#: Score of a span by its pattern alone, or with a passed check digit.
PATTERN_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3, "secret": 0.3}
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5

# A possessive repeat gives up on a run of digits once, so a very long run takes linear time.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++(?:(\.[0-9]++)(\.[0-9]++)(\.[0-9]++))?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?!@)")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_WORDS = re.compile(r"[\w-]+")


#: Characters of an international bank account number, by the country code it starts with.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24,
    "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29,
    "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TN": 24, "TR": 26,
    "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    """The check of payment card numbers."""
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def iban_valid(number: str) -> bool:
    """Whether an international bank account number has its country's length and passes the mod-97 check."""
    number = number.replace(" ", "")
    return len(number) == IBAN_LENGTHS.get(number[:2]) and int("".join(str(int(x, 36)) for x in number[4:] + number[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for start in _IBAN_START.finditer(text):
        length = IBAN_LENGTHS.get(start[0][:2])
        # Capitals after the number, such as those of a bank code, do not belong to it.
        rest = length and re.compile(f"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])").match(text, start.end())
        if rest and iban_valid(text[start.start() : rest.end()]):
            yield start.start(), rest.end()


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        else:
            free = max(free, at)  # nothing before this sign can belong to a later address
        at = text.find("@", at + 1)


def _matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    if kind == "email":
        yield from _emails(text)
    elif kind == "ip":
        for found in _IP.finditer(text):
            if found[1] and all(len(x.lstrip(".0")) < 4 and int("0" + x.lstrip(".0")) < 256
                                for x in (text[found.start() : found.start(1)], found[1], found[2], found[3])):
                yield found.span()
    elif kind == "card":
        for found in _CARD.finditer(text):
            if found.end() - found.start() > 13:
                digits = _NOT_DIGITS.sub("", found[0])
                if 14 <= len(digits) <= 19 and luhn_valid(digits):
                    yield found.span()
    elif kind == "phone":
        for found in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(_NOT_DIGITS.sub("", found[0])) <= 15:
                yield found.span()
    elif kind == "iban":
        yield from _ibans(text)
    elif kind == "secret":
        yield from (found.span() for found in _SECRET.finditer(text) if re.search("[0-9]", found[0]) and re.search("[A-Za-z]", found[0]))
    else:
        yield from (found.span() for found in _LOCAL_PHONE.finditer(text))


def find_spans(text: str | None) -> list[Span]:
    """All spans of personal data, by start and then kind.

    The four base kinds always count.  The others count when their score reaches the least score and they
    hold every span found before that they overlap.  A NULL or empty text has none.
    """
    if not text or not re.search("[0-9@]", text):
        return []
    spans: list[Span] = []
    for number, kind in enumerate(KINDS):
        for start, end in _matches(kind, text):
            near = {x.lower() for x in _WORDS.findall(text[max(0, start - CONTEXT_CHARS) : start])}
            score = min(1.0, PATTERN_SCORE[kind] + CONTEXT_BONUS * (not near.isdisjoint(CONTEXT_WORDS[kind])))
            base = number < len(BASE_KINDS)
            if base or score >= LEAST_SCORE and all(start <= x.start and x.end <= end for x in spans if x.start < end and start < x.end):
                spans.append(Span(start, number, end, round(score, 2)))
    return sorted(spans)


def mask_text(text: str | None) -> str | None:
    """Replace each span by its kind in angle brackets; of overlapping spans the first one names the whole."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"<{KINDS[span.kind]}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the number of spans of each base kind and all spans with scores.

    ``spans`` is an array of (kind, start, end, score).  NULL texts count as empty; NULL and repeated doc_ids
    and repeated rows are kept as they are; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for batch in batches:
            found = [find_spans(x.as_py()) for x in batch.column(1)]
            counts = [pa.array([sum(x.kind == k for x in spans) for spans in found], pa.int64()) for k in range(len(BASE_KINDS))]
            spans = [[{"kind": KINDS[x.kind], "start": x.start, "end": x.end, "score": x.score} for x in row] for row in found]
            yield pa.record_batch([batch.column(0), *counts, pa.array(spans, pa.list_(kind))],
                                  ["doc_id", *(f"n_{x}" for x in BASE_KINDS), "spans"])

    numbers = ", ".join(f"n_{x} long" for x in BASE_KINDS)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, {numbers}, spans array<struct<kind: string, start: long, end: long, score: double>>")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind; all columns and rows stay."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                masked = pa.array([mask_text(x.as_py()) for x in part.column(place)], part.column(place).type)
                yield part.set_column(place, part.schema.field(place), masked)

    return docs.mapInArrow(returns_memory(run), docs.schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the base spans, all spans as text, and their number."""
    found = scan_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    base = f"filter(spans, x -> x.kind in {BASE_KINDS})"
    return found.select("doc_id", *(f"n_{x}" for x in BASE_KINDS),
                        F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
                        F.expr(listed.format("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))

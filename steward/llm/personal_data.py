"""Find personal data: patterns propose spans, checksums confirm them, context words adjust the score.

Kinds and their rules:

- ``email``, ``phone``: the pattern alone, a phone with 9 to 15 digits
- ``ip``: four numbers of at most 255
- ``card``: 13 to 19 digits that pass the Luhn check
- ``iban``: two letters, two check digits and 11 to 30 more characters that pass the mod-97 check, as long as
  their country's numbers are; words after the number, in capitals or digits, don't belong to it
- ``national_id``: ``ddd-dd-dddd``, reported only where a context word near it raises its score

Matches of one kind never overlap and are taken from the left; one that fails its check is
dropped without looking inside it for another, except for ``iban``. Every pattern is read in time linear in the text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steward.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
#: Kinds that are reported whatever their score.
ALWAYS = ("email", "ip", "card", "phone")

#: Score of a confirmed span without context, by kind.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
#: Words that make a kind more likely when they stand near the span.
CONTEXT = {
    "email": ("mail", "contact", "kontakt", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "adresse"),
    "card": ("card", "credit", "visa", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "telefon", "appel", "llama"),
    "iban": ("iban", "bank", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social", "security", "identity", "national"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Length of an account number by country. Those of other countries may have any length, but no word after them.
IBAN_LENGTH = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
WORD = re.compile(r"[^\W\d_]+")

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number without spaces passes its mod-97 check."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str):
    bound = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        before = text[bound:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if domain and local:
            yield at - local, domain.end()
        bound = domain.end() if domain and local else at + 1
        at = text.find("@", at + 1)


def _ibans(text: str):
    m = IBAN.search(text)
    while m:
        after, number, length = m.start() + 4, "", IBAN_LENGTH.get(m[0][:2])
        for word in re.finditer(" ?[A-Z0-9]+", m[0]):
            number += word[0].strip()
            if (len(number) == length if length else word.end() == len(m[0])) and mod_97(number):
                after = m.start() + word.end()
                yield m.start(), after
        m = IBAN.search(text, after)


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _matches(text: str):
    """Confirmed spans as (kind, start, end), by kind and start."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(map(_small, m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdecimal, m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def find_spans(text: str) -> list[dict]:
    """Spans of personal data in one text, by kind in the order of ``KINDS``, then by start (code points)."""
    spans = []
    for kind, start, end in _matches(text):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        known = any(w in CONTEXT[kind] for w in WORD.findall(near.lower()))
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_BONUS * known)
        if kind in ALWAYS or score >= MIN_SCORE:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document: ``(doc_id, spans)``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL or empty text has
    an empty list. Rows stay as they are: a repeated document is reported each time.
    """
    def work(part: pa.RecordBatch) -> dict:
        spans = [find_spans(t) if t else [] for t in part.column("text").to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("score", pa.float64())]))
        return {"spans": pa.array(spans, kind)}

    return map_texts(docs, work, f"spans {SPANS}")


def count_of(kind: str) -> Column:
    """Number of spans of one kind in the column ``spans``."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

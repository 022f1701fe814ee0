"""Finding personal data in text: patterns propose spans, checksums confirm them, words nearby adjust the score.

E-mail addresses, IP addresses, card numbers and phone numbers count on their
pattern and check alone. Bank account and social security numbers also need a
high enough score. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(text: str) -> bool:
    """Whether the digits' weighted sum is a multiple of ten, as on payment cards."""
    total = 0
    for k, digit in enumerate(map(int, reversed(digits_of(text)))):
        total += digit if k % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def passes_mod97(text: str) -> bool:
    """Whether an IBAN's letters and digits, the first four put last, leave 1 when divided by 97."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def is_card(text: str) -> bool:
    return 14 <= len(digits_of(text)) <= 19 and passes_luhn(text)


def is_phone(text: str) -> bool:
    return 10 <= len(digits_of(text)) <= 15


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in text.split("."))


def is_ssn(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain; found from the @, so long words cost no more than short ones."""
    last = 0
    for m in AT_DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Letters and digits of an account number, by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def iban_spans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with a right checksum, each as long as its country has them, so words or numbers that follow stay out."""
    at = 0
    while m := IBAN.search(text, at):
        ends = [k for k in range(m.start() + 1, m.end() + 1) if text[k - 1] != " "]
        end = ends[: IBAN_LENGTHS.get(m[0][:2])][-1]
        if (end == m.end() or not text[end].isalnum()) and passes_mod97(text[m.start() : end]):
            yield m.start(), end
            at = end
        else:
            at = m.start() + 4


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: who proposes spans, who confirms them, and the score with and without context words."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: tuple[str, ...] = ()


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", email_spans, lambda _: True, 0.9, ("mail", "contact", "kontakt")),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), is_ip, 0.7, ("ip", "server", "host", "address")),
    Kind("card", _matches(r"[0-9](?:[ -]?[0-9])++"), is_card, 0.8, ("card", "visa", "mastercard", "karte", "carte", "tarjeta")),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]"), is_phone, 0.7, ("phone", "tel", "call", "mobile", "fax")),
    Kind("iban", iban_spans, passes_mod97, 0.8, ("iban", "account", "bank", "konto", "compte", "cuenta")),
    Kind("ssn", _matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), is_ssn, 0.3, ("ssn", "social security")),
)
#: These stand on their pattern and check, whatever their score.
BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3


def find_spans(text: str | None, min_score: float = MIN_SCORE) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in the whole text, by start, then kind; null has none."""
    found = []
    for order, kind in enumerate(KINDS):
        for start, end in kind.propose(text or ""):
            if kind.confirm(text[start:end]):
                around = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}".lower()
                score = min(1.0, kind.score + CONTEXT_BONUS * any(re.search(rf"\b{word}", around) for word in kind.context))
                if kind.name in BASE_KINDS or score >= min_score:
                    found.append((start, order, end, score))
    return [(KINDS[order].name, start, end, score) for start, order, end, score in sorted(found)]


def personal_data(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Array of (kind, start, end, score) structs for each whole text."""

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t.as_py(), min_score)] for t in texts], pa.list_(item))

    return spans(text)


def masked(text: Column | str, spans: Column | str) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans make one gap."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), found.to_pylist()):
            parts, at = [], 0
            for s in own or []:
                if s["start"] >= at:
                    parts += [text[at : s["start"]], f"<{s['kind']}>"]
                at = max(at, s["end"])
            out.append(None if text is None else "".join(parts) + text[at:])
        return pa.array(out, pa.string())

    return mask(text, spans)

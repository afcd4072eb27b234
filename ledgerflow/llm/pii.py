"""Personal data in texts: patterns propose spans, validators confirm them, context words adjust the score.

A kind either stands on its own (an e-mail address, a card number whose Luhn
digit is right, an account number whose remainder modulo 97 is 1) or needs a
word nearby that says what the characters are (a national phone number, a social
security number, an access token). Spans count code points; kinds may overlap.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import blocks

#: Spans below this score are not reported.
MIN_SCORE = 0.5
#: Characters before a span in which context words count.
CONTEXT = 40
CONTEXT_SCORE = 0.3


def _digits(span: str) -> list[int]:
    return [int(c) for c in span if c in "0123456789"]


def luhn(span: str) -> bool:
    """Whether 13 to 19 digits end in the right check digit."""
    digits = _digits(span)
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def mod97(span: str) -> bool:
    """Whether an international account number leaves the remainder 1."""
    span = span.replace(" ", "")
    return 15 <= len(span) <= 34 and int("".join(str(int(c, 36)) for c in span[4:] + span[:4])) % 97 == 1


#: Characters of an international account number, by country.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


_CHANGE = re.compile("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
#: Characters of a token, password or key. Longer runs are encoded data.
SECRET_LENGTHS = range(20, 513)


def looks_random(span: str) -> bool:
    """Whether letters and digits alternate as in a generated secret, not as in names, slugs or numbers."""
    return len(span) in SECRET_LENGTHS and 8 * len(_CHANGE.findall(span)) >= len(span)


class Kind(NamedTuple):
    name: str
    pattern: re.Pattern
    valid: Callable[[str], bool]
    score: float
    context: frozenset[str]


# The patterns never look back into a run of characters that they have read, so
# long runs cost time in proportion to their length.
KINDS = (
    Kind(
        "ip",
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda s: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split(".")),
        0.6,
        frozenset({"ip", "address", "host", "server"}),
    ),
    Kind("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), luhn, 0.7, frozenset({"card", "visa", "mastercard", "credit"})),
    Kind(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda s: 9 <= len(_digits(s)) <= 15,
        0.6,
        frozenset({"phone", "tel", "call", "mobile", "fax"}),
    ),
    Kind(
        "iban",
        re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
        mod97,
        0.7,
        frozenset({"iban", "account", "bank", "konto", "cuenta", "compte"}),
    ),
    Kind(
        "national_phone",
        re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
        lambda s: True,
        0.3,
        frozenset({"phone", "tel", "telephone", "call", "mobile", "fax"}),
    ),
    Kind(
        "social_security",
        re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000",
        0.3,
        frozenset({"ssn", "social", "security"}),
    ),
    Kind(
        "secret",
        re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"),
        looks_random,
        0.3,
        frozenset({"token", "secret", "password", "passwd", "credential", "credentials", "bearer", "key", "apikey"}),
    ),
)

_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HAS_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[a-z]+")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ sign: a long run without one is never searched."""
    end, at = 0, text.find("@")
    while at >= 0:
        following = text.find("@", at + 1)
        host = _EMAIL_HOST.match(text, at)
        if host:
            name = text[end:at]
            start = end + len(name.rstrip(_EMAIL_NAME))
            if start < at:
                yield start, host.end()
                end = host.end()
        end = max(end, at + 1)
        at = following


def find_accounts(text: str, kind: Kind) -> Iterator[tuple[int, int]]:
    """International account numbers, also where the pattern takes the words after one for its last groups.

    Of the places where a number could end, the one that its country's length
    gives comes first, then the later ones.
    """
    match = kind.pattern.search(text)
    while match:
        start, span = match.start(), match[0]
        ends = [i for i, c in enumerate(span) if c == " "] + [len(span)]
        length = ACCOUNT_LENGTHS.get(span[:2])
        ends.sort(key=lambda end: (end - span.count(" ", 0, end) != length, -end))
        end = next((end for end in ends if kind.valid(span[:end])), 0)
        if end:
            yield start, start + end
        match = kind.pattern.search(text, start + max(end, 1))


def find_personal_data(text: str, min_score: float = MIN_SCORE) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each span, by kind and then start."""
    found = [("email", start, end, 0.9) for start, end in find_emails(text)] if "@" in text else []
    if not _HAS_DIGIT.search(text):
        return found
    for kind in KINDS:
        if kind.name == "iban":
            spans = find_accounts(text, kind)
        else:
            spans = (match.span() for match in kind.pattern.finditer(text) if kind.valid(match[0]))
        for start, end in spans:
            score = kind.score
            if kind.context.intersection(_WORD.findall(text[max(0, start - CONTEXT) : start].lower())):
                score += CONTEXT_SCORE
            if score >= min_score:
                found.append((kind.name, start, end, round(score, 2)))
    return found


def personal_data(documents: DataFrame, into: str = "personal_data", min_score: float = MIN_SCORE) -> DataFrame:
    """``documents`` with a column ``into``: an array of (kind, start, end, score) for the column text.

    A null text has no spans. A column of the documents that is already called
    ``into`` is replaced.
    """
    documents = documents.drop(into)
    columns = documents.columns
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            spans = [
                [dict(zip(("kind", "start", "end", "score"), x)) for x in find_personal_data(text or "", min_score)]
                for text in block["text"].to_pylist()
            ]
            arrays = [*(block[c] for c in columns), pa.array(spans, pa.list_(kind))]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, into])

    added = F.lit(None).cast("array<struct<kind:string,start:long,end:long,score:double>>")
    return documents.mapInArrow(find, documents.withColumn(into, added).schema)


def mask_personal_data(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, end = [], 0
    for kind, start, stop, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])

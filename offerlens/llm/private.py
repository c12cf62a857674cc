"""Find personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their scores."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
CONTEXT = 48
#: Spans of kinds that need context are kept from this score on.
LEAST_SCORE = 0.6


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """The check digits of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


@dataclass(frozen=True)
class Kind:
    """``score`` is what a confirmed span has without context; each kind's context words add 0.3."""
    name: str
    spans: Callable[[str], Iterator[tuple[int, int]]]
    confirmed: Callable[[str], bool]
    score: float
    context: re.Pattern


_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every domain after an @, with all characters before the @ that may belong to the name."""
    last = 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


#: Characters of an account number by country.
_ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC"}.items() for country in countries.split()}
#: The longest run of characters, in groups or not, that an account number may be the beginning of.
_ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?=((?: ?[A-Z0-9]){11,30}))")
_GROUP_END = re.compile(r"(?<=[A-Z0-9])\b")


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Every account number whose check digits are right. Words and numbers may follow it after a space: of all ends
    that fit the check digits, the one that gives the country's length counts, else the last."""
    last = 0
    for match in _ACCOUNT.finditer(text):
        start, end = match.start(), match.end(1)
        if start < last:
            continue
        ends = []
        for at in range(start + 15, end + 1):
            account = text[start:at].replace(" ", "")
            if len(account) >= 15 and _GROUP_END.match(text, at) and mod97(account):
                ends.append((len(account) == _ACCOUNT_LENGTHS.get(account[:2]), at))
        if ends:
            last = max(ends)[1]
            yield start, last


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _near(*words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(words)})\b", re.IGNORECASE)


#: In the order in which spans are listed. A digit before a number means that the number starts earlier.
KINDS = (
    Kind("email", _emails, lambda s: True, 0.9, _near("mail", "e-mail", "email", "contact", "write")),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
         lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in s.split(".")), 0.7,
         _near("ip", "host", "server", "address")),
    Kind("card", _matches(r"(?<![0-9])[0-9](?:[ -]?[0-9])++"),
         lambda s: 13 <= len(d := _digits(s)) <= 19 and luhn(d), 0.7,
         _near("card", "visa", "mastercard", "credit", "debit", "payment")),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 9 <= len(_digits(s)) <= 15, 0.7,
         _near("phone", "tel", "telephone", "call", "mobile", "fax")),
    Kind("iban", _accounts, lambda s: True, 0.8, _near("iban", "account", "bank", "transfer")),
    Kind("social_security", _matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
         lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000", 0.4,
         _near("ssn", "social", "security", "taxpayer")),
)


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of all personal data, by kind and start."""
    found = []
    for kind in KINDS:
        for start, end in kind.spans(text):
            if kind.confirmed(text[start:end]):
                near = f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}"
                score = min(1.0, kind.score + 0.3 * bool(kind.context.search(near)))
                if score >= LEAST_SCORE:
                    found.append((kind.name, start, end, score))
    return found


def find_private(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``score``) for every row.

    Positions count code points; ``end`` is exclusive. Spans of one kind don't overlap. A text that is null or holds
    no personal data has an empty list. Rows that share a ``doc_id`` stay separate; other columns are left out.
    """
    fields = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in spans(text.as_py() or "")]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(fields))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start long, end long, score double>>")

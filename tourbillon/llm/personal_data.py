"""Personal data in texts: patterns propose, checksums confirm, context scores.

Every kind has a pattern, a check and a base score.  A proposal that fails its
check is dropped.  Words near it that usually introduce such data raise its
score, and proposals of at least ``THRESHOLD`` are reported: emails, addresses,
cards and international phone numbers always, other numbers only in context.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5

#: Kinds that need no context, in the order used for spans with the same start.
PLAIN_KINDS = ("email", "ip", "card", "phone")
#: Kinds that are reported with a valid check number or in context.  Only account numbers, which their
#: check number confirms, may overlap other spans: many contain digits that look like a card.  A payment
#: card is a card number that shares its row of digits with others, such as an expiry date.
CONTEXT_KINDS = ("iban", "payment_card", "ssn", "local_phone")

#: Length of an account number (IBAN) by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18,
    "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24,
    "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24,
    "XK": 20}

_NEAR = 40   # characters on either side of a proposal that count as its context
_BONUS = 0.4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a dotted domain, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])([A-Za-z]{2})[0-9]{2}(?=[ -]?[A-Za-z0-9])")
_SIGN = re.compile(r"[ -]?[A-Za-z0-9]")


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Country code, two digits and as many more characters as the country's numbers have; blanks may part them."""
    for match in _ACCOUNT.finditer(text):
        left, at = IBAN_LENGTHS.get(match[1].upper(), 0) - 4, match.end()
        while left > 0 and (sign := _SIGN.match(text, at)):
            left, at = left - 1, sign.end()
        if left == 0 and not ("0" <= text[at:at + 1] <= "9" or text[at:at + 1].isalpha()):
            yield match.start(), at


_DIGIT_ROW = re.compile(r"[0-9](?:[ -]?[0-9])++")
_DIGIT_GROUP = re.compile("[0-9]++")


def _grouped_cards(text: str) -> Iterator[tuple[int, int]]:
    """Neighbouring groups of digits that form a card number within a longer row; the longest from each start."""
    for row in _DIGIT_ROW.finditer(text):
        if len(_digits(row[0])) < 14:  # a card and at least one more digit
            continue
        groups, done = [g.span() for g in _DIGIT_GROUP.finditer(text, *row.span())], row.start()
        for first, (start, _) in enumerate(groups):
            if start < done:
                continue
            size, best = 0, None
            for low, end in groups[first:first + 19]:
                size += end - low
                if size > 19:
                    break
                if size >= 13 and passes_luhn(_digits(text[start:end])):
                    best = end
            if best is not None:
                yield start, best
                done = best


def _digits(found: str) -> str:
    return "".join(_DIGIT.findall(found))


def is_ip(found: str) -> bool:
    """All four parts are at most 255."""
    parts = [part.lstrip("0") or "0" for part in found.split(".")]
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right is doubled; the digit sum must end in 0."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_card(found: str) -> bool:
    digits = _digits(found)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(found: str) -> bool:
    """With the first four characters last and letters as 10 to 35, the number is 1 modulo 97."""
    account = found.replace(" ", "").replace("-", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def is_ssn(found: str) -> bool:
    area, group, serial = found.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


_ALWAYS = lambda found: True

#: kind: (proposals, check, base score, words that raise the score)
_KINDS = {
    "email": (_emails, _ALWAYS, 0.9, r"mail|contact|write"),
    "ip": (_matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), is_ip, 0.6, r"\bip\b|address|host|server|login"),
    "card": (_matches(r"[0-9](?:[ -]?[0-9])++"), is_card, 0.6, r"card|visa|payment|credit|karte|carte|tarjeta"),
    "phone": (_matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda found: 9 <= len(_digits(found)) <= 15, 0.6,
              r"phone|\btel|call|mobile|fax"),
    "iban": (_accounts, is_iban, 0.6, r"iban|account|bank|konto|compte|cuenta"),
    "payment_card": (_grouped_cards, _ALWAYS, 0.2, r"card|visa|payment|credit|karte|carte|tarjeta"),
    "ssn": (_matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), is_ssn, 0.2, r"\bssn\b|social security"),
    "local_phone": (_matches(r"(?<![0-9+])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ -])[0-9]{3}[ -]?[0-9]{3,5}(?![0-9])"),
                    _ALWAYS, 0.2, r"phone|\btel\b|telefon|t[eé]l[eé]fono?|call me|mobile|\bfax\b"),
}
_CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, (_, _, _, words) in _KINDS.items()}


def _in_context(kind: str, text: str, start: int, end: int) -> bool:
    """Whether words before ``start`` or after ``end`` introduce data of this kind."""
    if _CONTEXT[kind].search(text, max(0, start - _NEAR), start):
        return True
    after = _CONTEXT[kind].search(text, end, end + _NEAR + 1)  # one more character shows where the last word ends
    return after is not None and after.end() <= end + _NEAR


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data, by start; positions count code points."""
    text = text or ""
    spans: list[tuple[str, int, int, float]] = []
    kinds = (*PLAIN_KINDS, *CONTEXT_KINDS) if _DIGIT.search(text) else ("email",)
    for kind in kinds:
        propose, check, score, _ = _KINDS[kind]
        taken = [s for s in spans] if kind in CONTEXT_KINDS and kind != "iban" else []
        for start, end in propose(text):
            if not check(text[start:end]) or any(start < s[2] and s[1] < end for s in taken):
                continue
            total = min(1.0, score + _BONUS * _in_context(kind, text, start, end))
            if total >= THRESHOLD:
                spans.append((kind, start, end, total))
    order = {kind: i for i, kind in enumerate(_KINDS)}
    return sorted(spans, key=lambda s: (s[1], order[s[0]]))


_SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns id and spans (kind, start, end, score) of every row, spans by start.

    Ends are exclusive and positions count code points.  Null and empty texts
    have no spans; repeated rows get equal answers.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                   ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t.as_py())]
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, kind)], ["id", "spans"])
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(search, f"id {docs.schema[doc_id].dataType.simpleString()}, spans {_SPANS}")


def mask_text(text: str | None) -> str | None:
    """The text with each span replaced by its kind, as in ``<EMAIL>``.

    Spans that overlap are replaced together, by the kind of the first.
    """
    spans = find_spans(text)
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with personal data in the text replaced by its kind.

    Other columns, and texts without personal data, stay as they are.
    """
    column = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            field = batch.schema.field(column)
            masked = pa.array([mask_text(t.as_py()) for t in batch.column(column)], field.type)
            yield batch.set_column(column, field, masked)
    return docs.mapInArrow(mask, docs.schema)

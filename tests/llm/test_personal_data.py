"""Span search against the plain patterns; all numbers and names are made up."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.frames import documents
from tourbillon.llm import jobs
from tourbillon.llm.personal_data import (
    PLAIN_KINDS, find_personal_data, find_spans, is_iban, mask_personal_data, mask_text, passes_luhn)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def expected(text):
    return {(kind, *m.span()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text) if valid(kind, m.group())}


pieces = st.sampled_from(["a", "é", "@", ".", "-", "+", " ", "(", ")", "0", "1", "4", "25", "255", "300", "_", "%",
                          "4111111111111111", "4111 1111-1111 1111", "1.2.3.4", "+1 (555) 010-9999", "b@c.de", "\n"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(pieces, max_size=14).map("".join))
def test_plain_spans_equal_the_patterns(text):
    assert {s[:3] for s in find_spans(text) if s[0] in PLAIN_KINDS} == expected(text)


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert is_iban("GB82 WEST 1234 5698 7654 32") and not is_iban("GB82 WEST 1234 5698 7654 33")


def test_context_decides_where_numbers_are_ambiguous():
    kinds = lambda text: [s[0] for s in find_spans(text)]
    assert kinds("ref 123-45-6789") == [] and kinds("SSN 123-45-6789") == ["ssn"]
    assert kinds("lot 555 010-9999") == [] and kinds("phone: 555 010-9999") == ["local_phone"]
    assert kinds("to GB82 WEST 1234 5698 7654 32 today") == ["iban"]


def test_account_numbers_with_card_digits_are_found_and_masked_whole():
    text = "to FR1520041010050007919M02606 today"  # made up; its digits pass the card check too
    assert [s[:3] for s in find_spans(text)] == [("iban", 3, 30), ("card", 5, 24)]
    assert mask_text(text) == "to <IBAN> today"


def test_context_counts_on_both_sides():
    assert mask_text("123-45-6789 (SSN)") == "<SSN> (SSN)"
    assert mask_text("555-123-4567 is my phone") == "<LOCAL_PHONE> is my phone"
    assert find_spans("555-123-4567" + " " * 37 + "telling") == []
    assert find_spans("555-123-4567" + " " * 41 + "phone") == []


def test_account_numbers_end_where_their_country_says():
    kinds = lambda text: [(s[0], text[s[1]:s[2]]) for s in find_spans(text) if s[0] == "iban"]
    number = "BE68 5390 0754 7034"  # made up for examples of this format
    for text in (f"{number} BIC GEBABEBB", f"pay {number} EUR 20", number.lower(), number.replace(" ", ""), number.replace(" ", "-")):
        assert [found.upper().replace("-", " ").replace(" ", "") for _, found in kinds(text)] == [number.replace(" ", "")]
    assert kinds("BE68539007547034123") == kinds("ZZ68539007547034") == kinds("BE68 5390 0754 7035") == []


def test_cards_beside_other_digits_are_found_in_context():
    assert mask_text("card 4111 1111 1111 1111 12/27") == "card <PAYMENT_CARD> 12/27"
    assert mask_text("cards 4111 1111 1111 1111 5500 0000 0000 0004") == "cards <PAYMENT_CARD> <PAYMENT_CARD>"
    assert find_spans("row 4111 1111 1111 1111 12") == []


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "a@" * 100_000, "1 " * 200_000, "+1" * 100_000, "1." * 200_000):
        find_spans(text)


def test_tables(spark):
    texts = [None, "", "write to b@c.de or +1 (555) 010-9999", "clean text"]
    docs = documents(spark, texts)
    found = {r["id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert found == {0: [], 1: [], 2: [("email", 9, 15), ("phone", 19, 36)], 3: []}
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked == {0: None, 1: "", 2: "write to <EMAIL> or <PHONE>", 3: "clean text"}
    assert find_personal_data(docs.limit(0)).collect() == mask_personal_data(docs.limit(0)).collect() == []


def test_job_counts_and_digests_match_plain_patterns(spark, small_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    found = jobs.personal_data(spark, small_root).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = sorted((m.start(), PLAIN_KINDS.index(kind), kind, m.end()) for kind, pattern in PATTERNS.items()
                       for m in re.finditer(pattern, texts[row.doc_id] or "") if valid(kind, m[0]))
        kinds = [kind for _, _, kind, _ in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
    assert any(row.n_email for row in found) and any(row.n_card for row in found)

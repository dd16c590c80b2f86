"""Personal data spans equal those of plain Python patterns; checksums and words nearby decide the rest."""

import re

from pyspark.sql import functions as F

from cardwarden.llm.personal_data import BASE_KINDS, documents_personal_data, personal_data, running_sums

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def _holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _expected(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if _holds(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _found(spark, texts):
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.spans for r in sorted(rows, key=lambda r: r.doc_id)]


# Addresses and numbers below are made up for the tests; the card numbers are the usual test numbers.
TEXTS = [
    None,
    "",
    "none here",
    "write to a.b+c@mail.example.com, or x@y",
    "a@b.c_d@e.f@g.h a@b.com@c.de --@--.-- @a.b",
    "é😀 4111 1111 1111 1111 and 4111-1111-1111-1112, 5500005555555559",
    "41111111111111111 000000000000 4111  1111 1111 1111",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.0.1 12.1.2.3 999.1.2.3.4",
    "+1 (743) 555-3824 +12 +1 2 +1 (2) 3456789012345678 +1(((((((( +44 20 7946 0000.",
    "+1 (743) 555-3824\n4111111111111111\t10.0.0.1",
    " ".join(f"u{i}@h.io 10.0.0.{i % 300}" for i in range(300)),
]


def test_base_spans_equal_plain_patterns(spark):
    for text, spans in zip(TEXTS, _found(spark, TEXTS)):
        assert [(s.start, s.end, s.kind) for s in spans if s.kind in BASE_KINDS] == _expected(text)
        assert all(text[s.start:s.end] == s.value for s in spans)


def test_account_numbers_need_their_checksum_and_weak_spans_a_word_nearby(spark):
    texts = [
        "IBAN DE89 3704 0044 0532 0130 00 IBAN", "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 01", "XX82WEST12345698765432",
        "her social security number is 123-45-6789.", "part 123-45-6789 is out of stock", "ssn 000-45-6789",
    ]
    kinds = [[(s.kind, s.value) for s in spans if s.kind in ("iban", "ssn")] for spans in _found(spark, texts)]
    assert kinds == [[("iban", "DE89 3704 0044 0532 0130 00")], [("iban", "GB82WEST12345698765432")], [], [], [("ssn", "123-45-6789")], [], []]
    plain, near = (spans[0].score for spans in _found(spark, ["see 10.0.0.1", "server 10.0.0.1"]))
    assert near > plain


def test_long_runs_take_linear_time_and_no_deep_stack(spark):
    texts = ["x" * 1_000_000 + "@", "a@" + "b." * 200_000 + "c", "1" * 1_000_000, "+1" + " " * 300_000 + "2", "1." * 200_000, "x@y.z " * 20_000]
    spans = _found(spark, texts)
    assert [len(s) for s in spans] == [0, 1, 0, 0, 50_000, 20_000]
    assert spans[1][0].end == len(texts[1]) and spans[5][-1].start == 6 * 19_999


def test_repeated_rows_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(None, "a@b.cd", "x"), (1, "a@b.cd", "y"), (1, "a@b.cd", "y")], "id long, body string, spans string")
    assert [len(r.spans) for r in personal_data(docs, "id", "body").collect()] == [1, 1, 1]
    assert personal_data(docs.limit(0), "id", "body").collect() == []


def test_running_sums(spark):
    sums = spark.range(1).select(*[running_sums(F.sequence(F.lit(1), F.lit(n))).alias(str(n)) for n in (1, 2, 3, 100)]).first()
    assert [list(s) for s in sums] == [[k * (k + 1) // 2 for k in range(1, n + 1)] for n in (1, 2, 3, 100)]


def test_counts_and_digest_of_the_sample_documents(spark, sf0001):
    import hashlib

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    for r in documents_personal_data(spark, sf0001).collect():
        base = _expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for *_, k in base) for kind in BASE_KINDS]

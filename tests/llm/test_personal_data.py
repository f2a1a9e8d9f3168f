import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from ticklake.llm import personal_data as pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(x) for x in text if x in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        odd = [sum(divmod(2 * x, 10)) if i % 2 else x for i, x in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(odd) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def direct(text):
    found = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]
    return sorted(found, key=lambda x: (x[1], list(PATTERNS).index(x[0])))


# Addresses, numbers and passwords here are made up for the test.
PIECES = ["a@b.com", "x.y@c-d.e", "@", ".", "é", " ", "+", "1", "255", "256", "192.168.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "_", "-", "token=", "\n"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_fixed_forms_equal_their_patterns(text):
    assert [x for x in pii.find_spans(text) if x[0] in PATTERNS] == direct(text)


def test_anchored_spans():
    text = "İ Password: abc123def, ftp://joe:pw@host.example/x and account number 99887766. http://plain.example/"
    assert [(kind, text[a:b]) for kind, a, b in pii.find_spans(text) if kind in ("url", "account")] == [
        ("account", "abc123def"), ("url", "ftp://joe:pw@host.example/x"), ("account", "99887766")
    ]
    assert pii.find_spans("The account of token rings is a secret passage.") == []


def test_accounts_in_groups():
    # Published sample IBANs and made-up numbers.
    for cue, value in (
        ("IBAN: ", "DE89 3704 0044 0532 0130 00"), ("iban ", "GB82-WEST-1234-5698-7654-32"), ("Konto: ", "DE89370400440532013000"),
        ("account ", "1234 5678 90"), ("passport no. ", "AB 123456"), ("account number ", "12-3456-78"),
    ):
        text = f"My {cue}{value} is new."
        assert [text[a:b] for kind, a, b in pii.find_spans(text) if kind == "account"] == [value]
    for text in ("IBAN: DE88 3704 0044 0532 0130 00", "IBAN: DE89 3704 0044 0532 0130", "account 12 34 is new"):
        assert [x for x in pii.find_spans(text) if x[0] == "account"] == []


def test_dates_after_cues_are_no_accounts():
    for text in ("account 2019-2020", "login 2024-05-01 12", "login 2024-05-01 12:30", "user id 31/12/2020", "token 2021 05"):
        assert pii.find_spans(text) == []
    assert pii.find_spans("account 2024-05-017781") == [("account", 8, 22)]


def test_long_user_names():
    url = f"https://{'u' * 5000}@host.example/"
    assert ("url", 0, len(url)) in pii.find_spans(url)


def test_many_cues_in_one_run():
    started = time.process_time()
    assert pii.find_spans("secret-" * 150_000) == []
    assert pii.find_spans("secret-" * 150_000 + "1") == [("account", 6, 1_050_001)]
    assert len(pii.find_spans("http://a@" * 100_000)) == 1
    assert time.process_time() - started < 30


def test_very_long_texts():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "@" * 50_000, "1." * 50_000, "+1" + " " * 100_000):
        assert [x for x in pii.find_spans(text) if x[0] != "ip"] == []


def test_query_rows(spark, tmp_path):
    texts = [None, "", "mail a@b.com now", "mail a@b.com now", "plain words"]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in pii.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        spans = ",".join(f"{kind}:{a}:{b}" for kind, a, b in direct(text or ""))
        assert found[i].spans == spans and found[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert found[i].n_email == len(spans.split(",")) * bool(spans)


def test_redacted(spark):
    rows = spark.createDataFrame([("a@b.com or 10.0.0.1",), (None,), ("clean",)], "text string")
    assert [row[0] for row in rows.select(pii.redacted("text")).collect()] == ["[email] or [ip]", None, "clean"]

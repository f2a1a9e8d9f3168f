"""Personal data in texts: e-mail and web addresses, account numbers, cards and phones.

One Aho-Corasick pass finds anchors: at-signs, URL schemes and words that
announce an identifier. A small parser for each kind then grows the anchor to
both sides and checks what it found. Numbers have no anchor besides their
digits, so addresses of machines, cards and phones are matched by pattern and
checked by value.

Spans count characters, end exclusive. Spans of one kind never overlap. Null
and empty texts have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.texts import read_table

# Kinds whose form is fixed, then those that only an anchor can tell; spans with equal starts stand in this order.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

SCHEMES = ("http://", "https://", "ftp://", "ssh://", "sftp://")
# Words that announce an identifier or a secret.
CUES = (
    "account", "acct", "iban", "passport", "ssn", "customer id", "user id", "userid", "login", "username",
    "password", "passwd", "token", "secret", "api key", "api_key", "apikey", "konto", "compte", "cuenta",
)

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

# An address on the web is personal when it names a user: user@host, or user:password@host.
USER_URL = re.compile(r"[^\s/?#@\"'<>]++@[^\s\"'<>]+")
# What may stand between a cue and its value, and the value's signs: at least six, with a digit among them.
LEAD = re.compile(r"(?:\s(?:number|no\.?|nr\.?|#))?\s?[:=]?\s?[\"']?")
SIGNS = re.compile(r"[A-Za-z0-9_+/-]*+")
# A year, two years, or a day, with or without a time of day: no account, whatever stands before it.
YEAR, MONTH, DAY = r"(?:19|20)[0-9]{2}", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12][0-9]|3[01])"
DATE = re.compile(
    rf"(?:{YEAR}[\x20/-]{YEAR}|{YEAR}[\x20/-]{MONTH}(?:[\x20/-]{DAY})?|{DAY}[\x20/-]{MONTH}[\x20/-]{YEAR})"
    r"(?:[\x20T-][0-9]{1,2}(?:[\x20-][0-9]{2}){0,2})?"
)
# The same for a value printed in groups: capitals and digits, with a digit in each group but a short first one.
GROUPED = re.compile(
    r"(?:\s(?:number|no\.?|nr\.?|#))?\s?[:=]?\s?[\"']?"
    r"((?:[A-Z]{1,3}[\x20-])?[A-Z]{0,4}[0-9][A-Z0-9]*+(?:[\x20-][A-Z]{0,4}[0-9][A-Z0-9]*+)*)(?![A-Za-z0-9])"
)
IBAN = re.compile(r"(?:\s(?:number|no\.?|nr\.?|#))?\s?[:=]?\s?[\"']?(([A-Za-z]{2})[\x20-]?[0-9]{2})")
# Signs of an IBAN by country.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, built once a worker process."""
    automaton = ahocorasick.Automaton()
    for kind, words in (("email", ["@"]), ("url", SCHEMES), ("account", CUES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found.split("."))


def is_card(found: str) -> bool:
    digits = NOT_DIGIT.sub("", found)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(found: str) -> bool:
    return 9 <= len(NOT_DIGIT.sub("", found)) <= 15


def iban_at(text: str, at: int) -> tuple[int, int] | None:
    """The IBAN announced before `at`, in one piece or in groups, if it has its country's length and remainder 97."""
    head = IBAN.match(text, at)
    size = head and IBAN_SIZES.get(head[2].upper())
    if not size:
        return None
    found = re.compile(rf"[A-Za-z0-9](?:[\x20-]?[A-Za-z0-9]){{{size - 1}}}(?![A-Za-z0-9])").match(text, head.start(1))
    signs = found and found[0].replace(" ", "").replace("-", "")
    return found.span() if signs and int("".join(str(int(x, 36)) for x in signs[4:] + signs[:4])) % 97 == 1 else None


class Runs:
    """Unbroken runs of an account's signs; a run in which many cues stand is read once."""

    def __init__(self, text: str):
        self.text, self.start, self.end, self.digit = text, 0, 0, -1

    def value_at(self, at: int) -> tuple[int, int] | None:
        """The signs from `at` on, if there are at least six with a digit among them."""
        if not self.start <= at < self.end:
            self.start, self.end = SIGNS.match(self.text, at).span()
            self.digit = max(self.text.rfind(digit, at, self.end) for digit in "0123456789")
        return (at, self.end) if self.end - at >= 6 and self.digit >= at else None


def account_at(text: str, at: int, cue: str, runs: Runs) -> tuple[int, int] | None:
    """The value announced by a cue that ends before `at`; after "iban" only a valid one counts, and dates never do."""
    span = iban_at(text, at)
    if span or cue == "iban":
        return span
    grouped, plain = GROUPED.match(text, at), runs.value_at(LEAD.match(text, at).end())
    spans = [grouped.span(1)] if grouped and sum(map(str.isalnum, grouped[1])) >= 6 else []
    span = max(spans + ([plain] if plain else []), key=lambda x: x[1], default=None)
    return None if span and DATE.fullmatch(text, *span) else span


def email_at(text: str, at: int, free: int) -> tuple[int, int] | None:
    """The e-mail address around the at-sign at `at`; it may not start before `free`."""
    domain = DOMAIN.match(text, at + 1)
    if not domain:
        return None
    start = at
    while start > free and LOCAL.match(text[start - 1]):
        start -= 1
    return (start, domain.end()) if start < at else None


def anchored(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans grown from anchors, by kind without overlaps."""
    # ASCII letters only, so that every character keeps its place.
    lowered = text.lower() if text.isascii() else text.translate(ASCII_LOWER)
    free, runs = dict.fromkeys(KINDS, 0), Runs(text)
    for last, (kind, size) in anchors().iter(lowered):
        if last + 1 < free[kind]:
            continue
        if kind == "email":
            span = email_at(text, last, free[kind])
        elif kind == "url":
            found = USER_URL.match(text, last + 1)
            span = found and (last + 1 - size, found.end())
        else:
            inside = last >= size and text[last - size].isalnum()
            span = None if inside else account_at(text, last + 1, lowered[last + 1 - size : last + 1], runs)
        if span and span[0] >= free[kind]:
            free[kind] = span[1]
            yield kind, *span


ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end), by start and then kind.

    An account within a span of a fixed form is left out: that span covers it.
    """
    if not text:
        return []
    found = list(anchored(text))
    for kind, pattern, valid in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
        found += [(kind, *match.span()) for match in pattern.finditer(text) if valid(match[0])]
    fixed = [span for span in found if span[0] != "account"]
    accounts = [x for x in found if x[0] == "account" and not any(start <= x[1] and x[2] <= end for _, start, end in fixed)]
    return sorted(fixed + accounts, key=lambda span: (span[1], KINDS.index(span[0])))


SPAN = T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType())


@F.arrow_udf(T.ArrayType(SPAN))
def personal_spans(texts: pa.Array) -> pa.Array:
    """Spans of personal data in a column of texts."""
    rows = [[dict(zip(SPAN.names, span, strict=True)) for span in find_spans(text.as_py())] for text in texts]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """Texts with each span replaced by its kind in brackets; overlapping spans share the first one's."""
    def redact(text: str | None) -> str | None:
        parts, free = [], 0
        for kind, start, end in find_spans(text):
            if start >= free:
                parts += [text[free:start], f"[{kind}]"]
            free = max(free, end)
        return "".join([*parts, text[free:]]) if parts else text

    return pa.array([redact(text.as_py()) for text in texts], pa.string())


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of some kinds only."""
    return F.filter(spans, lambda x: x["kind"].isin(*kinds))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, and how many there are of each fixed form."""
    spans = F.col("found")
    found = read_table(spark, folder, "documents").select("doc_id", personal_spans("text").alias("found"))
    return found.select(
        "doc_id",
        *[F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(of_kinds(spans, *BASE_KINDS)), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )

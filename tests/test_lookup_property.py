"""Symbol resolution agrees with a brute-force matcher on random symbols and terms."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ticklake.operators import lookup

ALPHABET = "aAbB1rP_%\\ "


def like(value: str, pattern: str) -> bool:
    """SQL LIKE with '%' any run, '_' one character, nothing escaped."""
    regex = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(regex, value, re.S) is not None


def brute(term, strict, getmax, master):
    if term is None:
        return None, 0, 0, []
    tests = [
        lambda s: s == term,
        lambda s: like(s.lower(), term.lower()),
        lambda s: like(s, term + "%"),
        lambda s: like(s, "%" + term + "%"),
        lambda s: like(s.lower(), ("%" + term + "%").lower()),
    ]
    tiers = [5] if getmax > 1 else ([1] if strict else [1, 2, 3, 4, 5])
    for tier in tiers:
        ids = sorted(i for i, s in master if s is not None and tests[tier - 1](s))
        if ids:
            hits = len(ids)
            listed = ids if hits == 1 or hits < getmax else []
            return tier, hits, ids[0] if hits == 1 else 0, listed if getmax > 1 else (ids if hits == 1 else [])
    return None, 0, 0, []


symbols = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, min_size=1, max_size=8)), min_size=1, max_size=12)
terms = st.lists(
    st.tuples(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=9)), st.booleans(), st.integers(1, 4)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(symbols, terms)
def test_resolve_matches_brute_force(spark, symbol_list, term_list):
    master_rows = list(enumerate(symbol_list, start=1))
    master = spark.createDataFrame(master_rows, "id long, symbol string")
    requests = spark.createDataFrame(
        [(i, t, s, g) for i, (t, s, g) in enumerate(term_list)], "request_id long, term string, strict boolean, getmax int"
    )
    got = {r.request_id: (r.tier, r.hits, r.id, list(r.ids)) for r in lookup.resolve_symbols(requests, master).collect()}
    expected = {i: brute(t, s, g, master_rows) for i, (t, s, g) in enumerate(term_list)}
    assert got == expected

"""Name groups equal the connected components a union-find finds over the same links."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import quotes
from ticklake.operators.names import name_groups


def components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_form = {}
    for symbol, name in pairs:
        find(symbol)
        form = unicodedata.normalize("NFC", name).strip().upper()
        if form in by_form:
            a, b = find(symbol), find(by_form[form])
            parent[max(a, b)] = min(a, b)
        else:
            by_form[form] = symbol
    groups = {}
    for symbol in parent:
        groups.setdefault(find(symbol), []).append(symbol)
    return {s: (min(m), len(m)) for m in groups.values() if len(m) >= 2 for s in m}


links = st.lists(
    st.tuples(st.sampled_from(["S1", "S2", "S3", "S4", "S5", "S6", "S7", "S8"]), st.sampled_from(["a", "A ", "b", "c", "D", "d", "e"])),
    min_size=1,
    max_size=14,
)


@settings(max_examples=8, deadline=None)
@given(links)
def test_name_groups_match_union_find(spark, pairs):
    # Made-up quotes: one per (symbol, name) link, all in one file.
    q = quotes(spark, [("compA", "2024-01-02 09:00:00", s, n, "1", 1) for s, n in pairs])
    got = {r.symbol: (r.group_id, r.size) for r in name_groups(q).collect()}
    assert got == components(pairs)


def test_long_chain_is_one_group(spark):
    # Made-up chain: symbol k shares one name with k-1 and another with k+1.
    symbols = [f"S{k:02d}" for k in range(40)]
    pairs = [(s, f"N{k}") for k, s in enumerate(symbols)] + [(s, f"N{k + 1}") for k, s in enumerate(symbols[:-1])]
    q = quotes(spark, [("compA", "2024-01-02 09:00:00", s, n, "1", 1) for s, n in pairs])
    got = {r.symbol: (r.group_id, r.size) for r in name_groups(q).collect()}
    assert got == {s: ("S00", 40) for s in symbols}

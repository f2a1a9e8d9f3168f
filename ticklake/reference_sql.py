"""Reference SQL of the queries, for DuckDB over the input tables (used by the tests).

Each query's SQL sits beside its code as `<package>/<query>.sql`. Its first
line may read `-- uses: a, b`: the queries it builds on by name. `compose`
expands those, transitively and in dependency order, into common table
expressions, so every composed text reads only the input tables.
"""

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$")


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.glob("*/*.sql")}


def names() -> list[str]:
    """Names of all queries and views that have reference SQL."""
    return sorted(_files())


def _read(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    first, _, rest = text.partition("\n")
    match = _USES.match(first.strip())
    if not match:
        return [], text.strip()
    uses = [u.strip() for u in match.group(1).split(",") if u.strip()]
    return uses, rest.strip()


def _split_with(body: str) -> tuple[bool, str, str]:
    """(recursive, ctes, select) of a query body that may start with WITH [RECURSIVE]."""
    m = re.match(r"(?is)^with\s+(recursive\s+)?", body)
    if not m:
        return False, "", body
    rest = body[m.end():]
    depth, i = 0, 0
    # Walk the CTE list until the top-level SELECT that follows it.
    while i < len(rest):
        ch = rest[i]
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "'":
            i = rest.index("'", i + 1)
        elif depth == 0 and re.match(r"(?i)\s*select\b", rest[i:]) and rest[i - 1] in " \n)":
            prefix = rest[:i].rstrip()
            if prefix.endswith(")"):
                return bool(m.group(1)), prefix, rest[i:].strip()
        i += 1
    raise ValueError("cannot split WITH clause")


def compose(name: str) -> str:
    """Self-contained DuckDB SQL of query `name`, reading only the input tables."""
    return compose_text(_files()[name].read_text())


def compose_text(text: str) -> str:
    """Self-contained DuckDB SQL of a query text whose `-- uses:` line names queries above."""
    first, _, rest = text.strip().partition("\n")
    match = _USES.match(first.strip())
    uses = [u.strip() for u in match.group(1).split(",") if u.strip()] if match else []
    body = rest.strip() if match else text.strip()
    order: list[str] = []

    def visit(n: str, seen: tuple = ()):
        if n in order:
            return
        if n in seen:
            raise ValueError(f"cycle through {n}")
        for dep in _read(n)[0]:
            visit(dep, seen + (n,))
        order.append(n)

    for dep in uses:
        visit(dep)
    recursive = False
    ctes = []
    for dep in order:
        rec, inner, select = _split_with(_read(dep)[1])
        recursive |= rec
        if inner:
            ctes.append(inner)
        ctes.append(f"{dep} AS (\n{select}\n)")
    rec, inner, select = _split_with(body)
    recursive |= rec
    if inner:
        ctes.append(inner)
    if not ctes:
        return select
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",\n".join(ctes) + "\n" + select

"""Order-insensitive comparison of a Spark result with DuckDB rows of the reference SQL."""

import datetime
import decimal
import math

import duckdb

INPUT_TABLES = ["snapshot_files", "snapshot_quotes", "file_done", "company_master", "search_terms", "snapshot_contents"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    left, right = normalize(spark_rows), normalize(ref_rows)
    if len(left) != len(right):
        ls, rs = set(left), set(right)
        only_l = [r for r in left if r not in rs][:limit]
        only_r = [r for r in right if r not in ls][:limit]
        return [f"row count {len(left)} != {len(right)}", f"only spark: {only_l}", f"only reference: {only_r}"]
    out = []
    for a, b in zip(left, right):
        if not _close(a, b):
            out.append(f"spark {a} != reference {b}")
            if len(out) >= limit:
                break
    return out

"""Helpers of the tests: tables as DuckDB views, and comparison of row lists.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["model_registry", "product_config", "strategy_weights", "experiment_arms",
          "catalog_lines", "score_entries", "score_entries_previous", "serving_state", "feedback_log", "user_affinity",
          "rec_requests"]


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return [tuple(_norm(x) for x in (item.values() if isinstance(item, dict) else item))
                if isinstance(item, (tuple, dict)) else _norm(item) for item in v]
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(result) -> list[tuple]:
    """Rows of a Spark DataFrame or a DuckDB relation as tuples of plain values."""
    if hasattr(result, "fetchall"):
        rows = [tuple(r) for r in result.fetchall()]
    else:
        rows = [tuple(r) for r in result.collect()]
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual: list[tuple], expected: list[tuple], key_len: int, rel: float = 1e-9):
    """Compare two row lists as sets keyed by their first ``key_len`` values."""
    def keyed(rows):
        out = {}
        for r in rows:
            idx = range(key_len) if isinstance(key_len, int) else key_len
            k = tuple(str(r[i]) for i in idx)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out
    a, e = keyed(actual), keyed(expected)
    missing = sorted(set(e) - set(a))[:5]
    extra = sorted(set(a) - set(e))[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(a)} vs {len(e)})"
    for k in e:
        assert len(a[k]) == len(e[k])
        for x, y in zip(a[k], e[k]):
            assert same_value(x, y, rel), (k, a[k], e[k])


def same_value(x, y, rel: float = 1e-9) -> bool:
    """Equal values, floats within a relative tolerance, lists and tuples element-wise."""
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(same_value(p, q, rel) for p, q in zip(x, y))
    return x == y or str(x) == str(y)

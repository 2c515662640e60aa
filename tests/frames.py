"""Helpers to compare query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

LIBRARY = Path(__file__).resolve().parent.parent / "costlens"

INPUT_TABLES = ["billing_lines", "account_list_lines", "sp_utilization_responses",
                "sp_recommendation_responses", "ri_recommendation_responses",
                "savings_plan_responses"]


def reference_sql(name: str) -> str:
    matches = list(LIBRARY.rglob(f"{name}.sql"))
    assert len(matches) == 1, name
    return matches[0].read_text()


def queries_with_sql() -> list[str]:
    return sorted(p.stem for p in LIBRARY.rglob("*.sql"))


def run_duckdb(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4))
                 for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-6) -> None:
    """Multiset equality with a relative tolerance on floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    a = sorted(([_norm(v) for v in r] for r in actual), key=_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)

"""Where the test tables lie, and comparison of Spark results with DuckDB's."""

from __future__ import annotations

import math
import os

import duckdb

TABLE_NAMES = ("ratings", "movies", "users", "reviews", "stopwords", "file_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, con, sql: str, digits: int = 9) -> int:
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
    return len(got)

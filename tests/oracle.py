"""Compare a Spark result with the DuckDB SQL that states it, over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

MONITORING_TABLES = [
    "antennas",
    "frequencies",
    "readings",
    "samples",
    "spectra",
    "traces",
    "arrivals",
    "polls",
    "processed_files",
    "ledger_lines",
    "file_samples",
    "load_log",
]
SQL_FOLDERS = [
    Path(__file__).resolve().parent.parent / "sitepulse" / "operators",
    Path(__file__).resolve().parent.parent / "sitepulse" / "streaming",
]


def sql_for(name: str) -> str | None:
    for folder in SQL_FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p.read_text()
    return None


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in MONITORING_TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.9g}")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Assert the Spark rows equal the SQL rows as multisets (floats within ``rel``)."""
    cols, expected = duck_rows(tables_dir, sql)
    got_rows = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = sorted((tuple(_norm(x) for x in r) for r in got_rows), key=lambda r: tuple(_key(x) for x in r))
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=lambda r: tuple(_key(x) for x in r))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

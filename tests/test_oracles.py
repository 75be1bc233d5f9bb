"""Every query with a DuckDB statement of its result matches it, on the small tables and
on the tables with NULLs, repeated rows and repeated keys."""

import pytest

from oracle import SQL_FOLDERS, compare, sql_for
from sitepulse import jobs, streaming

NAMES = sorted({p.stem for folder in SQL_FOLDERS for p in folder.glob("*.sql")})


def job_for(name):
    return getattr(jobs, name, None) or getattr(streaming, f"{name}_job")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_dir, name, scale):
    tables = str(data_dir / scale)
    compare(job_for(name)(spark, tables), tables, sql_for(name))

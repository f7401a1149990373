"""Every query that has reference SQL must return the same rows as DuckDB over the same tables."""

import pytest

from gridlens.plans import jobs
from tests.compare import SQL_DIR, mismatches, reference_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
JOB = {"distinct_members": "distinct_price_nodes"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    source = f"{data_dir}/{folder}"
    df = getattr(jobs, JOB.get(name, name))(spark, source)
    got = [tuple(r) for r in df.collect()]
    cols, want = reference_rows(source, name)
    assert list(df.columns) == cols
    assert mismatches(got, want) == []

"""Every job with a DuckDB statement returns exactly the statement's rows."""

import pytest

from airspace.plans import history, results, sql_definitions
from conftest import assert_same_bag, duck_tables, tables_dir

JOBS = {
    name: getattr(history, name, None) or getattr(results, name)
    for name in sql_definitions.sql_definitions()
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_definitions(spark, name, scale):
    folder = tables_dir(scale)
    df = JOBS[name](spark, folder)
    con = duck_tables(folder)
    rel = con.execute(sql_definitions.sql_definitions()[name])
    expected = rel.fetchall()
    cols = [d[0] for d in rel.description]
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_bag(df.collect(), expected, name)

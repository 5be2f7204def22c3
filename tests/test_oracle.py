"""Bronze merges and transfer tables against independent DuckDB SQL."""

import pytest

from conftest import bag, duck_views
from ledgerflow.oracle import ORACLE_SQL
from ledgerflow.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = getattr(jobs, name)(spark, root).collect()
    want = duck_views(root).execute(ORACLE_SQL[name]).fetchall()
    assert len(got) == len(want)
    assert bag(got) == bag(want)

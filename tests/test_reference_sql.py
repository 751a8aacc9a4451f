"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from skyscan import jobs
from skyscan.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duck

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder_name):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    cols, rows = duck(folder, SQL[name])
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, cols, rows)

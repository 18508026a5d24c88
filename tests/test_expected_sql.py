"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL on the same tables."""

import pytest

from ordersight.plans import detection, forecasting, governance, insight, quality, reports, warehouse
from tests.oracle import assert_same_rows, duck_rows

MODULES = [reports, detection, forecasting, governance, warehouse, insight, quality]


def _pairs():
    for module in MODULES:
        for name in dir(module):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if callable(getattr(module, name)) and not name.startswith("_") and isinstance(sql, str):
                yield pytest.param(getattr(module, name), sql, id=f"{module.__name__.split('.')[-1]}.{name}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", list(_pairs()))
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck_rows(data_dir, sql))

import pytest

from ordersight.operators import kpis
from ordersight.plans import reports
from ordersight.sources.order_extract import STANDARDIZED_LINES_SQL
from tests.oracle import assert_same_rows, duck_rows

SF = "sf0.01"


def _with_lines(sql: str) -> str:
    return f"WITH tx AS ({STANDARDIZED_LINES_SQL}) {sql}"


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/{SF}"


def test_otif_by_region_matches_duckdb(spark, sf_dir):
    got = reports.otif_by_region(spark, sf_dir)
    want = duck_rows(sf_dir, _with_lines(kpis.OTIF_BY_REGION_SQL))
    assert_same_rows(got, want)

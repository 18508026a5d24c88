from ordersight.plans import reports
from tests.oracle import assert_same_rows, duck_rows
from ordersight.sources.order_extract import STANDARDIZED_LINES_SQL

# First and latest version of every line extracted more than once, by brute force.
_CHANGES_SQL = f"""
WITH tx AS ({STANDARDIZED_LINES_SQL.replace("FROM order_lines", ", extracted_at, extract_file FROM order_lines")}),
v AS (SELECT order_item_id, count(DISTINCT extracted_at) AS n,
             arg_min(order_status, (extracted_at, extract_file)) AS first_status,
             arg_max(order_status, (extracted_at, extract_file)) AS latest_status,
             arg_max(ship_days_actual, (extracted_at, extract_file)) - arg_min(ship_days_actual, (extracted_at, extract_file)) AS added
      FROM tx WHERE order_item_id IS NOT NULL GROUP BY 1)
SELECT first_status, latest_status, count(*) AS lines, round_even(avg(added) * 100, 0) / 100 AS mean_added_ship_days
FROM v WHERE n > 1 GROUP BY 1, 2
"""


def test_reextract_status_changes_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(reports.reextract_status_changes(spark, data_dir), duck_rows(data_dir, _CHANGES_SQL))

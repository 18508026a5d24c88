"""Building small order-line tables for unit tests."""

from __future__ import annotations

import datetime as dt

from ordersight.sources.order_extract import CANONICAL_SCHEMA

# Values of a made-up order line for tests; they describe no real order or customer.
DEFAULTS = {
    "order_id": 1,
    "order_item_id": 1,
    "order_date": dt.datetime(2017, 10, 2, 10, 0),
    "shipping_date": dt.datetime(2017, 10, 4, 10, 0),
    "ship_days_actual": 2,
    "ship_days_scheduled": 2,
    "delivery_status": "Shipping on time",
    "late_delivery_risk": 0,
    "order_status": "COMPLETE",
    "shipping_mode": "Standard Class",
    "customer_id": 10,
    "customer_segment": "Consumer",
    "market": "Europe",
    "order_region": "Western Europe",
    "order_country": "France",
    "category_name": "Tents",
    "product_name": "Tent 1",
    "product_price": 100.0,
    "quantity": 1.0,
    "discount": 0.0,
    "sales": 100.0,
    "order_item_total": 100.0,
    "order_profit": 10.0,
    "benefit_per_order": 10.0,
}


def lines(spark, *rows: dict):
    """Standardized order lines: every row is the defaults updated with the given values."""
    data = []
    for i, row in enumerate(rows):
        values = {**DEFAULTS, "order_item_id": i + 1, **row}
        data.append(tuple(values[f.name] for f in CANONICAL_SCHEMA.fields))
    return spark.createDataFrame(data, CANONICAL_SCHEMA)

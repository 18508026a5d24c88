"""ordersight: order, shipping and demand analytics on Apache Spark.

The library is a set of DataFrame-to-DataFrame functions grouped by family:

* ``ordersight.sources``    reading and standardizing the order-line extract, sinks and logs
* ``ordersight.functions``  shared column expressions (rounding, seeded hashing, OTIF, money sums)
* ``ordersight.operators``  fault injection, weekly demand, quality gates, forecasting,
                            anomaly detection, KPI marts, warehouse model, insights, governance
* ``ordersight.plans``      stage jobs that compose operators over a folder of input tables
* ``ordersight.streaming``  Structured Streaming jobs over the order-line stream
"""

__version__ = "0.1.0"

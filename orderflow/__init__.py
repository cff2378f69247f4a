"""orderflow: batch and streaming analytics for online-shop event data on Apache Spark.

Raw order, payment, profile, stock and click events are cleaned into typed silver
tables, aggregated into gold tables, modelled into staging views, facts and
dimensions, and summarised into report datasets and data checks. Every step is a
plain function over DataFrames built from Spark's own expressions, so Catalyst
plans and optimises the whole chain.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]

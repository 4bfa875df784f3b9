"""visitlens: e-commerce clickstream analytics on Spark.

Batch jobs rank product categories by clicks, orders and payments, find the
sessions that drive each leading category, and measure page-to-page
conversion along a target flow.  Streaming jobs ingest a raw ad-click log,
keep daily per-user/per-ad counters and maintain a durable blacklist.

Everything is written as plain DataFrame -> DataFrame functions so that the
same logic serves batch jobs, micro-batches and tests.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

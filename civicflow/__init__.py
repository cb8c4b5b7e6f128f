"""civicflow: municipal public-records pipelines on Spark.

Landing, typing, fingerprinting and idempotent loading of eviction notices and
service requests; data-quality checks; type-2 supervisor history; duplicate
detection; text, vector and hybrid search; and district accountability
reports.  Every job is a DataFrame-to-DataFrame function, so Catalyst plans it
and executors do the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

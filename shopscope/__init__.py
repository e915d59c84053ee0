"""shopscope: retail transaction analytics on Apache Spark.

Cleans raw invoice lines, filters them the way a sales dashboard does, reports revenue by
month, country, weekday, hour and product, segments customers by recency, frequency and
spend with k-means, and profiles the numeric columns. Every step is a DataFrame function
that composes with ``DataFrame.transform``; the heavy lifting stays inside Spark.
"""

from shopscope.session import build_session, new_work_dir, work_root

__all__ = ["build_session", "new_work_dir", "work_root"]

"""Reference SQL (DuckDB dialect) for the incremental and partitioned-write jobs."""

from __future__ import annotations

from shopscope.plans.reports_sql import WITH_CLEAN

CLEAN_LINES_BY_MONTH_SQL = WITH_CLEAN + """
SELECT invoice_month, count(*) AS lines, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue
FROM clean GROUP BY invoice_month"""

CUSTOMER_TOTALS_SQL = WITH_CLEAN + """
SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       count(DISTINCT invoice_no) AS frequency, CAST(sum(line_total) AS DECIMAL(38, 4)) AS monetary,
       count(*) AS lines
FROM clean GROUP BY customer_id"""

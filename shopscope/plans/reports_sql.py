"""Reference SQL (DuckDB dialect) for the dashboard reports, used to test the Spark jobs.

Each constant is one statement over the raw tables, exposed as views named after them
(``invoice_lines``). They restate each report from its definition, independently of the
DataFrame code: same cleaning rules, default filters, exact decimal sums.
"""

from __future__ import annotations

# Raw lines with the parsed time and the first cleaning rule each line breaks.
CHECKED_LINES_CTE = r"""
checked AS (
    SELECT *,
        CASE
            WHEN ts IS NULL THEN 'bad_date'
            WHEN CustomerID IS NULL THEN 'no_customer'
            WHEN NOT (coalesce(Quantity > 0, false)
                      AND coalesce(UnitPrice > 0 AND NOT isnan(UnitPrice), false)) THEN 'not_positive'
        END AS reason
    FROM (
        SELECT *,
            CASE
                WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                    THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(InvoiceDate, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                    THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
            END AS ts
        FROM invoice_lines
    )
)"""

CLEAN_LINES_CTE = CHECKED_LINES_CTE + r""",
clean AS (
    SELECT
        InvoiceNo AS invoice_no,
        StockCode AS stock_code,
        Description AS description,
        CAST(Quantity AS INTEGER) AS quantity,
        CAST(ts AS TIMESTAMP) AS invoice_ts,
        CAST(UnitPrice AS DECIMAL(18, 4)) AS unit_price,
        CAST(trunc(CustomerID) AS BIGINT) AS customer_id,
        Country AS country,
        CAST(CAST(Quantity AS DECIMAL(10, 0)) * CAST(UnitPrice AS DECIMAL(18, 4)) AS DECIMAL(29, 4)) AS line_total,
        CAST(date_trunc('month', ts) AS DATE) AS invoice_month,
        CAST(year(ts) AS INTEGER) AS year,
        CAST(month(ts) AS INTEGER) AS month,
        dayname(ts) AS day_name,
        CAST(hour(ts) AS INTEGER) AS hour,
        SourceFile AS source_file,
        CAST(ReceivedAt AS TIMESTAMP) AS received_at
    FROM checked
    WHERE reason IS NULL
),
filtered AS (
    SELECT * FROM clean WHERE invoice_no IS NOT NULL
)"""

WITH_CLEAN = "WITH" + CLEAN_LINES_CTE + "\n"

CLEAN_LINES_SQL = WITH_CLEAN + "SELECT * FROM clean"

CLEANING_REJECTS_SQL = "WITH" + CHECKED_LINES_CTE + r"""
SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
       CAST(Quantity AS INTEGER) AS quantity, InvoiceDate AS invoice_date,
       UnitPrice AS unit_price, CustomerID AS customer_id, Country AS country,
       SourceFile AS source_file, CAST(ReceivedAt AS TIMESTAMP) AS received_at, reason
FROM checked WHERE reason IS NOT NULL"""

REJECTED_LINE_COUNTS_SQL = "WITH" + CHECKED_LINES_CTE + r"""
SELECT SourceFile AS source_file,
       count(*) AS raw_lines,
       count(*) FILTER (WHERE reason IS NULL) AS kept_lines,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'no_customer') AS no_customer,
       count(*) FILTER (WHERE reason = 'not_positive') AS not_positive
FROM checked GROUP BY SourceFile"""

LIST_COUNTRIES_SQL = WITH_CLEAN + """
SELECT DISTINCT country FROM clean WHERE country IS NOT NULL ORDER BY country"""

FILTER_BOUNDS_SQL = WITH_CLEAN + """
SELECT CAST(min(invoice_ts) AS DATE) AS min_date, CAST(max(invoice_ts) AS DATE) AS max_date,
       CAST(floor(max(line_total)) AS BIGINT) AS max_line_total
FROM clean"""

GERMANY_LINES_SQL = WITH_CLEAN + "SELECT * FROM clean WHERE country = 'Germany'"

NOVEMBER_2022_LINES_SQL = WITH_CLEAN + """
SELECT * FROM clean
WHERE invoice_ts >= TIMESTAMP '2022-11-01 00:00:00' AND invoice_ts < TIMESTAMP '2022-12-01 00:00:00'"""

LANTERN_OR_CREME_LINES_SQL = WITH_CLEAN + """
SELECT * FROM clean WHERE regexp_matches(description, 'lantern|crème', 'i')"""

INVOICES_OVER_1000_LINES_SQL = WITH_CLEAN + """
SELECT c.* FROM clean c
JOIN (SELECT invoice_no FROM clean WHERE invoice_no IS NOT NULL
      GROUP BY invoice_no HAVING sum(line_total) >= 1000) t USING (invoice_no)"""

DEFAULT_FILTERED_LINES_SQL = WITH_CLEAN + "SELECT * FROM filtered"

INVOICE_TOTALS_SQL = WITH_CLEAN + """
SELECT invoice_no, count(*) AS lines, CAST(sum(line_total) AS DECIMAL(38, 4)) AS total,
       min(invoice_ts) AS first_ts, count(DISTINCT customer_id) AS customers
FROM filtered GROUP BY invoice_no"""

LATE_ARRIVALS_SQL = WITH_CLEAN + """
SELECT invoice_no, stock_code, invoice_ts, received_at, source_file,
       CAST((epoch_us(received_at) - epoch_us(invoice_ts)) // 60000000 AS BIGINT) AS delay_minutes
FROM clean WHERE received_at > invoice_ts + INTERVAL 24 HOUR"""

PREVIEW_SQL = WITH_CLEAN + """
SELECT * FROM filtered
ORDER BY invoice_ts NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST,
         description NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
         customer_id NULLS FIRST, country NULLS FIRST, line_total NULLS FIRST,
         invoice_month NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day_name NULLS FIRST,
         hour NULLS FIRST, source_file NULLS FIRST, received_at NULLS FIRST
LIMIT 50"""

SELECT_NUMERIC_SQL = WITH_CLEAN + """
SELECT quantity, unit_price, customer_id, line_total, year, month, hour FROM filtered"""

NUMERIC = ["quantity", "unit_price", "customer_id", "line_total", "year", "month", "hour"]

DESCRIBE_NUMERIC_SQL = WITH_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count,
       round_even(CAST(avg({c}) AS DOUBLE), 2) AS mean,
       round_even(stddev_samp(CAST({c} AS DOUBLE)), 2) AS std,
       round_even(CAST(min({c}) AS DOUBLE), 2) AS min,
       round_even(quantile_cont(CAST({c} AS DOUBLE), 0.25), 2) AS p25,
       round_even(quantile_cont(CAST({c} AS DOUBLE), 0.5), 2) AS p50,
       round_even(quantile_cont(CAST({c} AS DOUBLE), 0.75), 2) AS p75,
       round_even(CAST(max({c}) AS DOUBLE), 2) AS max
FROM filtered"""
    for c in NUMERIC
)

DESCRIBE_BY_COUNTRY_SQL = WITH_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT country, '{c}' AS column_name, count({c}) AS count,
       CAST(avg({c}) AS DOUBLE) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS std,
       CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75,
       CAST(max({c}) AS DOUBLE) AS max
FROM filtered WHERE country IS NOT NULL GROUP BY country"""
    for c in ["quantity", "unit_price", "line_total"]
)


def _corr_cell(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN count({a}) >= 2 AND var_pop(CAST({a} AS DOUBLE)) > 0 THEN 1.0 END"
    r = f"corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"
    return f"CASE WHEN isnan({r}) THEN NULL ELSE {r} END"


CORRELATION_MATRIX_SQL = WITH_CLEAN + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_name, "
    + ", ".join(f"CAST({_corr_cell(a, b)} AS DOUBLE) AS {b}" for b in NUMERIC)
    + " FROM filtered"
    for a in NUMERIC
)

SALES_KPIS_SQL = WITH_CLEAN + """
SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 4)) AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(CAST(sum(line_total) AS DOUBLE) / nullif(count(DISTINCT invoice_no), 0), 0) AS avg_order_value
FROM filtered"""

COUNTRY_KPIS_SQL = WITH_CLEAN + """
SELECT country, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(line_total) AS DOUBLE) / count(DISTINCT invoice_no) AS avg_order_value
FROM filtered WHERE country IS NOT NULL GROUP BY country"""

MONTHLY_REVENUE_SQL = WITH_CLEAN + """
SELECT invoice_month, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue
FROM filtered GROUP BY invoice_month ORDER BY invoice_month"""

MONTHLY_KPIS_SQL = WITH_CLEAN + """
SELECT invoice_month, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(line_total) AS DOUBLE) / count(DISTINCT invoice_no) AS avg_order_value
FROM filtered GROUP BY invoice_month ORDER BY invoice_month"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = WITH_CLEAN + """
SELECT country, invoice_month, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue
FROM filtered WHERE country IS NOT NULL GROUP BY country, invoice_month"""

TOP_COUNTRIES_SQL = WITH_CLEAN + """
SELECT country, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue
FROM filtered WHERE country IS NOT NULL GROUP BY country
ORDER BY revenue DESC, country LIMIT 10"""

TOP_PRODUCTS_SQL = WITH_CLEAN + """
SELECT description, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue
FROM filtered WHERE description IS NOT NULL GROUP BY description
ORDER BY revenue DESC, description LIMIT 10"""

TOP_PRODUCTS_BY_COUNTRY_SQL = WITH_CLEAN + """
SELECT country, CAST(rank AS INTEGER) AS rank, description, revenue FROM (
    SELECT country, description, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue,
           row_number() OVER (PARTITION BY country ORDER BY sum(line_total) DESC, description) AS rank
    FROM filtered WHERE country IS NOT NULL AND description IS NOT NULL
    GROUP BY country, description
) WHERE rank <= 10"""

PRODUCT_MONTHLY_REVENUE_SQL = WITH_CLEAN + """
SELECT description, invoice_month, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM filtered WHERE description IS NOT NULL GROUP BY description, invoice_month"""

BOUGHT_TOGETHER_SQL = WITH_CLEAN + """, baskets AS (
    SELECT DISTINCT invoice_no, description FROM filtered WHERE description IS NOT NULL
)
SELECT * FROM (
    SELECT a.description,
           CAST(row_number() OVER (PARTITION BY a.description ORDER BY count(*) DESC, b.description) AS INTEGER) AS rank,
           b.description AS other, count(*) AS invoices
    FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.description <> b.description
    GROUP BY a.description, b.description
) WHERE rank <= 10"""

CUSTOMER_RETENTION_SQL = WITH_CLEAN + """, firsts AS (
    SELECT customer_id, min(invoice_month) AS cohort FROM filtered GROUP BY customer_id
), counted AS (
    SELECT cohort, CAST(date_diff('month', cohort, invoice_month) AS INTEGER) AS months_since,
           count(DISTINCT customer_id) AS customers, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue
    FROM filtered JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT c.*, c.customers / s.customers AS share
FROM counted c JOIN counted s ON s.cohort = c.cohort AND s.months_since = 0"""

WEEKDAYS = """(VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
        (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) AS d(day_no, day_name)"""

WEEKDAY_REVENUE_SQL = WITH_CLEAN + f"""
SELECT CAST(d.day_no AS INTEGER) AS day_no, d.day_name, r.revenue
FROM {WEEKDAYS}
LEFT JOIN (SELECT isodow(invoice_ts) AS day_no, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue
           FROM filtered GROUP BY 1) r USING (day_no)
ORDER BY day_no"""

HOURLY_REVENUE_SQL = WITH_CLEAN + """
SELECT hour, CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue
FROM filtered GROUP BY hour ORDER BY hour"""

WEEKDAY_HOUR_REVENUE_SQL = WITH_CLEAN + f"""
SELECT CAST(d.day_no AS INTEGER) AS day_no, d.day_name, {", ".join(f"r.h{h:02d}" for h in range(24))}
FROM {WEEKDAYS}
LEFT JOIN (SELECT isodow(invoice_ts) AS day_no,
           {", ".join(f"CAST(coalesce(sum(line_total) FILTER (WHERE hour = {h}), 0) AS DECIMAL(38, 4)) AS h{h:02d}" for h in range(24))}
           FROM filtered GROUP BY 1) r USING (day_no)
ORDER BY day_no"""

REVENUE_RECONCILIATION_SQL = WITH_CLEAN + """
, t AS (SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 4)) AS total FROM filtered),
parts AS (
    SELECT 'total' AS breakdown, total AS revenue FROM t
    UNION ALL SELECT 'month', coalesce(sum(line_total), 0) FROM filtered
    UNION ALL SELECT 'weekday', coalesce(sum(line_total), 0) FROM filtered WHERE invoice_ts IS NOT NULL
    UNION ALL SELECT 'hour', coalesce(sum(line_total), 0) FROM filtered
    UNION ALL SELECT 'weekday_hour', coalesce(sum(line_total), 0) FROM filtered WHERE invoice_ts IS NOT NULL
    UNION ALL SELECT 'country', coalesce(sum(line_total), 0) FROM filtered WHERE country IS NOT NULL
    UNION ALL SELECT 'product', coalesce(sum(line_total), 0) FROM filtered WHERE description IS NOT NULL
)
SELECT breakdown, CAST(revenue AS DECIMAL(38, 4)) AS revenue, revenue = (SELECT total FROM t) AS matches
FROM parts"""

# Clean lines and, with the sign of the quantity turned, cancelled lines.
_RETURNED_CTE = CLEAN_LINES_CTE + """,
returned_lines AS (SELECT * REPLACE (-CAST(Quantity AS BIGINT) AS Quantity) FROM invoice_lines),""" + (
    CLEAN_LINES_CTE.replace("invoice_lines", "returned_lines")
    .replace("checked", "checked_returns")
    .replace("clean", "cancelled")
    .replace("filtered", "filtered_returns")
)

CANCELLED_PURCHASES_SQL = "WITH" + _RETURNED_CTE + """,
sold AS (
    SELECT customer_id, stock_code, invoice_ts, min(invoice_no) AS purchase_invoice_no
    FROM clean GROUP BY ALL
)
SELECT c.invoice_no, c.stock_code, c.customer_id, c.unit_price, c.invoice_ts AS cancelled_ts,
       CAST(c.quantity AS BIGINT) AS units, CAST(c.line_total AS DECIMAL(38, 4)) AS value,
       s.invoice_ts AS purchase_ts, s.purchase_invoice_no
FROM cancelled c ASOF LEFT JOIN sold s
  ON c.customer_id = s.customer_id AND c.stock_code = s.stock_code AND c.invoice_ts >= s.invoice_ts"""

MONTHLY_NET_REVENUE_SQL = "WITH" + _RETURNED_CTE + """,
all_lines AS (
    SELECT * EXCLUDE (source_file, received_at), true AS sale FROM clean WHERE invoice_no IS NOT NULL
    UNION ALL
    SELECT * EXCLUDE (source_file, received_at), false FROM cancelled WHERE invoice_no IS NOT NULL
),
distinct_lines AS (SELECT DISTINCT * FROM all_lines),
reported AS (SELECT invoice_month, sum(line_total) AS amount FROM all_lines WHERE sale GROUP BY 1),
once AS (
    SELECT invoice_month, coalesce(sum(line_total) FILTER (WHERE sale), 0) AS sold,
           coalesce(sum(line_total) FILTER (WHERE NOT sale), 0) AS returned
    FROM distinct_lines GROUP BY 1
)
SELECT invoice_month, CAST(coalesce(amount, 0) AS DECIMAL(38, 4)) AS reported,
       CAST(coalesce(amount, 0) - sold AS DECIMAL(38, 4)) AS repeated,
       CAST(returned AS DECIMAL(38, 4)) AS cancelled, CAST(sold - returned AS DECIMAL(38, 4)) AS net
FROM once LEFT JOIN reported USING (invoice_month)"""

"""Reference SQL (DuckDB dialect) for RFM and the reproducible k-means, used in tests.

The clustering rounds are unrolled into CTE pairs (assign, then update), each centroid
table materialized, exactly as the reproducible method defines them: points rounded to
six decimals, starting centroids by smallest MD5 of the id text, ties to the lower
cluster number, means rounded half away from zero in integer micro-units.
"""

from __future__ import annotations

from shopscope.plans.reports_sql import CLEAN_LINES_CTE

RFM_CTE = CLEAN_LINES_CTE + """,
activity AS (
    SELECT customer_id, max(invoice_ts) AS last_ts, count(DISTINCT invoice_no) AS frequency,
           CAST(sum(line_total) AS DECIMAL(38, 4)) AS monetary
    FROM clean GROUP BY customer_id
),
rfm AS (
    SELECT customer_id,
           CAST((epoch_us((SELECT max(last_ts) FROM activity)) - epoch_us(last_ts)) // 86400000000 AS BIGINT) AS recency,
           frequency, monetary
    FROM activity
),
valid AS (SELECT * FROM rfm WHERE recency >= 0 AND monetary > 0),
feat AS (
    SELECT customer_id, monetary, CAST(recency AS DOUBLE) AS f_recency,
           CAST(frequency AS DOUBLE) AS f_frequency, ln(1 + CAST(monetary AS DOUBLE)) AS f_monetary
    FROM valid
),
stats AS (
    SELECT avg(f_recency) AS m0, stddev_pop(f_recency) AS s0,
           avg(f_frequency) AS m1, stddev_pop(f_frequency) AS s1,
           avg(f_monetary) AS m2, stddev_pop(f_monetary) AS s2
    FROM feat
),
z AS (
    SELECT customer_id,
           CASE WHEN s0 = 0 THEN f_recency - m0 ELSE (f_recency - m0) / s0 END AS z_recency,
           CASE WHEN s1 = 0 THEN f_frequency - m1 ELSE (f_frequency - m1) / s1 END AS z_frequency,
           CASE WHEN s2 = 0 THEN f_monetary - m2 ELSE (f_monetary - m2) / s2 END AS z_monetary
    FROM feat, stats
)"""

RFM_TABLE_SQL = "WITH" + RFM_CTE + "\nSELECT * FROM rfm"
VALID_RFM_SQL = "WITH" + RFM_CTE + "\nSELECT * FROM valid"
RFM_FEATURES_SQL = "WITH" + RFM_CTE + "\nSELECT * FROM feat"
STANDARDIZED_RFM_SQL = "WITH" + RFM_CTE + "\nSELECT * FROM z"


def _dist(p: str, c: str) -> str:
    return (
        f"({p}.p0 - {c}.x) * ({p}.p0 - {c}.x) + ({p}.p1 - {c}.y) * ({p}.p1 - {c}.y)"
        f" + ({p}.p2 - {c}.zz) * ({p}.p2 - {c}.zz)"
    )


def _mean(u: str) -> str:
    s = f"sum({u})"
    return f"CAST(sign({s}) * ((abs({s}) * 2 + count(*)) // (count(*) * 2)) AS DOUBLE) / CAST(1000000 AS DOUBLE)"


def unrolled_kmeans_ctes(k: int, rounds: int = 10, tag: str = "") -> str:
    """CTEs ``{tag}assigned`` (customer_id, cluster, d) from ``z`` for one k."""
    t = tag
    parts = [
        f"""{t}pts AS (
    SELECT customer_id, p0, p1, p2,
           CAST(round(p0 * 1000000) AS BIGINT) AS u0, CAST(round(p1 * 1000000) AS BIGINT) AS u1,
           CAST(round(p2 * 1000000) AS BIGINT) AS u2
    FROM (SELECT customer_id, round(z_recency, 6) AS p0, round(z_frequency, 6) AS p1,
                 round(z_monetary, 6) AS p2 FROM z)
)""",
        f"""{t}c0 AS MATERIALIZED (
    SELECT CAST(row_number() OVER (ORDER BY md5(CAST(customer_id AS VARCHAR))) - 1 AS INTEGER) AS cluster,
           p0 AS x, p1 AS y, p2 AS zz
    FROM {t}pts ORDER BY md5(CAST(customer_id AS VARCHAR)) LIMIT {k}
)""",
    ]
    for r in range(1, rounds + 2):
        parts.append(
            f"""{t}a{r} AS (
    SELECT p.customer_id, p.u0, p.u1, p.u2, c.cluster, {_dist('p', 'c')} AS d
    FROM {t}pts p, {t}c{r - 1} c
    QUALIFY row_number() OVER (PARTITION BY p.customer_id ORDER BY {_dist('p', 'c')}, c.cluster) = 1
)"""
        )
        if r <= rounds:
            parts.append(
                f"""{t}c{r} AS MATERIALIZED (
    SELECT c.cluster, coalesce(m.x, c.x) AS x, coalesce(m.y, c.y) AS y, coalesce(m.zz, c.zz) AS zz
    FROM {t}c{r - 1} c LEFT JOIN (
        SELECT cluster, {_mean('u0')} AS x, {_mean('u1')} AS y, {_mean('u2')} AS zz
        FROM {t}a{r} GROUP BY cluster
    ) m USING (cluster)
)"""
            )
    parts.append(f"{t}assigned AS (SELECT customer_id, cluster, d FROM {t}a{rounds + 1})")
    return ",\n".join(parts)


KMEANS_CTE = RFM_CTE + ",\n" + unrolled_kmeans_ctes(4)

KMEANS_EXACT_SQL = "WITH" + KMEANS_CTE + "\nSELECT customer_id, cluster FROM assigned"

KMEANS_COST_BY_K_SQL = (
    "WITH"
    + RFM_CTE
    + ",\n"
    + ",\n".join(unrolled_kmeans_ctes(k, tag=f"k{k}_") for k in range(2, 9))
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT {k} AS k, sum(d) AS cost, CAST(count(DISTINCT cluster) AS INTEGER) AS clusters "
        f"FROM k{k}_assigned"
        for k in range(2, 9)
    )
)

DEFAULT_LABELS_SQL = """SELECT * FROM (VALUES (1, '🏆 Champions'), (2, '🟢 Loyal'), (3, '🟡 Potential'),
        (4, '🟠 At Risk'), (5, '🔵 New'), (6, '⚫ Hibernating'), (7, '🧊 Lost'), (8, '💤 Others'))
    AS l(rank, label)"""


def ranked_ctes(k: int, labels_sql: str) -> str:
    """CTEs through ``segments`` (customers with cluster and label) for one k."""
    return RFM_CTE + ",\n" + unrolled_kmeans_ctes(k) + f""",
clustered AS (SELECT v.*, a.cluster FROM valid v JOIN assigned a USING (customer_id)),
ranks AS (
    SELECT cluster,
           CAST(row_number() OVER (ORDER BY sum(monetary) / count(*) DESC, min(customer_id)) AS INTEGER) AS rank,
           CAST(sum(recency) AS DOUBLE) / count(*) AS recency,
           CAST(sum(frequency) AS DOUBLE) / count(*) AS frequency,
           CAST(sum(monetary) AS DOUBLE) / count(*) AS monetary
    FROM clustered GROUP BY cluster
),
labels AS ({labels_sql}),
segments AS (
    SELECT c.customer_id, c.recency, c.frequency, c.monetary, c.cluster,
           coalesce(l.label, 'Segment ' || CAST(c.cluster AS VARCHAR)) AS segment
    FROM clustered c JOIN ranks r USING (cluster) LEFT JOIN labels l ON l.rank = r.rank
)"""


RANKED_CTE = ranked_ctes(4, DEFAULT_LABELS_SQL)

TRICKY_SEGMENTS_CSV_SQL = "WITH" + ranked_ctes(
    7, "SELECT DISTINCT rank, label FROM segment_names WHERE label_set = 'tricky'"
) + """
SELECT customer_id AS CustomerID, recency AS Recency, frequency AS Frequency,
       monetary AS Monetary, cluster AS Cluster, segment AS Segment
FROM segments"""

RANK_CLUSTERS_SQL = "WITH" + RANKED_CTE + "\nSELECT * FROM ranks"

LABEL_SEGMENTS_SQL = "WITH" + RANKED_CTE + "\nSELECT * FROM segments"

# The same segmentation of the lines before the latest month only.
EARLIER_RANKED_CTE = RANKED_CTE.replace(
    "FROM clean GROUP BY customer_id",
    "FROM clean WHERE invoice_ts < (SELECT max(invoice_month) FROM clean) GROUP BY customer_id",
)

SEGMENT_CHANGES_SQL = f"""
SELECT customer_id, e.segment AS old_segment, l.segment AS new_segment
FROM (WITH {EARLIER_RANKED_CTE} SELECT * FROM segments) e JOIN ({LABEL_SEGMENTS_SQL}) l USING (customer_id)
WHERE e.segment <> l.segment"""

SAVED_SEGMENTS_SQL = "WITH" + EARLIER_RANKED_CTE + f""",
today AS (
    SELECT customer_id, max(invoice_ts) AS last_ts, count(DISTINCT invoice_no) AS frequency,
           CAST(sum(line_total) AS DECIMAL(38, 4)) AS monetary
    FROM clean GROUP BY customer_id
),
figures AS (
    SELECT customer_id, frequency, monetary,
           CAST((epoch_us((SELECT max(last_ts) FROM today)) - epoch_us(last_ts)) // 86400000000 AS BIGINT) AS recency
    FROM today
),
points AS (
    SELECT figures.*, round((recency - m0) / CASE WHEN s0 = 0 THEN 1 ELSE s0 END, 6) AS p0,
           round((frequency - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END, 6) AS p1,
           round((ln(1 + CAST(monetary AS DOUBLE)) - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END, 6) AS p2
    FROM figures, stats
),
saved AS (SELECT DISTINCT c.*, s.segment FROM c10 c JOIN segments s USING (cluster))
SELECT p.customer_id, p.recency, p.frequency, p.monetary, c.cluster, c.segment
FROM points p, saved c
QUALIFY row_number() OVER (PARTITION BY p.customer_id ORDER BY {_dist('p', 'c')}, c.cluster) = 1"""

SEGMENT_SUMMARY_SQL = "WITH" + RANKED_CTE + """
SELECT cluster, segment,
       CAST(round_even(CAST(sum(recency) AS DECIMAL(38, 0)) / count(*), 2) AS DOUBLE) AS recency,
       CAST(round_even(CAST(sum(frequency) AS DECIMAL(38, 0)) / count(*), 2) AS DOUBLE) AS frequency,
       CAST(round_even(sum(monetary) / count(*), 2) AS DOUBLE) AS monetary
FROM segments GROUP BY cluster, segment ORDER BY cluster"""

SEGMENT_REVENUE_BY_MONTH_SQL = "WITH" + RANKED_CTE + """
SELECT s.segment, c.invoice_month, CAST(sum(c.line_total) AS DECIMAL(38, 4)) AS revenue,
       count(DISTINCT c.customer_id) AS customers
FROM clean c JOIN segments s USING (customer_id)
GROUP BY s.segment, c.invoice_month"""

SEGMENT_COUNTRY_MIX_SQL = "WITH" + RANKED_CTE + """
SELECT s.segment, c.country, count(DISTINCT c.customer_id) AS customers,
       CAST(sum(c.line_total) AS DECIMAL(38, 4)) AS revenue
FROM clean c JOIN segments s USING (customer_id)
WHERE c.country IS NOT NULL
GROUP BY s.segment, c.country"""

"""Reference SQL shared by the plans' own tests.

Each query in ``tillroll.plans`` that can be stated in SQL has a constant beside
its code. They run in DuckDB over views named after the stored tables
(``invoice_lines``, ``landed_lines``, ``action_playbook``) and are compared with
the Spark result in the tests. This module holds the common-table expressions
of the cleaning chain that most of them start from.
"""

from __future__ import annotations

# Cleaning chain: distinct lines, return split, quantity and price filters,
# global price fence, description fill, guest flag and line revenue.
CLEANING_CTES = """
distinct_lines AS (
    SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_ts,
           unit_price, customer_id, country, received_ts
    FROM invoice_lines
),
tagged AS (
    SELECT *, CAST(CASE WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 1 ELSE 0 END AS INTEGER)
              AS is_return
    FROM distinct_lines
),
returns AS (
    SELECT * EXCLUDE (is_return) FROM tagged WHERE is_return = 1
),
positive AS (
    SELECT * EXCLUDE (is_return) FROM tagged WHERE is_return = 0 AND quantity > 0
),
priced AS (
    SELECT * FROM positive WHERE unit_price >= 0.01
),
fence AS (
    SELECT q1, q3, CAST(round(q3 + 5.0 * (q3 - q1), 4) AS DECIMAL(18,4)) AS price_cap
    FROM (SELECT quantile_cont(CAST(unit_price AS DOUBLE), 0.25) AS q1,
                 quantile_cont(CAST(unit_price AS DOUBLE), 0.75) AS q3
          FROM priced)
),
capped AS (
    SELECT p.invoice_no, p.stock_code, p.description, p.quantity, p.invoice_ts,
           CASE WHEN p.unit_price > f.price_cap THEN f.price_cap ELSE p.unit_price END AS unit_price,
           p.customer_id, p.country, p.received_ts, f.price_cap
    FROM priced p CROSS JOIN fence f
),
fill AS (
    SELECT stock_code, description AS fill_description
    FROM (SELECT stock_code, description,
                 row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn
          FROM (SELECT stock_code, description, count(*) AS n
                FROM capped WHERE description IS NOT NULL
                GROUP BY stock_code, description))
    WHERE rn = 1
),
filled AS (
    SELECT c.invoice_no, c.stock_code, coalesce(c.description, f.fill_description) AS description,
           c.quantity, c.invoice_ts, c.unit_price, c.customer_id, c.country, c.received_ts,
           c.description IS NULL AS was_null
    FROM capped c LEFT JOIN fill f ON c.stock_code = f.stock_code
),
sales AS (
    SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id,
           country, received_ts,
           CAST(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_guest,
           CAST(quantity * unit_price AS DECIMAL(38,4)) AS line_revenue
    FROM filled
),
identified AS (
    SELECT * FROM sales WHERE customer_id IS NOT NULL
)
"""


def with_cleaning(body: str, extra_ctes: str = "") -> str:
    """A full statement: the cleaning CTEs, any extra CTEs, then ``body``."""
    ctes = CLEANING_CTES.strip()
    if extra_ctes.strip():
        ctes = ctes + ",\n" + extra_ctes.strip()
    return f"WITH {ctes}\n{body.strip()}\n"


# Per-customer activity and the default snapshot (latest purchase plus 24 hours).
RFM_CTES = """
snapshot AS (
    SELECT max(invoice_ts) + INTERVAL 1 DAY AS snapshot FROM identified
),
activity AS (
    SELECT customer_id, min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase,
           CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
           CAST(sum(line_revenue) AS DECIMAL(38,4)) AS monetary
    FROM identified GROUP BY customer_id
),
rfm AS (
    SELECT a.customer_id,
           CAST((epoch_us(s.snapshot) - epoch_us(a.last_purchase)) // 86400000000 AS BIGINT) AS recency,
           a.frequency, a.monetary, a.first_purchase,
           CAST((epoch_us(s.snapshot) - epoch_us(a.first_purchase)) // 86400000000 AS BIGINT) AS tenure_days
    FROM activity a CROSS JOIN snapshot s
)
"""


# RFM scores: recency on value quantile edges, frequency and spend on ranks.
SCORE_CTES = """
recency_edges AS (
    SELECT quantile_cont(CAST(recency AS DOUBLE), 0.2) AS e1,
           quantile_cont(CAST(recency AS DOUBLE), 0.4) AS e2,
           quantile_cont(CAST(recency AS DOUBLE), 0.6) AS e3,
           quantile_cont(CAST(recency AS DOUBLE), 0.8) AS e4
    FROM rfm
),
ranked AS (
    SELECT customer_id, recency, frequency, monetary,
           row_number() OVER (ORDER BY frequency, customer_id) AS rf,
           row_number() OVER (ORDER BY monetary, customer_id) AS rm,
           count(*) OVER () AS n
    FROM rfm
),
scores AS (
    SELECT r.customer_id,
           CAST(5 - ((e.e1 < r.recency)::INT + (e.e2 < r.recency)::INT
                     + (e.e3 < r.recency)::INT + (e.e4 < r.recency)::INT) AS INTEGER) AS r_score,
           CAST(CASE WHEN r.n <= 1 THEN 1
                     ELSE greatest(1, (5 * (r.rf - 1) + r.n - 2) // (r.n - 1)) END AS INTEGER) AS f_score,
           CAST(CASE WHEN r.n <= 1 THEN 1
                     ELSE greatest(1, (5 * (r.rm - 1) + r.n - 2) // (r.n - 1)) END AS INTEGER) AS m_score
    FROM ranked r CROSS JOIN recency_edges e
),
rfm_scored AS (
    SELECT customer_id, r_score, f_score, m_score,
           CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
           CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment
    FROM scores
)
"""

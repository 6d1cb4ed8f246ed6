"""Reference SQL (DuckDB dialect) stating what the core jobs return.

Each constant is a complete query over views named like the input tables
(``card_txns``, ``cardholders``, ``category_list``). They restate the rules
row by row in plain SQL, with exact integer arithmetic for shares, and serve
as brute-force expectations in the tests; the library itself never runs them.
"""

#: Cleaning verdicts, accepted rows and the mart as a chain of CTEs.
CLEANING_AND_MART_CTES = r"""
hashed AS (
  SELECT txn_id, customer_id, txn_date, merchant_id, merchant_category, amount,
         sha256(concat_ws('||', coalesce(txn_id, ''), coalesce(customer_id, ''), coalesce(txn_date, ''),
                coalesce(merchant_id, ''), coalesce(merchant_category, ''), coalesce(amount, ''))) AS row_hash
  FROM card_txns
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY
           txn_date ASC NULLS FIRST, merchant_id ASC NULLS FIRST, amount ASC NULLS FIRST, row_hash ASC,
           customer_id ASC NULLS FIRST, merchant_category ASC NULLS FIRST) AS rn
  FROM hashed WHERE txn_id IS NOT NULL
),
survivors AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
verdicts AS (
  SELECT s.*,
         CASE WHEN regexp_full_match(s.amount, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
              THEN TRY_CAST(trim(s.amount) AS DECIMAL(12,2)) END AS amount_value,
         CASE
           WHEN NOT EXISTS (SELECT 1 FROM cardholders c WHERE c.customer_id = s.customer_id) THEN 'unknown_customer'
           WHEN (CASE WHEN regexp_full_match(s.amount, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                      THEN TRY_CAST(trim(s.amount) AS DECIMAL(12,2)) END) IS NULL THEN 'unparseable_amount'
           WHEN NOT coalesce(regexp_full_match(s.txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             AND TRY_CAST(s.txn_date AS DATE) IS NOT NULL, false) THEN 'unparseable_date'
         END AS reason
  FROM survivors s
),
accepted AS (
  SELECT txn_id, customer_id, txn_date, merchant_id,
         array_to_string(list_transform(string_split(lower(trim(merchant_category)), ' '),
                         lambda w: upper(w[1:1]) || w[2:]), ' ') AS merchant_category,
         merchant_category AS merchant_category_raw,
         amount_value AS amount
  FROM verdicts WHERE reason IS NULL
),
rejects AS (
  SELECT txn_id, customer_id, txn_date, merchant_id, merchant_category, amount, 'missing_key' AS reason
  FROM card_txns WHERE txn_id IS NULL
  UNION ALL
  SELECT txn_id, customer_id, txn_date, merchant_id, merchant_category, amount, reason
  FROM verdicts WHERE reason IS NOT NULL
),
cells AS (
  SELECT customer_id, substr(txn_date, 1, 7) AS month, merchant_category,
         count(*) AS txns, sum(amount) AS spend,
         sum(CAST(amount * 100 AS HUGEINT)) AS spend_cents
  FROM accepted GROUP BY ALL
),
totals AS (
  SELECT *, sum(spend) OVER (PARTITION BY customer_id, month) AS customer_month_spend,
         sum(spend_cents) OVER (PARTITION BY customer_id, month) AS total_cents,
         row_number() OVER (PARTITION BY customer_id, month ORDER BY spend DESC, merchant_category ASC) AS spend_rank,
         row_number() OVER (PARTITION BY customer_id, month ORDER BY txns DESC, merchant_category ASC) AS count_rank
  FROM cells
),
shares AS (
  SELECT *,
         CASE WHEN total_cents <> 0 THEN
           sign(spend_cents) * sign(total_cents)
           * ((2 * abs(spend_cents) * CAST(10000000000000000 AS HUGEINT) + abs(total_cents))
              // (2 * abs(total_cents)))
         END AS share_units
  FROM totals
),
mart AS (
  SELECT s.customer_id, c.city, c.card_type, c.age_band, s.month, s.merchant_category,
         CAST(s.txns AS BIGINT) AS txns,
         CAST(s.spend AS DECIMAL(22,2)) AS spend,
         CAST(s.customer_month_spend AS DECIMAL(32,2)) AS customer_month_spend,
         CAST(CASE WHEN s.share_units IS NOT NULL THEN
           (CASE WHEN s.share_units < 0 THEN '-' ELSE '' END)
           || CAST(abs(s.share_units) // CAST(10000000000000000 AS HUGEINT) AS VARCHAR) || '.'
           || lpad(CAST(abs(s.share_units) % CAST(10000000000000000 AS HUGEINT) AS VARCHAR), 16, '0')
         END AS DECIMAL(38,16)) AS spend_share,
         CAST(CASE WHEN s.spend_rank = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_dominant,
         s.spend_rank, s.count_rank, s.share_units
  FROM shares s JOIN cardholders c ON c.customer_id = s.customer_id
),
spend_leaders AS (
  SELECT customer_id, month, merchant_category AS dominant_category, spend, spend_share
  FROM mart WHERE spend_rank = 1
),
count_leaders AS (
  SELECT customer_id, month, merchant_category AS count_leader, txns, spend
  FROM mart WHERE count_rank = 1
),
comparison AS (
  SELECT s.customer_id, s.month, s.dominant_category AS spend_leader, c.count_leader,
         s.dominant_category <> c.count_leader AS disagrees
  FROM spend_leaders s JOIN count_leaders c USING (customer_id, month)
),
endpoints AS (
  SELECT customer_id,
         min(month) AS first_month, arg_min(dominant_category, month) AS first_month_dominant,
         max(month) AS last_month, arg_max(dominant_category, month) AS last_month_dominant
  FROM spend_leaders GROUP BY customer_id
)
"""

_MART_COLUMNS = ("customer_id, city, card_type, age_band, month, merchant_category, txns, spend, "
                 "customer_month_spend, spend_share, is_dominant")

ACCEPTED_TRANSACTIONS_SQL = "WITH " + CLEANING_AND_MART_CTES + " SELECT * FROM accepted"

REJECTED_TRANSACTIONS_SQL = "WITH " + CLEANING_AND_MART_CTES + " SELECT * FROM rejects"

CLEANING_FUNNEL_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT CAST((SELECT count(*) FROM card_txns) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM card_txns WHERE txn_id IS NULL) AS BIGINT) AS missing_key,
       CAST((SELECT count(txn_id) - count(DISTINCT txn_id) FROM card_txns) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM verdicts WHERE reason = 'unknown_customer') AS BIGINT) AS unknown_customer,
       CAST((SELECT count(*) FROM verdicts WHERE reason = 'unparseable_amount') AS BIGINT) AS unparseable_amount,
       CAST((SELECT count(*) FROM verdicts WHERE reason = 'unparseable_date') AS BIGINT) AS unparseable_date,
       CAST((SELECT count(*) FROM accepted) AS BIGINT) AS accepted
"""

SPEND_MART_SQL = "WITH " + CLEANING_AND_MART_CTES + f" SELECT {_MART_COLUMNS} FROM mart"

MONTHLY_DOMINANT_CATEGORY_SQL = (
    "WITH " + CLEANING_AND_MART_CTES + " SELECT * FROM spend_leaders ORDER BY customer_id, month"
)

COUNT_LEADERS_SQL = "WITH " + CLEANING_AND_MART_CTES + " SELECT * FROM count_leaders"

LEADER_COMPARISON_SQL = "WITH " + CLEANING_AND_MART_CTES + " SELECT * FROM comparison"

LEADER_ENDPOINTS_SQL = "WITH " + CLEANING_AND_MART_CTES + " SELECT * FROM endpoints"

CATEGORY_SHARE_PROFILE_SQL = "WITH " + CLEANING_AND_MART_CTES + """,
rounded AS (
  SELECT customer_id, merchant_category, spend, txns,
         CASE WHEN share_units IS NOT NULL THEN
           sign(share_units) * ((abs(share_units) + CAST(5000000000 AS HUGEINT)) // CAST(10000000000 AS HUGEINT))
         END AS share_millionths
  FROM mart
),
profile AS (
  SELECT customer_id, merchant_category,
         sum(share_millionths) AS m_sum, count(share_millionths) AS m_n,
         count(*) AS months_present, sum(spend) AS total_spend, sum(txns) AS total_txns
  FROM rounded GROUP BY ALL
),
mean AS (
  SELECT *, CASE WHEN m_n > 0 THEN
           sign(m_sum) * ((2 * abs(m_sum) + m_n) // (2 * m_n)) END AS mean_millionths
  FROM profile
)
SELECT customer_id, merchant_category,
       CAST(CASE WHEN mean_millionths IS NOT NULL THEN
         (CASE WHEN mean_millionths < 0 THEN '-' ELSE '' END)
         || CAST(abs(mean_millionths) // 1000000 AS VARCHAR) || '.'
         || lpad(CAST(abs(mean_millionths) % 1000000 AS VARCHAR), 6, '0') END AS DECIMAL(18,6))
         AS avg_monthly_spend_share,
       CAST(months_present AS BIGINT) AS months_present,
       CAST(total_spend AS DECIMAL(32,2)) AS total_spend_across_months,
       CAST(total_txns AS BIGINT) AS total_txns_across_months
FROM mean ORDER BY customer_id, merchant_category
"""

CATEGORY_SWITCHERS_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT customer_id, first_month_dominant, last_month_dominant
FROM endpoints WHERE first_month_dominant <> last_month_dominant ORDER BY customer_id
"""

CATEGORY_SWITCHER_COUNT_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT CAST(count(*) AS BIGINT) AS customers_who_switched
FROM endpoints WHERE first_month_dominant <> last_month_dominant
"""

PERSISTENT_DISAGREEMENT_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS months_checked,
       CAST(count(*) FILTER (WHERE disagrees) AS BIGINT) AS months_disagreeing
FROM comparison GROUP BY customer_id
HAVING count(*) FILTER (WHERE disagrees) = (SELECT count(DISTINCT month) FROM mart)
ORDER BY customer_id
"""

DOMINANT_CATEGORY_MIX_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT month, dominant_category, CAST(count(*) AS BIGINT) AS customers FROM spend_leaders GROUP BY ALL
"""

DISAGREEMENT_BY_MONTH_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT month, CAST(count(*) AS BIGINT) AS customer_months,
       CAST(count(*) FILTER (WHERE disagrees) AS BIGINT) AS disagreeing
FROM comparison GROUP BY month
"""

SWITCHERS_BETWEEN_MONTHS_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT b.customer_id, b.dominant_category AS leader_before, a.dominant_category AS leader_after
FROM spend_leaders b JOIN spend_leaders a ON a.customer_id = b.customer_id
WHERE b.month = '2025-03' AND a.month = '2025-04' AND a.dominant_category <> b.dominant_category
"""

SWITCHERS_BY_CARD_TYPE_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT c.card_type, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(count(*) FILTER (WHERE e.first_month_dominant <> e.last_month_dominant) AS BIGINT) AS switchers
FROM endpoints e JOIN cardholders c USING (customer_id) GROUP BY c.card_type
"""

NONPOSITIVE_MONTH_TOTALS_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT customer_id, month, max(customer_month_spend) AS customer_month_spend, CAST(count(*) AS BIGINT) AS cells
FROM mart WHERE customer_month_spend <= 0 GROUP BY customer_id, month
"""

REFUND_SUMMARY_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT substr(txn_date, 1, 7) AS month, merchant_category,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(22,2)) AS refund_amount,
       CAST(count(*) FILTER (WHERE amount > 0) AS BIGINT) AS purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(22,2)) AS purchase_amount
FROM accepted GROUP BY ALL
"""

CATEGORY_MONTH_SUMMARY_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT substr(txn_date, 1, 7) AS month, merchant_category,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS txns,
       CAST(sum(amount) AS DECIMAL(22,2)) AS spend
FROM accepted GROUP BY ALL
"""

REJECT_SUMMARY_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT reason, CAST(count(*) AS BIGINT) AS rejects FROM rejects GROUP BY reason
UNION ALL SELECT 'all', CAST(count(*) AS BIGINT) FROM rejects
"""

DEDUPLICATED_TRANSACTIONS_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT txn_id, customer_id, txn_date, merchant_id, merchant_category, amount FROM survivors
"""

ORPHAN_ID_COUNTS_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows FROM survivors s
WHERE NOT EXISTS (SELECT 1 FROM cardholders c WHERE c.customer_id = s.customer_id)
GROUP BY customer_id
"""

ROW_FINGERPRINTS_SQL = "WITH " + CLEANING_AND_MART_CTES + " SELECT * FROM hashed"

AMOUNT_PROFILE_SQL = r"""
WITH parsed AS (
  SELECT amount, CASE WHEN regexp_full_match(amount, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                      THEN TRY_CAST(trim(amount) AS DECIMAL(12,2)) END AS v
  FROM card_txns
)
SELECT CAST(count(*) FILTER (WHERE v < 0) AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE v = 0) AS BIGINT) AS zero,
       CAST(count(*) FILTER (WHERE v > 0) AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE amount IS NOT NULL AND v IS NULL) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amount
FROM parsed
"""

AMOUNT_PARSING_SQL = r"""
SELECT amount AS amount_raw,
       CASE WHEN regexp_full_match(amount, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(amount) AS DECIMAL(12,2)) END AS amount,
       CAST(count(*) AS BIGINT) AS rows
FROM card_txns GROUP BY amount
"""

ATTRIBUTE_VALUE_COUNTS_SQL = """
SELECT 'city' AS column_name, city AS value, CAST(count(*) AS BIGINT) AS rows FROM cardholders GROUP BY city
UNION ALL SELECT 'card_type', card_type, CAST(count(*) AS BIGINT) FROM cardholders GROUP BY card_type
UNION ALL SELECT 'age_band', age_band, CAST(count(*) AS BIGINT) FROM cardholders GROUP BY age_band
"""

SENTINEL_COUNTS_SQL = """
SELECT 'card_txns' AS table_name, 'amount' AS column_name, 'NA' AS value,
       CAST(count(*) FILTER (WHERE amount = 'NA') AS BIGINT) AS rows FROM card_txns
UNION ALL SELECT 'card_txns', 'customer_id', 'CUST9999999999',
       CAST(count(*) FILTER (WHERE customer_id = 'CUST9999999999') AS BIGINT) FROM card_txns
UNION ALL SELECT 'cardholders', 'customer_id', 'CUST9999999999',
       CAST(count(*) FILTER (WHERE customer_id = 'CUST9999999999') AS BIGINT) FROM cardholders
"""

LATE_ARRIVALS_BY_MONTH_SQL = """
WITH d AS (
  SELECT CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(txn_date AS DATE) END AS td,
         txn_date, received_at
  FROM card_txns
)
SELECT CASE WHEN td IS NOT NULL THEN substr(txn_date, 1, 7) END AS txn_month,
       strftime(timezone('UTC', received_at), '%Y-%m') AS arrival_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE td IS NOT NULL AND CAST(timezone('UTC', received_at) AS DATE) - td > 1) AS BIGINT)
         AS late_rows
FROM d GROUP BY ALL
"""

DISTINCT_VALUE_COUNTS_SQL = """
SELECT column_name, CAST(n AS BIGINT) AS distinct_values FROM (
  SELECT 'txn_id' AS column_name, count(DISTINCT txn_id) + max(CASE WHEN txn_id IS NULL THEN 1 ELSE 0 END) AS n FROM card_txns
  UNION ALL SELECT 'customer_id', count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM card_txns
  UNION ALL SELECT 'txn_date', count(DISTINCT txn_date) + max(CASE WHEN txn_date IS NULL THEN 1 ELSE 0 END) FROM card_txns
  UNION ALL SELECT 'merchant_id', count(DISTINCT merchant_id) + max(CASE WHEN merchant_id IS NULL THEN 1 ELSE 0 END) FROM card_txns
  UNION ALL SELECT 'merchant_category', count(DISTINCT merchant_category)
                   + max(CASE WHEN merchant_category IS NULL THEN 1 ELSE 0 END) FROM card_txns
  UNION ALL SELECT 'amount', count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) FROM card_txns
  UNION ALL SELECT 'source_file', count(DISTINCT source_file) + max(CASE WHEN source_file IS NULL THEN 1 ELSE 0 END) FROM card_txns
  UNION ALL SELECT 'received_at', count(DISTINCT received_at) + max(CASE WHEN received_at IS NULL THEN 1 ELSE 0 END) FROM card_txns
)
"""

DUPLICATE_SURPLUS_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT 'card_txns' AS table_name, 'txn_id' AS key_column,
       CAST(count(*) - count(DISTINCT txn_id) - max(CASE WHEN txn_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS surplus
FROM card_txns
UNION ALL
SELECT 'cardholders', 'customer_id',
       CAST(count(*) - count(DISTINCT customer_id) - max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM cardholders
UNION ALL
SELECT 'clean_transactions', 'txn_id', CAST(coalesce(count(*) - count(DISTINCT txn_id), 0) AS BIGINT) FROM accepted
"""

CATEGORY_SPELLING_ANOMALIES_SQL = """
WITH counts AS (SELECT merchant_category AS raw_value, count(*) AS rows FROM card_txns GROUP BY 1),
norm AS (
  SELECT raw_value, rows,
         array_to_string(list_transform(string_split(lower(trim(raw_value)), ' '),
                         lambda w: upper(w[1:1]) || w[2:]), ' ') AS normalised
  FROM counts
)
SELECT raw_value, normalised,
       coalesce(normalised IN (SELECT category FROM category_list), false) AS in_domain,
       CAST(rows AS BIGINT) AS rows
FROM norm
WHERE raw_value IS NULL OR raw_value NOT IN (SELECT category FROM category_list)
"""

ADJACENT_LEADER_CHANGES_SQL = "WITH " + CLEANING_AND_MART_CTES + """,
months AS (SELECT month, row_number() OVER (ORDER BY month) AS idx FROM (SELECT DISTINCT month FROM mart)),
steps AS (
  SELECT l.customer_id, l.month, m.idx, l.dominant_category,
         lag(m.idx) OVER (PARTITION BY l.customer_id ORDER BY m.idx) AS prev_idx,
         lag(l.month) OVER (PARTITION BY l.customer_id ORDER BY m.idx) AS prev_month,
         lag(l.dominant_category) OVER (PARTITION BY l.customer_id ORDER BY m.idx) AS prev_leader
  FROM spend_leaders l JOIN months m USING (month)
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS unexpected_changes FROM steps
WHERE prev_idx = idx - 1 AND prev_leader <> dominant_category
  AND NOT (prev_month = '2025-03' AND month = '2025-04')
GROUP BY customer_id
"""

CELL_COUNT_VIOLATIONS_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT customer_id, month, CAST(count(*) AS BIGINT) AS cells FROM mart GROUP BY ALL HAVING count(*) <> 4
"""

SHARE_SUM_VIOLATIONS_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT customer_id, month,
       CAST(CASE WHEN count(*) = count(spend_share) THEN sum(spend_share) END AS DECIMAL(38,16)) AS share_sum
FROM mart GROUP BY ALL
HAVING count(*) <> count(spend_share) OR abs(sum(spend_share) - 1) > 0.0001
"""

DOMINANT_FLAG_VIOLATIONS_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT customer_id, month, CAST(count(*) FILTER (WHERE is_dominant = 1) AS BIGINT) AS dominant_rows
FROM mart GROUP BY ALL HAVING count(*) FILTER (WHERE is_dominant = 1) <> 1
"""

CUSTOMER_MONTH_SPEND_RECONCILIATION_SQL = "WITH " + CLEANING_AND_MART_CTES + """,
m AS (SELECT customer_id, month,
             CASE WHEN min(customer_month_spend) = max(customer_month_spend) THEN min(customer_month_spend) END AS t,
             sum(txns) AS n FROM mart GROUP BY ALL),
a AS (SELECT customer_id, substr(txn_date, 1, 7) AS month, sum(amount) AS t, count(*) AS n FROM accepted GROUP BY ALL)
SELECT coalesce(m.customer_id, a.customer_id) AS customer_id, coalesce(m.month, a.month) AS month,
       CAST(m.t AS DECIMAL(32,2)) AS mart_total, CAST(a.t AS DECIMAL(22,2)) AS accepted_total,
       CAST(a.n AS BIGINT) AS accepted_rows
FROM m FULL OUTER JOIN a ON m.customer_id = a.customer_id AND m.month = a.month
WHERE m.t IS NULL OR m.t IS DISTINCT FROM a.t OR m.n IS DISTINCT FROM a.n
"""

CATEGORY_DOMAIN_CHECK_SQL = "WITH " + CLEANING_AND_MART_CTES + """
SELECT CAST(count(DISTINCT merchant_category_raw) + max(CASE WHEN merchant_category_raw IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS distinct_raw,
       CAST((SELECT count(*) FROM (SELECT DISTINCT merchant_category FROM accepted)) AS BIGINT) AS distinct_normalised,
       CAST((SELECT count(*) FROM (SELECT DISTINCT merchant_category FROM accepted) d
             WHERE merchant_category IS NULL OR merchant_category NOT IN (SELECT category FROM category_list)) AS BIGINT)
         AS outside_domain,
       (SELECT count(*) FROM (SELECT DISTINCT merchant_category FROM accepted) d
        WHERE merchant_category IS NULL OR merchant_category NOT IN (SELECT category FROM category_list)) = 0 AS passed
FROM accepted
"""

LANDED_ROWS_PER_FILE_SQL = """
SELECT source_file, min(received_at) AS received_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT txn_id) AS BIGINT) AS distinct_txn_ids,
       CAST(count(*) FILTER (WHERE txn_id IS NULL) AS BIGINT) AS null_txn_ids
FROM card_txns GROUP BY source_file
"""

CUSTOMER_KEY_CHECK_SQL = """
WITH expected AS (
  SELECT printf('CUST%010d', i) AS customer_id
  FROM range(1, 1 + (SELECT count(*) FROM cardholders)) t(i)
)
SELECT 'missing' AS side, customer_id FROM expected WHERE customer_id NOT IN (SELECT customer_id FROM cardholders)
UNION ALL
SELECT 'unexpected', customer_id FROM cardholders WHERE customer_id NOT IN (SELECT customer_id FROM expected)
"""

CUSTOMER_SEGMENTS_SQL = "WITH " + CLEANING_AND_MART_CTES + """,
per_category AS (
  SELECT customer_id, merchant_category, sum(spend) AS spend, sum(txns) AS txns FROM mart GROUP BY ALL
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, merchant_category) AS by_spend,
         row_number() OVER (PARTITION BY customer_id ORDER BY txns DESC, merchant_category) AS by_visits
  FROM per_category
)
SELECT c.customer_id, c.city, c.card_type, c.age_band,
       (SELECT count(DISTINCT month) FROM mart m WHERE m.customer_id = c.customer_id) AS months_active,
       CAST((SELECT sum(spend) FROM mart m WHERE m.customer_id = c.customer_id) AS DECIMAL(32,2)) AS total_spend,
       s.merchant_category AS spend_leader, v.merchant_category AS visit_leader,
       e.first_month_dominant <> e.last_month_dominant AS switched,
       (SELECT count(*) FROM comparison p WHERE p.customer_id = c.customer_id AND disagrees)
         = (SELECT count(DISTINCT month) FROM mart) AS always_disagrees
FROM cardholders c JOIN endpoints e USING (customer_id)
JOIN top s ON s.customer_id = c.customer_id AND s.by_spend = 1
JOIN top v ON v.customer_id = c.customer_id AND v.by_visits = 1
"""

SPEND_BY_CUSTOMER_ATTRIBUTE_SQL = "WITH " + CLEANING_AND_MART_CTES + """,
stacked AS (
  SELECT 'city' AS column_name, city AS value, * FROM mart
  UNION ALL SELECT 'card_type', card_type, * FROM mart
  UNION ALL SELECT 'age_band', age_band, * FROM mart
),
attribute_cells AS (
  SELECT column_name, value, merchant_category, count(DISTINCT customer_id) AS customers, sum(txns) AS txns, sum(spend) AS spend
  FROM stacked GROUP BY ALL
),
cents AS (
  SELECT *, CAST(spend * 100 AS HUGEINT) AS part, CAST(sum(spend) OVER (PARTITION BY column_name, value) * 100 AS HUGEINT) AS whole
  FROM attribute_cells
)
SELECT column_name, value, merchant_category, customers, CAST(txns AS BIGINT) AS txns, CAST(spend AS DECIMAL(32,2)) AS spend,
       CASE WHEN whole <> 0 THEN
         CAST(sign(part) * sign(whole) * ((2000000 * abs(part) + abs(whole)) // (2 * abs(whole))) / 1000000 AS DECIMAL(38,6))
       END AS spend_share
FROM cents
"""

#: Every month's survivors are chosen anew among the rows that had arrived when it closed.
MONTH_CLOSE_RESTATEMENT_SQL = "WITH " + CLEANING_AND_MART_CTES + r""",
months AS (
  SELECT DISTINCT substr(txn_date, 1, 7) AS as_of FROM card_txns
  WHERE regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(txn_date AS DATE) IS NOT NULL
),
known AS (
  SELECT as_of, t.*, row_number() OVER (PARTITION BY as_of, txn_id ORDER BY
           txn_date ASC NULLS FIRST, merchant_id ASC NULLS FIRST, amount ASC NULLS FIRST,
           sha256(concat_ws('||', txn_id, coalesce(customer_id, ''), coalesce(txn_date, ''),
                  coalesce(merchant_id, ''), coalesce(merchant_category, ''), coalesce(amount, ''))),
           customer_id ASC NULLS FIRST, merchant_category ASC NULLS FIRST) AS rn
  FROM months JOIN card_txns t
    ON timezone('UTC', t.received_at) < CAST(as_of || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH
  WHERE txn_id IS NOT NULL
),
closed AS (
  SELECT as_of AS month, customer_id,
         array_to_string(list_transform(string_split(lower(trim(merchant_category)), ' '),
                         lambda w: upper(w[1:1]) || w[2:]), ' ') AS merchant_category,
         TRY_CAST(trim(amount) AS DECIMAL(12,2)) AS amount
  FROM known k
  WHERE rn = 1 AND substr(txn_date, 1, 7) = as_of
    AND regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(txn_date AS DATE) IS NOT NULL
    AND regexp_full_match(amount, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *') AND TRY_CAST(trim(amount) AS DECIMAL(12,2)) IS NOT NULL
    AND EXISTS (SELECT 1 FROM cardholders c WHERE c.customer_id = k.customer_id)
),
both_sides AS (
  SELECT month, merchant_category, customer_id, 1 AS closed_txns, amount AS closed_spend, 0 AS final_txns, 0 AS final_spend FROM closed
  UNION ALL SELECT substr(txn_date, 1, 7), merchant_category, customer_id, 0, 0, 1, amount FROM accepted
),
per_customer AS (
  SELECT month, merchant_category, customer_id, sum(closed_txns) AS ct, sum(closed_spend) AS cs, sum(final_txns) AS ft, sum(final_spend) AS fs
  FROM both_sides GROUP BY ALL
)
SELECT month, merchant_category, CAST(sum(ct) AS BIGINT) AS closed_txns, CAST(sum(cs) AS DECIMAL(22,2)) AS closed_spend,
       CAST(sum(ft) AS BIGINT) AS final_txns, CAST(sum(fs) AS DECIMAL(22,2)) AS final_spend,
       count(*) FILTER (WHERE ct <> ft OR cs <> fs) AS customers_restated
FROM per_customer GROUP BY month, merchant_category
"""

#: Every transaction's category is looked up again after the listed ones have moved.
MERCHANT_CATEGORY_REVIEW_SQL = """
WITH card_txns AS (
  SELECT txn_id, customer_id, txn_date, merchant_id, merchant_category, amount FROM main.card_txns
  UNION ALL SELECT txn_id, customer_id, txn_date, merchant_id, merchant_category, amount FROM main.txn_corrections
),""" + CLEANING_AND_MART_CTES + """,
usual AS (
  SELECT merchant_id, merchant_category AS usual_category FROM accepted WHERE merchant_id IS NOT NULL
  GROUP BY merchant_id, merchant_category
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, merchant_category) = 1
),
placed AS (
  SELECT a.*, substr(txn_date, 1, 7) AS month, usual_category, coalesce(usual_category, merchant_category) AS moved
  FROM accepted a LEFT JOIN usual USING (merchant_id)
),
now AS (
  SELECT customer_id, month, merchant_category AS leader FROM placed GROUP BY customer_id, month, merchant_category
  QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY sum(amount) DESC, merchant_category) = 1
),
afterwards AS (
  SELECT customer_id, month, moved AS leader_if_moved FROM placed GROUP BY customer_id, month, moved
  QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY sum(amount) DESC, moved) = 1
)
SELECT txn_id, customer_id, txn_date, merchant_id, merchant_category, usual_category, amount, leader, leader_if_moved
FROM placed JOIN now USING (customer_id, month) JOIN afterwards USING (customer_id, month)
WHERE usual_category <> merchant_category
"""

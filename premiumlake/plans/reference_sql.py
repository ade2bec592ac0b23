"""DuckDB SQL that states what the warehouse jobs return, to check them against.

Each statement runs over the input tables registered as views under their
own names.  They share the common table expressions of
``sql/warehouse_base.sql``; the constants below are the final SELECT of each
job, some starting with a comma to add common table expressions of their own.  Money is cast to DOUBLE only where the job itself returns a double.
"""

from __future__ import annotations

from pathlib import Path

BASE_SQL = (Path(__file__).parent / "sql" / "warehouse_base.sql").read_text(encoding="utf-8")

SPLIT_FEED_REJECTS_SQL = """
SELECT file_name, line_no, reason, column_name, raw_line FROM checked_lines WHERE reason IS NOT NULL
"""

VALIDATE_FEED_FILES_SQL = """
SELECT file_name, feed, count(*)::BIGINT AS data_lines,
       count(reason)::BIGINT AS rejected_lines, count(reason) = 0 AS passed
FROM checked_lines GROUP BY file_name, feed
"""

LOAD_CUSTOMER_HISTORY_SQL = "SELECT * FROM customer_history"
LOAD_POLICY_HISTORY_SQL = "SELECT * FROM policy_history"
LOAD_HOLDING_HISTORY_SQL = "SELECT * FROM holding_history"

LOAD_FEEDS_SQL = """
SELECT 'customers' AS feed, period, count(*)::BIGINT AS rows FROM customer_history GROUP BY period
UNION ALL
SELECT 'policies', period, count(*)::BIGINT FROM policy_history GROUP BY period
UNION ALL
SELECT 'holdings', period, count(*)::BIGINT FROM holding_history GROUP BY period
"""

ROLLUP_POLICIES_SQL = "SELECT * FROM policy_rollup"

PREPARE_CUSTOMERS_SQL = """
SELECT file_name, line_no, customer_id, period, age, income, signup_date,
       CASE WHEN age < 1 THEN 1 WHEN age <= 25 THEN 2 WHEN age <= 30 THEN 3 WHEN age <= 35 THEN 4
            WHEN age <= 40 THEN 5 WHEN age <= 45 THEN 6 WHEN age <= 50 THEN 7 WHEN age <= 55 THEN 8
            WHEN age <= 60 THEN 9 WHEN age <= 65 THEN 10 ELSE 11 END AS age_band_id,
       CASE WHEN income = 0 THEN 1 WHEN income <= 1000 THEN 2 WHEN income <= 2500 THEN 3
            WHEN income <= 3500 THEN 4 WHEN income <= 7000 THEN 5 WHEN income <= 10000 THEN 6
            ELSE 7 END AS income_band_id
FROM (SELECT file_name, line_no, customer_id, period,
             CASE WHEN trim(age) = '' THEN 0 ELSE trim(age)::INTEGER END AS age,
             CASE WHEN trim(income) = '' THEN '0' ELSE trim(income) END::DECIMAL(18,2) AS income,
             trim(signup_date) AS signup_date
      FROM customer_history)
"""

BUILD_WAREHOUSE_SQL = "SELECT * FROM fact"

CHECK_FACT_NOT_NULL_SQL = """
SELECT column_name, null_rows::BIGINT AS null_rows FROM (
  UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(agency_code) AS agency_code,
                  count(*) - count(segment_code) AS segment_code, count(*) - count(period) AS period,
                  count(*) - count(sex) AS sex, count(*) - count(age) AS age,
                  count(*) - count(geo_code) AS geo_code, count(*) - count(income) AS income,
                  count(*) - count(employment_code) AS employment_code,
                  count(*) - count(signup_date) AS signup_date,
                  count(*) - count(age_band_id) AS age_band_id,
                  count(*) - count(income_band_id) AS income_band_id,
                  count(*) - count(product_code) AS product_code,
                  count(*) - count(channel_code) AS channel_code,
                  count(*) - count(currency) AS currency, count(*) - count(start_date) AS start_date,
                  count(*) - count(total_premium) AS total_premium,
                  count(*) - count(total_insured_capital) AS total_insured_capital,
                  count(*) - count(total_commission) AS total_commission,
                  count(*) - count(flag_vip) AS flag_vip, count(*) - count(flag_vph) AS flag_vph,
                  count(*) - count(flag_tc) AS flag_tc, count(*) - count(flag_aho) AS flag_aho,
                  count(*) - count(flag_seg) AS flag_seg, count(*) - count(flag_sbs) AS flag_sbs
           FROM fact)
  ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
"""

RFM_METRICS_SQL = "SELECT * FROM rfm_metrics"
RFM_SCORES_SQL = "SELECT * FROM rfm_scores"

RFM_TIER_SUMMARY_SQL = """
SELECT tier, count(*)::BIGINT AS customers,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2)::DOUBLE AS percent,
       (sum(recency) // count(*))::INTEGER AS recency,
       (sum(frequency) // count(*))::BIGINT AS frequency,
       CASE WHEN count(monetary) = 0 THEN NULL
            ELSE (sign(sum(monetary)) * ((2 * abs((sum(monetary) * 100)::HUGEINT) + count(monetary))
                  // (2 * count(monetary))))::DECIMAL(38,0) / 100 END::DECIMAL(18,2) AS monetary
FROM rfm_scores GROUP BY tier ORDER BY tier
"""

RFM_OVERALL_SUMMARY_SQL = """
SELECT (sum(recency) // count(*))::INTEGER AS recency,
       (sum(frequency) // count(*))::BIGINT AS frequency,
       CASE WHEN count(monetary) = 0 THEN NULL
            ELSE (sign(sum(monetary)) * ((2 * abs((sum(monetary) * 100)::HUGEINT) + count(monetary))
                  // (2 * count(monetary))))::DECIMAL(38,0) / 100 END::DECIMAL(18,2) AS monetary
FROM rfm_scores
"""

LATEST_CUSTOMER_ATTRIBUTES_SQL = "SELECT * FROM latest_attributes"
LATEST_CUSTOMER_TOTALS_SQL = """
SELECT customer_id, total_premium, total_insured_capital, total_commission FROM latest_totals
"""
PREFERRED_CHANNEL_SQL = "SELECT * FROM preferred_channel"
CUSTOMER_PROFILE_SQL = "SELECT * FROM customer_profile"
SEGMENT_CUSTOMERS_SQL = "SELECT * FROM rfm_mart"

CHANNEL_SHARE_SQL = """
SELECT channel_code,
       CASE channel_code WHEN '01' THEN 'AGENCIAS' WHEN '02' THEN 'DIGITAL'
            WHEN '03' THEN 'TELEMARKETING' END AS channel,
       count(*)::BIGINT AS rows, (count(*) / sum(count(*)) OVER ())::DOUBLE AS share
FROM fact GROUP BY channel_code
"""

PRODUCT_PREMIUM_SHARE_SQL = """
SELECT p.product_code, m.product_name, p.premium,
       (p.premium::DOUBLE / sum(p.premium) OVER ()::DOUBLE) AS share,
       (rank() OVER (ORDER BY p.premium DESC))::INTEGER AS rank
FROM (SELECT product_code, sum(premium_soles)::DECIMAL(18,2) AS premium
      FROM converted_fact GROUP BY product_code) p
LEFT JOIN product_master m ON upper(rtrim(m.product_code)) = p.product_code
"""

AGENCY_MONTHLY_TOP_SQL = """
SELECT t.period, t.rank, t.agency_code, m.agency_name, t.premium FROM (
  SELECT period, agency_code, premium,
         (row_number() OVER (PARTITION BY period ORDER BY premium DESC, agency_code))::INTEGER AS rank
  FROM (SELECT period, agency_code, sum(premium_soles)::DECIMAL(18,2) AS premium
        FROM converted_fact GROUP BY period, agency_code)) t
LEFT JOIN agency_master m ON upper(rtrim(m.agency_code)) = t.agency_code
WHERE t.rank <= 10
"""

SEGMENT_PREMIUM_SQL = """
SELECT f.segment_code,
       coalesce(m.segment_name, CASE WHEN f.segment_code = '999999' THEN 'SEGMENTO FALTANTE EN EMPRESAS' END) AS segment_name,
       coalesce(m.segment_group, CASE WHEN f.segment_code = '999999' THEN 'EMPRESAS' END) AS segment_group,
       f.customers, f.premium
FROM (SELECT segment_code, count(DISTINCT customer_id)::BIGINT AS customers,
             sum(premium_soles)::DECIMAL(18,2) AS premium
      FROM converted_fact GROUP BY segment_code) f
LEFT JOIN segment_master m ON upper(rtrim(m.segment_code)) = f.segment_code
"""

BAND_MATRIX_SQL = """
SELECT age_band_id, income_band_id, count(DISTINCT customer_id)::BIGINT AS customers,
       sum(premium_soles)::DECIMAL(18,2) AS premium
FROM converted_fact GROUP BY age_band_id, income_band_id
"""

COMMISSION_BY_CHANNEL_MONTH_SQL = """
SELECT period, channel_code, premium, commission,
       CASE WHEN premium = 0 THEN NULL ELSE commission::DOUBLE / premium::DOUBLE END AS ratio
FROM (SELECT period, channel_code, sum(premium_soles)::DECIMAL(18,2) AS premium,
             sum(commission_soles)::DECIMAL(18,2) AS commission
      FROM converted_fact GROUP BY period, channel_code)
"""

UNKNOWN_CURRENCY_PREMIUM_SQL = """
SELECT period, currency, count(*)::BIGINT AS rows, sum(total_premium)::DECIMAL(18,2) AS premium
FROM fact WHERE currency NOT IN ('PEN', 'USD') GROUP BY period, currency
"""

COVERAGE_SUMMARY_SQL = """
SELECT count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT customer_id) FILTER (WHERE sex IN ('M', 'F'))::BIGINT AS individuals,
       count(DISTINCT period)::BIGINT AS months,
       (SELECT count(DISTINCT g.department) FROM geo_master g
         WHERE upper(rtrim(g.geo_code)) IN (SELECT geo_code FROM fact))::BIGINT AS departments,
       (SELECT count(DISTINCT upper(rtrim(g.geo_code))) FROM geo_master g
         WHERE upper(rtrim(g.geo_code)) IN (SELECT geo_code FROM fact))::BIGINT AS districts
FROM fact
"""

RETENTION_CANDIDATES_SQL = """
SELECT customer_id, recency, monetary, r_score, m_score, tier FROM rfm_scores
WHERE m_score >= 4 AND r_score <= 2
"""

TIER_BY_DEPARTMENT_SQL = """
SELECT department, tier, count(DISTINCT customer_id)::BIGINT AS customers FROM rfm_mart
GROUP BY department, tier
"""

TIER_BY_GENERATION_SQL = """
SELECT generation, tier, count(DISTINCT customer_id)::BIGINT AS customers FROM rfm_mart
GROUP BY generation, tier
"""

CLEAN_CUSTOMERS_SQL = """
, current_customers AS (
  SELECT file_name, line_no,
         coalesce(customer_id, '') AS customer_id, coalesce(agency_code, '') AS agency_code,
         coalesce(segment_code, '') AS segment_code, coalesce(period, '') AS period,
         coalesce(sex, '') AS sex, coalesce(age, '') AS age, coalesce(geo_code, '') AS geo_code,
         coalesce(income, '') AS income, coalesce(employment_code, '') AS employment_code,
         coalesce(signup_date, '') AS signup_date
  FROM current_customer_feed
),
current_mode AS (
  SELECT code FROM (
    SELECT rtrim(CASE WHEN length(rtrim(geo_code)) < 7 THEN '0' || geo_code ELSE geo_code END) AS code,
           count(*) AS n
    FROM current_customers WHERE rtrim(geo_code) <> '' GROUP BY 1)
  ORDER BY n DESC, code LIMIT 1
)
SELECT file_name, line_no, customer_id, right('0000' || ltrim(agency_code), 4) AS agency_code,
       segment_code, period, sex, age,
       CASE WHEN rtrim(geo_code) = '' THEN (SELECT code FROM current_mode)
            WHEN length(rtrim(geo_code)) < 7 THEN '0' || geo_code ELSE geo_code END AS geo_code,
       income, rpad(left(employment_code, 1), 1, ' ') AS employment_code, signup_date
FROM current_customers
"""

CLEAN_POLICIES_SQL = """
SELECT file_name, line_no, coalesce(customer_id, '') AS customer_id, coalesce(period, '') AS period,
       right('0000' || ltrim(coalesce(product_code, '')), 4) AS product_code,
       right('00' || ltrim(coalesce(channel_code, '')), 2) AS channel_code,
       coalesce(currency, '') AS currency, coalesce(start_date, '') AS start_date,
       coalesce(end_date, '') AS end_date,
       CASE WHEN trim(coalesce(premium, '')) = '' THEN '0' ELSE trim(premium) END::DECIMAL(18,2) AS premium,
       CASE WHEN trim(coalesce(insured_capital, '')) = '' THEN '0' ELSE trim(insured_capital) END::DECIMAL(18,2) AS insured_capital,
       CASE WHEN trim(coalesce(commission, '')) = '' THEN '0' ELSE trim(commission) END::DECIMAL(18,2) AS commission
FROM current_policy_feed
WHERE (trim(coalesce(premium, '')) = '' OR (regexp_matches(trim(premium), '^-?[0-9]+(\\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(premium) AS DECIMAL(38,10))) <= 9999999999999999.99, false)))
  AND (trim(coalesce(insured_capital, '')) = '' OR (regexp_matches(trim(insured_capital), '^-?[0-9]+(\\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(insured_capital) AS DECIMAL(38,10))) <= 9999999999999999.99, false)))
  AND (trim(coalesce(commission, '')) = '' OR (regexp_matches(trim(commission), '^-?[0-9]+(\\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(commission) AS DECIMAL(38,10))) <= 9999999999999999.99, false)))
"""

CLEAN_HOLDINGS_SQL = """
SELECT file_name, line_no, coalesce(customer_id, '') AS customer_id, coalesce(period, '') AS period,
       rpad(left(coalesce(flag_vip, ''), 1), 1, ' ') AS flag_vip,
       rpad(left(coalesce(flag_vph, ''), 1), 1, ' ') AS flag_vph,
       rpad(left(coalesce(flag_tc, ''), 1), 1, ' ') AS flag_tc,
       rpad(left(coalesce(flag_aho, ''), 1), 1, ' ') AS flag_aho,
       rpad(left(coalesce(flag_seg, ''), 1), 1, ' ') AS flag_seg,
       rpad(left(coalesce(flag_sbs, ''), 1), 1, ' ') AS flag_sbs
FROM current_holding_feed
"""

GEO_CODE_MODE_SQL = """
SELECT code AS geo_code, n::BIGINT AS rows FROM (
  SELECT rtrim(CASE WHEN length(rtrim(geo_code)) < 7 THEN '0' || geo_code ELSE geo_code END) AS code,
         count(*) AS n
  FROM current_customer_feed
  WHERE period < '201011' AND coalesce(rtrim(geo_code), '') <> '' GROUP BY 1)
ORDER BY n DESC, code LIMIT 1
"""

READ_FEED_LINES_SQL = "SELECT file_name, line_no, feed, f AS fields FROM split_lines"

FILE_INVENTORY_SQL = """
, file_parts AS (
  SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS n FROM customer_feed GROUP BY 1
  UNION ALL SELECT file_name, max(arrived_at), count(*) FROM policy_feed GROUP BY 1
  UNION ALL SELECT file_name, max(arrived_at), count(*) FROM holding_feed GROUP BY 1
  UNION ALL SELECT file_name, max(arrived_at), count(*) FILTER (WHERE line_no >= 2) FROM feed_lines GROUP BY 1
),
inventory AS (
  SELECT file_name,
         CASE WHEN starts_with(file_name, 'clientes_') THEN 'customers'
              WHEN starts_with(file_name, 'seguros_') THEN 'policies'
              WHEN starts_with(file_name, 'productos_') THEN 'holdings' END AS feed,
         regexp_extract(file_name, '_([0-9]{6})_', 1) AS month,
         regexp_extract(file_name, '_r([0-9]{3})(_v2)?\\.csv$', 1) AS office,
         (CASE WHEN regexp_matches(file_name, '_v2\\.csv$') THEN 2 ELSE 1 END)::INTEGER AS version,
         max(arrived_at) AS arrived_at, sum(n)::BIGINT AS data_lines
  FROM file_parts GROUP BY file_name
)
"""

LIST_FEED_FILES_SQL = FILE_INVENTORY_SQL + "SELECT * FROM inventory"

LATEST_FILE_PER_MONTH_SQL = FILE_INVENTORY_SQL + """
SELECT feed, month, office,
       arg_max(file_name, struct_pack(a := arrived_at, v := version)) AS file_name,
       max(arrived_at) AS arrived_at, count(DISTINCT file_name)::INTEGER AS versions
FROM inventory GROUP BY feed, month, office
"""

LATE_ROWS_REPORT_SQL = """
, delivered_rows AS (
  SELECT file_name, 'customers' AS feed, period FROM current_customer_feed
  UNION ALL SELECT file_name, 'policies', period FROM current_policy_feed
  UNION ALL SELECT file_name, 'holdings', period FROM current_holding_feed
  UNION ALL SELECT file_name, feed, trim(f[CASE WHEN feed = 'customers' THEN 4 ELSE 2 END])
  FROM split_lines WHERE file_name NOT IN (SELECT file_name FROM replaced_lines)
)
SELECT file_name, feed, regexp_extract(file_name, '_([0-9]{6})_', 1) AS file_month,
       count(*)::BIGINT AS late_rows
FROM delivered_rows WHERE period < regexp_extract(file_name, '_([0-9]{6})_', 1)
GROUP BY file_name, feed
"""

DUPLICATE_CUSTOMER_MONTHS_SQL = """
SELECT upper(rtrim(customer_id)) AS customer_id, period, count(*)::BIGINT AS rows
FROM customer_history GROUP BY 1, 2 HAVING count(*) > 1
"""

FACT_JOIN_LOSSES_SQL = """
, keyed AS (
  SELECT 'customers' AS feed, upper(rtrim(customer_id)) AS customer_id, period FROM customer_history
  UNION ALL SELECT 'policies', upper(rtrim(customer_id)), period FROM policy_history
  UNION ALL SELECT 'holdings', upper(rtrim(customer_id)), period FROM holding_history
),
feeds_per_key AS (
  SELECT customer_id, period, count(DISTINCT feed) AS feeds FROM keyed GROUP BY 1, 2
)
SELECT k.feed, k.period, count(*)::BIGINT AS lost_rows
FROM keyed k JOIN feeds_per_key p ON p.customer_id = k.customer_id AND p.period = k.period
WHERE p.feeds < 3 GROUP BY k.feed, k.period
"""

DIMENSION_KEYS_SQL = """
, dimension_keys AS (
  SELECT 'agency_code' AS relation, upper(rtrim(agency_code)) AS k FROM agency_master
  UNION ALL SELECT 'segment_code', upper(rtrim(segment_code)) FROM segment_master
  UNION ALL SELECT 'segment_code', '999999'
  UNION ALL SELECT 'geo_code', upper(rtrim(geo_code)) FROM geo_members
  UNION ALL SELECT 'product_code', upper(rtrim(product_code)) FROM product_master
  UNION ALL SELECT 'sex', s FROM (VALUES ('M'), ('F'), ('X')) t(s)
  UNION ALL SELECT 'employment_code', s FROM (VALUES ('A'), ('C'), ('P')) t(s)
  UNION ALL SELECT 'channel_code', s FROM (VALUES ('01'), ('02'), ('03')) t(s)
  UNION ALL SELECT 'age_band_id', range::VARCHAR FROM range(1, 12)
  UNION ALL SELECT 'income_band_id', range::VARCHAR FROM range(1, 8)
  UNION ALL SELECT 'period', strftime(d, '%Y%m')
  FROM (SELECT unnest(range(DATE '2010-01-01', DATE '2012-01-01', INTERVAL 1 MONTH)) AS d)
)
"""

CHECK_FACT_FOREIGN_KEYS_SQL = DIMENSION_KEYS_SQL + """,
fact_keys AS (
  UNPIVOT (SELECT agency_code, segment_code, geo_code, product_code, sex, employment_code,
                  channel_code, age_band_id::VARCHAR AS age_band_id,
                  income_band_id::VARCHAR AS income_band_id, period FROM fact)
  ON COLUMNS(*) INTO NAME relation VALUE code
)
SELECT relation, code, count(*)::BIGINT AS rows FROM fact_keys f
WHERE NOT EXISTS (SELECT 1 FROM dimension_keys d WHERE d.relation = f.relation AND d.k = upper(rtrim(f.code)))
GROUP BY relation, code
"""

MASTER_DIMENSIONS_SQL = """
SELECT 'geo' AS dimension, geo_code AS code, district AS name FROM geo_members
UNION ALL SELECT 'agency', agency_code, agency_name FROM agency_master
UNION ALL SELECT 'segment', segment_code, segment_name FROM segment_master
UNION ALL SELECT 'segment', '999999', 'SEGMENTO FALTANTE EN EMPRESAS'
  WHERE '999999' NOT IN (SELECT segment_code FROM segment_master)
UNION ALL SELECT 'product', product_code, product_name FROM product_master
"""

CUSTOMER_MONTHS_SQL = """
, customer_months AS (
  SELECT DISTINCT customer_id, left(period, 4)::INTEGER * 12 + substr(period, 5, 2)::INTEGER - 1 AS m
  FROM fact
)
"""

CUSTOMER_MONTH_PERSISTENCE_SQL = CUSTOMER_MONTHS_SQL + """,
islands AS (
  SELECT customer_id, m - row_number() OVER (PARTITION BY customer_id ORDER BY m) AS g FROM customer_months
),
runs AS (SELECT customer_id, g, count(*) AS len FROM islands GROUP BY 1, 2)
SELECT c.customer_id, c.months, c.first_period, c.last_period, r.longest_run
FROM (SELECT customer_id, count(DISTINCT period)::INTEGER AS months, min(period) AS first_period,
             max(period) AS last_period FROM fact GROUP BY 1) c
JOIN (SELECT customer_id, max(len)::INTEGER AS longest_run FROM runs GROUP BY 1) r USING (customer_id)
"""

MONTHLY_CUSTOMER_FLOWS_SQL = CUSTOMER_MONTHS_SQL + """,
month_range AS (
  SELECT unnest(range((SELECT min(m) FROM customer_months), (SELECT max(m) FROM customer_months) + 1)) AS m
),
firsts AS (SELECT customer_id, min(m) AS first_m FROM customer_months GROUP BY 1)
SELECT printf('%04d%02d', r.m // 12, r.m % 12 + 1) AS period,
       (SELECT count(*) FROM customer_months c WHERE c.m = r.m)::BIGINT AS active,
       (SELECT count(*) FROM firsts f WHERE f.first_m = r.m)::BIGINT AS new,
       (SELECT count(*) FROM customer_months a JOIN firsts f USING (customer_id)
         WHERE a.m = r.m AND f.first_m < r.m
           AND NOT EXISTS (SELECT 1 FROM customer_months b
                           WHERE b.customer_id = a.customer_id AND b.m = r.m - 1))::BIGINT AS returning,
       (SELECT count(*) FROM customer_months a
         WHERE a.m = r.m - 1
           AND NOT EXISTS (SELECT 1 FROM customer_months b
                           WHERE b.customer_id = a.customer_id AND b.m = r.m))::BIGINT AS lost
FROM month_range r
"""

MONTHLY_PREMIUM_TREND_SQL = """
, monthly AS (
  SELECT left(period, 4)::INTEGER * 12 + substr(period, 5, 2)::INTEGER - 1 AS m,
         sum(premium_soles)::DECIMAL(18,2) AS premium
  FROM converted_fact GROUP BY 1
),
filled AS (
  SELECT r.m, coalesce(monthly.premium, 0)::DECIMAL(18,2) AS premium
  FROM (SELECT unnest(range((SELECT min(m) FROM monthly), (SELECT max(m) FROM monthly) + 1)) AS m) r
  LEFT JOIN monthly USING (m)
),
changes AS (
  SELECT m, premium, (premium - lag(premium) OVER (ORDER BY m))::DECIMAL(18,2) AS change FROM filled
)
SELECT printf('%04d%02d', m // 12, m % 12 + 1) AS period, premium, change,
       avg(change::DOUBLE) OVER () AS mean_change
FROM changes
"""

GEO_PREMIUM_SQL = """
, placed AS (
  SELECT f.customer_id, f.premium_soles, g.department, g.province, g.district
  FROM converted_fact f JOIN geo_members g ON upper(rtrim(g.geo_code)) = f.geo_code
)
SELECT department, province, district,
       (grouping(department) + grouping(province) + grouping(district))::INTEGER AS level,
       sum(premium_soles)::DECIMAL(18,2) AS premium, count(DISTINCT customer_id)::BIGINT AS customers
FROM placed GROUP BY ROLLUP (department, province, district)
"""

CHANNEL_AGENCY_PREMIUM_SQL = """
, cube_rows AS (
  SELECT channel_code, agency_code, grouping_id(channel_code, agency_code) AS g,
         sum(premium_soles)::DECIMAL(18,2) AS premium
  FROM converted_fact GROUP BY CUBE (channel_code, agency_code)
)
SELECT channel_code, agency_code, premium,
       (rank() OVER (PARTITION BY g, CASE WHEN g = 0 THEN channel_code END ORDER BY premium DESC))::INTEGER AS rank
FROM cube_rows
"""

VIP_EMPLOYMENT_PROFILE_SQL = """
, mart_customers AS (
  SELECT DISTINCT flag_vip, employment, customer_id, recency, frequency, monetary FROM rfm_mart
)
SELECT flag_vip, employment, count(*)::BIGINT AS customers, avg(recency::DOUBLE) AS mean_recency,
       avg(frequency::DOUBLE) AS mean_frequency, avg(monetary::DOUBLE) AS mean_monetary
FROM mart_customers GROUP BY flag_vip, employment
"""

CROSS_SELL_CANDIDATES_SQL = """
, top_customers AS (SELECT * FROM rfm_mart WHERE tier = '3. Alto'),
top_flags AS (
  SELECT customer_id, 'flag_vip' AS flag, flag_vip AS v FROM top_customers
  UNION ALL SELECT customer_id, 'flag_vph', flag_vph FROM top_customers
  UNION ALL SELECT customer_id, 'flag_tc', flag_tc FROM top_customers
  UNION ALL SELECT customer_id, 'flag_aho', flag_aho FROM top_customers
  UNION ALL SELECT customer_id, 'flag_seg', flag_seg FROM top_customers
  UNION ALL SELECT customer_id, 'flag_sbs', flag_sbs FROM top_customers
)
SELECT DISTINCT customer_id, flag FROM top_flags WHERE v IS DISTINCT FROM '1'
"""

PRODUCT_MIX_BY_TIER_SQL = """
, tier_products AS (
  SELECT s.tier, f.product_code, sum(f.premium_soles)::DECIMAL(18,2) AS premium
  FROM converted_fact f JOIN rfm_scores s USING (customer_id) GROUP BY 1, 2
)
SELECT tier, product_code, premium,
       CASE WHEN sum(premium) OVER (PARTITION BY tier) = 0 THEN NULL
            ELSE premium::DOUBLE / (sum(premium) OVER (PARTITION BY tier))::DOUBLE END AS share
FROM tier_products
"""

POLICY_EXPIRY_BY_MONTH_SQL = """
, last_rows AS (
  SELECT *, try_strptime(trim(end_date), '%d/%m/%Y') AS ends
  FROM converted_fact WHERE period = (SELECT max(period) FROM fact)
)
SELECT strftime(ends, '%Y%m') AS end_month, count(*)::BIGINT AS policies,
       sum(premium_soles)::DECIMAL(18,2) AS premium
FROM last_rows
WHERE (year(ends) * 12 + month(ends) - 1) - (left(period, 4)::INTEGER * 12 + substr(period, 5, 2)::INTEGER - 1)
      BETWEEN 1 AND 12
GROUP BY 1
"""

RFM_TIER_MIGRATION_SQL = """
, mid_sums AS (
  SELECT customer_id,
         max(CASE WHEN signup_date = '' THEN DATE '1900-01-01'
                  ELSE try_strptime(signup_date, '%d/%m/%Y')::DATE END) AS last_signup,
         count(*) AS frequency, sum(premium_rated) AS s, count(premium_rated) AS n
  FROM converted_fact WHERE sex IN ('M', 'F') AND period <= '201006'
  GROUP BY customer_id
),
mid_metrics AS (
  SELECT customer_id, date_diff('day', last_signup, DATE '2010-07-01')::INTEGER AS recency,
         frequency,
         CASE WHEN n = 0 THEN NULL
              ELSE (sign(s) * ((2 * abs((s * 10000)::HUGEINT) + 100 * n) // (200 * n)))::DECIMAL(38,0) / 100
         END::DECIMAL(18,2) AS monetary
  FROM mid_sums
),
mid_tiles AS (
  SELECT customer_id,
         ntile(5) OVER (ORDER BY recency DESC NULLS LAST, customer_id)
         + 2 * ntile(5) OVER (ORDER BY frequency, customer_id)
         + 3 * ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_id) AS score
  FROM mid_metrics
),
mid_tiers AS (
  SELECT customer_id, CASE WHEN score < 20 THEN '1. Bajo' WHEN score < 27 THEN '2. Medio'
                           ELSE '3. Alto' END AS tier_before
  FROM mid_tiles
)
SELECT m.tier_before, s.tier AS tier_after, count(*)::BIGINT AS customers
FROM mid_tiers m FULL OUTER JOIN rfm_scores s ON s.customer_id = m.customer_id
GROUP BY 1, 2
"""

PREMIUM_BRIDGE_SQL = """
, monthly AS (
  SELECT customer_id, left(period, 4)::INTEGER * 12 + right(period, 2)::INTEGER - 1 AS m, sum(premium_soles) AS v
  FROM converted_fact WHERE rtrim(period) <> '' GROUP BY ALL
),
everyone AS (
  SELECT c.customer_id, t.m, p.v AS before, n.v AS now,
         EXISTS (SELECT 1 FROM monthly e WHERE e.customer_id = c.customer_id AND e.m < t.m) AS known
  FROM (SELECT DISTINCT customer_id FROM monthly) c
  CROSS JOIN (SELECT unnest(range(min(m) + 1, max(m) + 1)) AS m FROM monthly) t
  LEFT JOIN monthly p ON p.customer_id = c.customer_id AND p.m = t.m - 1
  LEFT JOIN monthly n ON n.customer_id = c.customer_id AND n.m = t.m
)
SELECT (m // 12)::VARCHAR || lpad((m % 12 + 1)::VARCHAR, 2, '0') AS period,
       coalesce(sum(before), 0)::DECIMAL(28,4) AS opening,
       coalesce(sum(now) FILTER (WHERE NOT known), 0)::DECIMAL(28,4) AS gained,
       coalesce(sum(now) FILTER (WHERE known AND before IS NULL), 0)::DECIMAL(28,4) AS returned,
       coalesce(-sum(before) FILTER (WHERE now IS NULL), 0)::DECIMAL(28,4) AS lost,
       coalesce(sum(now - before) FILTER (WHERE now > before), 0)::DECIMAL(28,4) AS grown,
       coalesce(sum(now - before) FILTER (WHERE now < before), 0)::DECIMAL(28,4) AS shrunk,
       coalesce(sum(now), 0)::DECIMAL(28,4) AS closing
FROM everyone GROUP BY m
"""

RECONCILE_PREMIUM_SQL = """
, history_lines AS (
  SELECT period, premium * CASE upper(rtrim(currency)) WHEN 'USD' THEN 3.79 WHEN 'PEN' THEN 1 ELSE 0 END AS v,
         coalesce(c.n, 0) * coalesce(h.n, 0) AS copies
  FROM (SELECT *, upper(rtrim(customer_id)) AS k FROM policy_history) p
  LEFT JOIN (SELECT upper(rtrim(customer_id)) AS k, period, count(*) AS n FROM customer_history GROUP BY ALL) c
    USING (k, period)
  LEFT JOIN (SELECT upper(rtrim(customer_id)) AS k, period, count(*) AS n FROM holding_history GROUP BY ALL) h
    USING (k, period)
)
SELECT period, sum(v)::DECIMAL(28,4) AS history_premium,
       coalesce(sum(v) FILTER (WHERE copies = 0), 0)::DECIMAL(28,4) AS lost_premium,
       coalesce(sum(v * (copies - 1)) FILTER (WHERE copies > 0), 0)::DECIMAL(28,4) AS repeated_premium,
       coalesce((SELECT sum(premium_soles) FROM converted_fact f WHERE f.period = l.period), 0)::DECIMAL(28,4)
         AS fact_premium
FROM history_lines l GROUP BY period
"""

PRODUCT_AFFINITY_SQL = """
, held AS (
  SELECT DISTINCT customer_id, product_code FROM fact
  WHERE sex IN ('M', 'F') AND period = (SELECT max(period) FROM fact WHERE sex IN ('M', 'F'))
),
holders AS (SELECT product_code, count(*) AS n FROM held GROUP BY 1)
SELECT a.product_code, b.product_code AS other_code, count(*)::BIGINT AS customers,
       count(*) / any_value(ha.n) AS confidence,
       count(*) * (SELECT count(DISTINCT customer_id) FROM held) / (any_value(ha.n) * any_value(hb.n)) AS lift
FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.product_code <> b.product_code
JOIN holders ha ON ha.product_code = a.product_code JOIN holders hb ON hb.product_code = b.product_code
GROUP BY 1, 2
"""

RFM_DEFINITION_SENSITIVITY_SQL = """
, other_metrics AS (
  SELECT customer_id, count(DISTINCT period) AS active_months,
         max(CASE WHEN start_date = '' THEN DATE '1900-01-01'
                  ELSE try_strptime(start_date, '%d/%m/%Y')::DATE END) AS last_start,
         max(signup_date) AS text_date
  FROM fact WHERE sex IN ('M', 'F') GROUP BY customer_id
),
tiles AS (
  SELECT tier, r_score AS r, f_score AS f, m_score AS m,
         ntile(5) OVER (ORDER BY active_months, customer_id) AS f_months,
         ntile(5) OVER (ORDER BY last_start NULLS LAST, customer_id) AS r_purchase,
         ntile(5) OVER (ORDER BY CASE WHEN text_date = '' THEN DATE '1900-01-01'
                                      ELSE try_strptime(text_date, '%d/%m/%Y')::DATE END NULLS LAST,
                        customer_id) AS r_text
  FROM rfm_scores JOIN other_metrics USING (customer_id)
),
rescored AS (
  SELECT 'months' AS definition, tier, r + 2 * f_months + 3 * m AS score FROM tiles
  UNION ALL SELECT 'purchase', tier, r_purchase + 2 * f + 3 * m FROM tiles
  UNION ALL SELECT 'text_date', tier, r_text + 2 * f + 3 * m FROM tiles
)
SELECT definition, tier, CASE WHEN score < 20 THEN '1. Bajo' WHEN score < 27 THEN '2. Medio' ELSE '3. Alto' END
       AS new_tier, count(*)::BIGINT AS customers
FROM rescored GROUP BY ALL
"""

FILE_CORRECTIONS_SQL = """
, contents AS (
  SELECT file_name, raw_line AS content FROM decoded_lines
  UNION ALL
  SELECT file_name, array_to_string(list_transform([customer_id, agency_code, segment_code, period, sex, age, geo_code,
         income, employment_code, signup_date], lambda x: coalesce(x, '')), ';') FROM customer_feed
  UNION ALL
  SELECT file_name, array_to_string(list_transform([customer_id, period, product_code, channel_code, currency,
         start_date, end_date, premium, insured_capital, commission], lambda x: coalesce(x, '')), ';') FROM policy_feed
  UNION ALL
  SELECT file_name, array_to_string(list_transform([customer_id, period, flag_vip, flag_vph, flag_tc, flag_aho,
         flag_seg, flag_sbs], lambda x: coalesce(x, '')), ';') FROM holding_feed
),
delivered AS (SELECT file_name FROM feed_lines UNION SELECT file_name FROM contents),
corrected AS (
  SELECT file_name, replace(file_name, '_v2.csv', '.csv') AS earlier FROM delivered
  WHERE file_name LIKE '%\\_v2.csv' ESCAPE '\\'
    AND replace(file_name, '_v2.csv', '.csv') IN (SELECT file_name FROM delivered)
)
SELECT c.file_name, t.content, count(*) FILTER (WHERE t.file_name = c.earlier)::BIGINT AS copies_before,
       count(*) FILTER (WHERE t.file_name = c.file_name)::BIGINT AS copies_after
FROM corrected c JOIN contents t ON t.file_name IN (c.file_name, c.earlier)
GROUP BY 1, 2 HAVING copies_before <> copies_after
"""

STAGE_FEEDS_SQL = "SELECT file_name, line_no, feed, f AS fields FROM accepted_lines"

RETENTION_CURVES_SQL = """
, people AS (SELECT *, (left(period, 4)::INT * 12 + right(period, 2)::INT) AS m FROM fact WHERE sex IN ('M', 'F') AND period <> ''),
stays AS (SELECT customer_id, min(m) AS a, max(m) AS b FROM people GROUP BY 1),
entered AS (
  SELECT DISTINCT customer_id, channel_code, b - a AS months, b < (SELECT max(m) FROM people) AS gone
  FROM people JOIN stays USING (customer_id) WHERE m = a
),
curve AS (
  SELECT c.channel_code, t.months::INT AS months, count(*) AS at_risk, count(*) FILTER (WHERE gone AND c.months = t.months) AS lost
  FROM (SELECT channel_code, unnest(range(max(months) + 1)) AS months FROM entered GROUP BY 1) t
  JOIN entered c ON c.channel_code = t.channel_code AND c.months >= t.months GROUP BY 1, 2
)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY channel_code ORDER BY months) AS survival FROM curve
"""

NEXT_PRODUCT_OFFERS_SQL = PRODUCT_AFFINITY_SQL.replace("SELECT a.product_code, b.product_code AS other_code, count(*)::BIGINT",
                                                       """, affinity AS (
SELECT a.product_code, b.product_code AS other_code, count(*)::BIGINT""") + """),
reasons AS (
  SELECT h.customer_id, a.other_code AS product_code, a.product_code AS because_of, a.confidence AS score
  FROM held h JOIN affinity a USING (product_code)
  WHERE NOT EXISTS (FROM held x WHERE x.customer_id = h.customer_id AND x.product_code = a.other_code)
  QUALIFY row_number() OVER (PARTITION BY h.customer_id, a.other_code ORDER BY a.confidence DESC, a.product_code) = 1
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_code)::INT AS rank,
       product_code, because_of, score
FROM reasons QUALIFY rank <= 3
"""

SUGGEST_CODES_SQL = """
, codes AS (
  SELECT field, upper(rtrim(code)) AS code, count(*) AS rows FROM (
    UNPIVOT (SELECT agency_code, segment_code, geo_code FROM customer_history) ON COLUMNS(*) INTO NAME field VALUE code
    UNION ALL SELECT 'product_code', product_code FROM policy_history) GROUP BY 1, 2
),
valid AS (
  SELECT 'agency_code' AS field, upper(rtrim(agency_code)) AS suggestion FROM agency_master
  UNION SELECT 'segment_code', upper(rtrim(segment_code)) FROM segment_master
  UNION SELECT 'geo_code', upper(rtrim(geo_code)) FROM geo_master
  UNION SELECT 'product_code', upper(rtrim(product_code)) FROM product_master
),
near AS (
  SELECT c.field, c.code, suggestion, levenshtein(c.code, suggestion)::INT AS distance
  FROM codes c JOIN valid v ON v.field = c.field AND levenshtein(c.code, suggestion) <= 2
  QUALIFY distance = min(distance) OVER (PARTITION BY c.field, c.code)
)
SELECT c.field, c.code, n.suggestion, n.distance, c.rows
FROM codes c LEFT JOIN near n USING (field, code)
WHERE (c.field, c.code) NOT IN (SELECT (field, suggestion) FROM valid)
"""

FINAL_SELECTS = {
    "split_feed_rejects": SPLIT_FEED_REJECTS_SQL,
    "validate_feed_files": VALIDATE_FEED_FILES_SQL,
    "load_customer_history": LOAD_CUSTOMER_HISTORY_SQL,
    "load_policy_history": LOAD_POLICY_HISTORY_SQL,
    "load_holding_history": LOAD_HOLDING_HISTORY_SQL,
    "load_feeds": LOAD_FEEDS_SQL,
    "rollup_policies": ROLLUP_POLICIES_SQL,
    "prepare_customers": PREPARE_CUSTOMERS_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "check_fact_not_null": CHECK_FACT_NOT_NULL_SQL,
    "rfm_metrics": RFM_METRICS_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "rfm_tier_summary": RFM_TIER_SUMMARY_SQL,
    "rfm_overall_summary": RFM_OVERALL_SUMMARY_SQL,
    "latest_customer_attributes": LATEST_CUSTOMER_ATTRIBUTES_SQL,
    "latest_customer_totals": LATEST_CUSTOMER_TOTALS_SQL,
    "preferred_channel": PREFERRED_CHANNEL_SQL,
    "customer_profile": CUSTOMER_PROFILE_SQL,
    "segment_customers": SEGMENT_CUSTOMERS_SQL,
    "daily_refresh": SEGMENT_CUSTOMERS_SQL,
    "channel_share": CHANNEL_SHARE_SQL,
    "product_premium_share": PRODUCT_PREMIUM_SHARE_SQL,
    "agency_monthly_top": AGENCY_MONTHLY_TOP_SQL,
    "segment_premium": SEGMENT_PREMIUM_SQL,
    "band_matrix": BAND_MATRIX_SQL,
    "commission_by_channel_month": COMMISSION_BY_CHANNEL_MONTH_SQL,
    "unknown_currency_premium": UNKNOWN_CURRENCY_PREMIUM_SQL,
    "coverage_summary": COVERAGE_SUMMARY_SQL,
    "retention_candidates": RETENTION_CANDIDATES_SQL,
    "tier_by_department": TIER_BY_DEPARTMENT_SQL,
    "tier_by_generation": TIER_BY_GENERATION_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_policies": CLEAN_POLICIES_SQL,
    "clean_holdings": CLEAN_HOLDINGS_SQL,
    "geo_code_mode": GEO_CODE_MODE_SQL,
    "read_feed_lines": READ_FEED_LINES_SQL,
    "list_feed_files": LIST_FEED_FILES_SQL,
    "latest_file_per_month": LATEST_FILE_PER_MONTH_SQL,
    "late_rows_report": LATE_ROWS_REPORT_SQL,
    "duplicate_customer_months": DUPLICATE_CUSTOMER_MONTHS_SQL,
    "fact_join_losses": FACT_JOIN_LOSSES_SQL,
    "check_fact_foreign_keys": CHECK_FACT_FOREIGN_KEYS_SQL,
    "master_dimensions": MASTER_DIMENSIONS_SQL,
    "customer_month_persistence": CUSTOMER_MONTH_PERSISTENCE_SQL,
    "monthly_customer_flows": MONTHLY_CUSTOMER_FLOWS_SQL,
    "monthly_premium_trend": MONTHLY_PREMIUM_TREND_SQL,
    "geo_premium": GEO_PREMIUM_SQL,
    "channel_agency_premium": CHANNEL_AGENCY_PREMIUM_SQL,
    "vip_employment_profile": VIP_EMPLOYMENT_PROFILE_SQL,
    "cross_sell_candidates": CROSS_SELL_CANDIDATES_SQL,
    "product_mix_by_tier": PRODUCT_MIX_BY_TIER_SQL,
    "policy_expiry_by_month": POLICY_EXPIRY_BY_MONTH_SQL,
    "rfm_tier_migration": RFM_TIER_MIGRATION_SQL,
    "premium_bridge": PREMIUM_BRIDGE_SQL,
    "reconcile_premium": RECONCILE_PREMIUM_SQL,
    "product_affinity": PRODUCT_AFFINITY_SQL,
    "rfm_definition_sensitivity": RFM_DEFINITION_SENSITIVITY_SQL,
    "file_corrections": FILE_CORRECTIONS_SQL,
    "stage_feeds": STAGE_FEEDS_SQL,
    "retention_curves": RETENTION_CURVES_SQL,
    "next_product_offers": NEXT_PRODUCT_OFFERS_SQL,
    "suggest_codes": SUGGEST_CODES_SQL,
}


def reference_queries() -> dict[str, str]:
    """Complete DuckDB statements by job name: the shared CTEs, then the job's SELECT."""
    return {name: f"WITH {BASE_SQL.strip()}\n{select.strip()}" for name, select in FINAL_SELECTS.items()}

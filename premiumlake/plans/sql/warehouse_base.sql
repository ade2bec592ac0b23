-- DuckDB statement of the warehouse, from the input tables to the RFM scores.
-- A list of common table expressions; each check query appends its own SELECT.
-- Reload cutoff 201011, as-of date 2011-01-01.

-- Raw lines of the newer files: feed from the name prefix, bytes as hex.
raw_lines AS (
  SELECT file_name, line_no, arrived_at,
         CASE WHEN starts_with(file_name, 'clientes_') THEN 'customers'
              WHEN starts_with(file_name, 'seguros_') THEN 'policies'
              WHEN starts_with(file_name, 'productos_') THEN 'holdings' END AS feed,
         hex(line) AS hx
  FROM feed_lines
  WHERE line_no >= 2
),
line_bytes AS (
  SELECT file_name, line_no, arrived_at, feed,
         list_transform(range(0, length(hx) // 2),
                        lambda i: ('0x' || substr(hx, 2 * i + 1, 2))::INTEGER) AS b
  FROM raw_lines
  WHERE feed IS NOT NULL
),
-- Code page 1252: Latin-1 except for these characters at bytes 0x80-0x9F.
decoded_lines AS (
  SELECT file_name, line_no, arrived_at, feed,
         array_to_string(list_transform(b, lambda x: CASE x
           WHEN 128 THEN '€' WHEN 130 THEN '‚' WHEN 131 THEN 'ƒ' WHEN 132 THEN '„'
           WHEN 133 THEN '…' WHEN 134 THEN '†' WHEN 135 THEN '‡' WHEN 136 THEN 'ˆ'
           WHEN 137 THEN '‰' WHEN 138 THEN 'Š' WHEN 139 THEN '‹' WHEN 140 THEN 'Œ'
           WHEN 142 THEN 'Ž' WHEN 145 THEN '‘' WHEN 146 THEN '’' WHEN 147 THEN '“'
           WHEN 148 THEN '”' WHEN 149 THEN '•' WHEN 150 THEN '–' WHEN 151 THEN '—'
           WHEN 152 THEN '˜' WHEN 153 THEN '™' WHEN 154 THEN 'š' WHEN 155 THEN '›'
           WHEN 156 THEN 'œ' WHEN 158 THEN 'ž' WHEN 159 THEN 'Ÿ'
           ELSE chr(x) END), '') AS raw_line
  FROM line_bytes
),
split_lines AS (
  SELECT *, string_split(raw_line, ';') AS f,
         CASE feed
           WHEN 'customers' THEN ['customer_id', 'agency_code', 'segment_code', 'period', 'sex', 'age',
                                  'geo_code', 'income', 'employment_code', 'signup_date']
           WHEN 'policies' THEN ['customer_id', 'period', 'product_code', 'channel_code', 'currency',
                                 'start_date', 'end_date', 'premium', 'insured_capital', 'commission']
           ELSE ['customer_id', 'period', 'flag_vip', 'flag_vph', 'flag_tc', 'flag_aho', 'flag_seg',
                 'flag_sbs'] END AS names
  FROM decoded_lines
),
flagged_lines AS (
  SELECT *,
         len(f) <> len(names) AS bad_count,
         list_position(list_transform(f, lambda x, i:
             length(x) > CASE WHEN feed = 'customers' AND i = 4 THEN 6 ELSE 50 END), true) AS wide_at,
         CASE
           WHEN feed = 'customers' AND NOT (trim(f[6]) = '' OR (regexp_matches(trim(f[6]), '^-?[0-9]+$') AND TRY_CAST(trim(f[6]) AS INTEGER) IS NOT NULL)) THEN 'age'
           WHEN feed = 'customers' AND NOT (trim(f[8]) = '' OR (regexp_matches(trim(f[8]), '^-?[0-9]+(\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(f[8]) AS DECIMAL(38,10))) <= 9999999999999999.99, false))) THEN 'income'
           WHEN feed = 'policies' AND NOT (trim(f[8]) = '' OR (regexp_matches(trim(f[8]), '^-?[0-9]+(\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(f[8]) AS DECIMAL(38,10))) <= 9999999999999999.99, false))) THEN 'premium'
           WHEN feed = 'policies' AND NOT (trim(f[9]) = '' OR (regexp_matches(trim(f[9]), '^-?[0-9]+(\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(f[9]) AS DECIMAL(38,10))) <= 9999999999999999.99, false))) THEN 'insured_capital'
           WHEN feed = 'policies' AND NOT (trim(f[10]) = '' OR (regexp_matches(trim(f[10]), '^-?[0-9]+(\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(f[10]) AS DECIMAL(38,10))) <= 9999999999999999.99, false))) THEN 'commission'
         END AS nan_at,
         trim(f[CASE WHEN feed = 'customers' THEN 4 ELSE 2 END]) AS trimmed_period
  FROM split_lines
),
checked_lines AS (
  SELECT file_name, line_no, arrived_at, feed, raw_line, f,
         CASE WHEN bad_count THEN 'field_count'
              WHEN wide_at > 0 THEN 'too_wide'
              WHEN nan_at IS NOT NULL THEN 'not_a_number'
              WHEN trimmed_period < '201011' THEN 'before_cutoff' END AS reason,
         CASE WHEN bad_count THEN NULL
              WHEN wide_at > 0 THEN names[wide_at]
              WHEN nan_at IS NOT NULL THEN nan_at
              WHEN trimmed_period < '201011' THEN 'period' END AS column_name
  FROM flagged_lines
),
-- A file named ..._v2.csv replaces the file of the same name without _v2.
replaced_lines AS (
  SELECT DISTINCT regexp_replace(file_name, '_v2\.csv$', '.csv') AS file_name
  FROM feed_lines WHERE regexp_matches(file_name, '_v2\.csv$')
),
accepted_lines AS (
  SELECT * FROM checked_lines
  WHERE reason IS NULL AND file_name NOT IN (SELECT file_name FROM replaced_lines)
),
current_customer_feed AS (
  SELECT * FROM customer_feed WHERE file_name NOT IN (
    SELECT regexp_replace(file_name, '_v2\.csv$', '.csv') FROM customer_feed
    WHERE regexp_matches(file_name, '_v2\.csv$'))
),
current_policy_feed AS (
  SELECT * FROM policy_feed WHERE file_name NOT IN (
    SELECT regexp_replace(file_name, '_v2\.csv$', '.csv') FROM policy_feed
    WHERE regexp_matches(file_name, '_v2\.csv$'))
),
current_holding_feed AS (
  SELECT * FROM holding_feed WHERE file_name NOT IN (
    SELECT regexp_replace(file_name, '_v2\.csv$', '.csv') FROM holding_feed
    WHERE regexp_matches(file_name, '_v2\.csv$'))
),
-- Customer history: landed rows before the cutoff with numeric age and income, plus accepted lines.
customer_landed AS (
  SELECT file_name, line_no,
         coalesce(customer_id, '') AS customer_id, coalesce(agency_code, '') AS agency_code,
         coalesce(segment_code, '') AS segment_code, coalesce(period, '') AS period,
         coalesce(sex, '') AS sex, coalesce(age, '') AS age, coalesce(geo_code, '') AS geo_code,
         coalesce(income, '') AS income, coalesce(employment_code, '') AS employment_code,
         coalesce(signup_date, '') AS signup_date
  FROM current_customer_feed
  WHERE period < '201011'
    AND (trim(coalesce(age, '')) = '' OR (regexp_matches(trim(age), '^-?[0-9]+$') AND TRY_CAST(trim(age) AS INTEGER) IS NOT NULL))
    AND (trim(coalesce(income, '')) = '' OR (regexp_matches(trim(income), '^-?[0-9]+(\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(income) AS DECIMAL(38,10))) <= 9999999999999999.99, false)))
),
customer_batch AS (
  SELECT file_name, line_no, f[1] AS customer_id, f[2] AS agency_code, f[3] AS segment_code,
         f[4] AS period, f[5] AS sex, f[6] AS age, f[7] AS geo_code, f[8] AS income,
         f[9] AS employment_code, f[10] AS signup_date
  FROM accepted_lines WHERE feed = 'customers'
),
geo_mode_landed AS (
  SELECT code FROM (
    SELECT rtrim(CASE WHEN length(rtrim(geo_code)) < 7 THEN '0' || geo_code ELSE geo_code END) AS code,
           count(*) AS n
    FROM customer_landed WHERE rtrim(geo_code) <> '' GROUP BY 1)
  ORDER BY n DESC, code LIMIT 1
),
geo_mode_batch AS (
  SELECT code FROM (
    SELECT rtrim(CASE WHEN length(rtrim(geo_code)) < 7 THEN '0' || geo_code ELSE geo_code END) AS code,
           count(*) AS n
    FROM customer_batch WHERE rtrim(geo_code) <> '' GROUP BY 1)
  ORDER BY n DESC, code LIMIT 1
),
customer_history AS (
  SELECT file_name, line_no, customer_id,
         right('0000' || ltrim(agency_code), 4) AS agency_code,
         segment_code, period, sex, age,
         CASE WHEN rtrim(geo_code) = ''
                THEN coalesce((SELECT code FROM geo_mode_landed), (SELECT code FROM geo_mode_batch))
              WHEN length(rtrim(geo_code)) < 7 THEN '0' || geo_code
              ELSE geo_code END AS geo_code,
         income, rpad(left(employment_code, 1), 1, ' ') AS employment_code, signup_date
  FROM (SELECT * FROM customer_landed UNION ALL SELECT * FROM customer_batch)
),
-- Policy history: landed lines before the cutoff plus accepted lines, amounts typed.
policy_rows AS (
  SELECT file_name, line_no,
         coalesce(customer_id, '') AS customer_id, coalesce(period, '') AS period,
         coalesce(product_code, '') AS product_code, coalesce(channel_code, '') AS channel_code,
         coalesce(currency, '') AS currency, coalesce(start_date, '') AS start_date,
         coalesce(end_date, '') AS end_date, coalesce(premium, '') AS premium,
         coalesce(insured_capital, '') AS insured_capital, coalesce(commission, '') AS commission
  FROM current_policy_feed WHERE period < '201011'
  UNION ALL
  SELECT file_name, line_no, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10]
  FROM accepted_lines WHERE feed = 'policies'
),
policy_history AS (
  SELECT file_name, line_no, customer_id, period,
         right('0000' || ltrim(product_code), 4) AS product_code,
         right('00' || ltrim(channel_code), 2) AS channel_code,
         currency, start_date, end_date,
         CASE WHEN trim(premium) = '' THEN '0' ELSE trim(premium) END::DECIMAL(18,2) AS premium,
         CASE WHEN trim(insured_capital) = '' THEN '0' ELSE trim(insured_capital) END::DECIMAL(18,2) AS insured_capital,
         CASE WHEN trim(commission) = '' THEN '0' ELSE trim(commission) END::DECIMAL(18,2) AS commission
  FROM policy_rows
  WHERE (trim(premium) = '' OR (regexp_matches(trim(premium), '^-?[0-9]+(\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(premium) AS DECIMAL(38,10))) <= 9999999999999999.99, false)))
    AND (trim(insured_capital) = '' OR (regexp_matches(trim(insured_capital), '^-?[0-9]+(\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(insured_capital) AS DECIMAL(38,10))) <= 9999999999999999.99, false)))
    AND (trim(commission) = '' OR (regexp_matches(trim(commission), '^-?[0-9]+(\.[0-9]+)?$') AND coalesce(abs(TRY_CAST(trim(commission) AS DECIMAL(38,10))) <= 9999999999999999.99, false)))
),
-- Holding history: landed rows before the cutoff plus accepted lines, flags cut to one character.
holding_rows AS (
  SELECT file_name, line_no, coalesce(customer_id, '') AS customer_id, coalesce(period, '') AS period,
         flag_vip, flag_vph, flag_tc, flag_aho, flag_seg, flag_sbs
  FROM current_holding_feed WHERE period < '201011'
  UNION ALL
  SELECT file_name, line_no, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8]
  FROM accepted_lines WHERE feed = 'holdings'
),
holding_history AS (
  SELECT file_name, line_no, customer_id, period,
         rpad(left(coalesce(flag_vip, ''), 1), 1, ' ') AS flag_vip,
         rpad(left(coalesce(flag_vph, ''), 1), 1, ' ') AS flag_vph,
         rpad(left(coalesce(flag_tc, ''), 1), 1, ' ') AS flag_tc,
         rpad(left(coalesce(flag_aho, ''), 1), 1, ' ') AS flag_aho,
         rpad(left(coalesce(flag_seg, ''), 1), 1, ' ') AS flag_seg,
         rpad(left(coalesce(flag_sbs, ''), 1), 1, ' ') AS flag_sbs
  FROM holding_rows
),
-- The fact: typed customers, policies summed to the fact grain, holdings; inner joins.
typed_customers AS (
  SELECT upper(rtrim(customer_id)) AS customer_id, upper(rtrim(agency_code)) AS agency_code,
         upper(rtrim(segment_code)) AS segment_code, period, upper(rtrim(sex)) AS sex,
         CASE WHEN trim(age) = '' THEN 0 ELSE trim(age)::INTEGER END AS age,
         upper(rtrim(geo_code)) AS geo_code,
         CASE WHEN trim(income) = '' THEN '0' ELSE trim(income) END::DECIMAL(18,2) AS income,
         upper(rtrim(employment_code)) AS employment_code, trim(signup_date) AS signup_date
  FROM customer_history
),
banded_customers AS (
  SELECT *,
         CASE WHEN age < 1 THEN 1 WHEN age <= 25 THEN 2 WHEN age <= 30 THEN 3 WHEN age <= 35 THEN 4
              WHEN age <= 40 THEN 5 WHEN age <= 45 THEN 6 WHEN age <= 50 THEN 7 WHEN age <= 55 THEN 8
              WHEN age <= 60 THEN 9 WHEN age <= 65 THEN 10 ELSE 11 END AS age_band_id,
         CASE WHEN income = 0 THEN 1 WHEN income <= 1000 THEN 2 WHEN income <= 2500 THEN 3
              WHEN income <= 3500 THEN 4 WHEN income <= 7000 THEN 5 WHEN income <= 10000 THEN 6
              ELSE 7 END AS income_band_id
  FROM typed_customers
),
policy_rollup AS (
  SELECT upper(rtrim(customer_id)) AS customer_id, period,
         upper(rtrim(product_code)) AS product_code, upper(rtrim(channel_code)) AS channel_code,
         upper(rtrim(currency)) AS currency, trim(start_date) AS start_date,
         nullif(trim(end_date), '') AS end_date,
         sum(premium)::DECIMAL(18,2) AS total_premium,
         sum(insured_capital)::DECIMAL(18,2) AS total_insured_capital,
         sum(commission)::DECIMAL(18,2) AS total_commission
  FROM policy_history
  GROUP BY ALL
),
fact AS (
  SELECT c.customer_id, c.agency_code, c.segment_code, c.period, c.sex, c.age, c.geo_code,
         c.income, c.employment_code, c.signup_date, c.age_band_id, c.income_band_id,
         p.product_code, p.channel_code, p.currency, p.start_date, p.end_date,
         p.total_premium, p.total_insured_capital, p.total_commission,
         h.flag_vip, h.flag_vph, h.flag_tc, h.flag_aho, h.flag_seg, h.flag_sbs
  FROM banded_customers c
  JOIN policy_rollup p ON p.customer_id = c.customer_id AND p.period = c.period
  JOIN (SELECT upper(rtrim(customer_id)) AS customer_id, period, flag_vip, flag_vph, flag_tc,
               flag_aho, flag_seg, flag_sbs FROM holding_history) h
    ON h.customer_id = c.customer_id AND h.period = c.period
),
converted_fact AS (
  SELECT *,
         CASE currency WHEN 'USD' THEN total_premium * 3.79 WHEN 'PEN' THEN total_premium END AS premium_rated,
         CASE currency WHEN 'USD' THEN total_premium * 3.79 WHEN 'PEN' THEN total_premium ELSE 0 END AS premium_soles,
         CASE currency WHEN 'USD' THEN total_insured_capital * 3.79 WHEN 'PEN' THEN total_insured_capital ELSE 0 END AS capital_soles,
         CASE currency WHEN 'USD' THEN total_commission * 3.79 WHEN 'PEN' THEN total_commission ELSE 0 END AS commission_soles
  FROM fact
),
-- RFM: metrics per individual, exact half-up rounding of the mean in cents.
rfm_sums AS (
  SELECT customer_id,
         max(CASE WHEN signup_date = '' THEN DATE '1900-01-01'
                  ELSE try_strptime(signup_date, '%d/%m/%Y')::DATE END) AS last_signup,
         count(*) AS frequency,
         sum(premium_rated) AS s, count(premium_rated) AS n
  FROM converted_fact WHERE sex IN ('M', 'F')
  GROUP BY customer_id
),
rfm_metrics AS (
  SELECT customer_id,
         date_diff('day', last_signup, DATE '2011-01-01')::INTEGER AS recency,
         frequency::BIGINT AS frequency,
         CASE WHEN n = 0 THEN NULL
              ELSE (sign(s) * ((2 * abs((s * 10000)::HUGEINT) + 100 * n) // (200 * n)))::DECIMAL(38,0) / 100
         END::DECIMAL(18,2) AS monetary
  FROM rfm_sums
),
rfm_tiles AS (
  SELECT *,
         ntile(5) OVER (ORDER BY recency DESC NULLS LAST, customer_id) AS r_score,
         ntile(5) OVER (ORDER BY frequency, customer_id) AS f_score,
         ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_id) AS m_score
  FROM rfm_metrics
),
rfm_scores AS (
  SELECT customer_id, recency, frequency, monetary,
         r_score::INTEGER AS r_score, f_score::INTEGER AS f_score, m_score::INTEGER AS m_score,
         (r_score + 2 * f_score + 3 * m_score)::INTEGER AS score,
         CASE WHEN r_score + 2 * f_score + 3 * m_score < 20 THEN '1. Bajo'
              WHEN r_score + 2 * f_score + 3 * m_score < 27 THEN '2. Medio'
              ELSE '3. Alto' END AS tier
  FROM rfm_tiles
),
-- Latest month of each individual and its decoded profile.
latest_period AS (
  SELECT customer_id, max(period) AS period FROM fact WHERE sex IN ('M', 'F') GROUP BY customer_id
),
latest_rows AS (
  SELECT f.* FROM converted_fact f JOIN latest_period l USING (customer_id, period)
),
geo_members AS (
  SELECT geo_code, department, province, district FROM geo_master
  UNION ALL
  SELECT g, '', '', '' FROM (VALUES ('01'), ('0810003'), ('0811000'), ('0810006')) t(g)
  WHERE g NOT IN (SELECT geo_code FROM geo_master)
),
latest_attributes AS (
  SELECT DISTINCT r.customer_id, r.age,
         CASE r.age_band_id WHEN 1 THEN '1. SIN EDAD' WHEN 2 THEN '2. HASTA 25 AÑOS'
           WHEN 3 THEN '3. DE 25 A 30 AÑOS' WHEN 4 THEN '4. DE 30 A 35 AÑOS'
           WHEN 5 THEN '5. DE 35 A 40 AÑOS' WHEN 6 THEN '6. DE 40 A 45 AÑOS'
           WHEN 7 THEN '7. DE 45 A 50 AÑOS' WHEN 8 THEN '8. DE 50 A 55 AÑOS'
           WHEN 9 THEN '9. DE 55 A 60 AÑOS' WHEN 10 THEN '10. DE 60 A 65 AÑOS'
           WHEN 11 THEN '11. MÁS DE 65 AÑOS' END AS age_band,
         CASE WHEN r.age BETWEEN 12 AND 27 THEN '6. Z' WHEN r.age BETWEEN 28 AND 43 THEN '5. Millennial'
              WHEN r.age BETWEEN 44 AND 59 THEN '4. X' WHEN r.age BETWEEN 60 AND 78 THEN '3. Baby Boomers'
              WHEN r.age BETWEEN 79 AND 96 THEN '2. Silenciosa' WHEN r.age >= 97 THEN '1. G.I.'
              ELSE '0. Desconocida' END AS generation,
         r.sex, r.geo_code, g.department, g.province, g.district,
         CASE r.employment_code WHEN 'A' THEN 'EMPLEADO FIJO' WHEN 'C' THEN 'EMPLEADO CONTRATADO'
              WHEN 'P' THEN 'PENSIONISTA' END AS employment,
         r.income,
         CASE r.income_band_id WHEN 1 THEN '1. SIN INGRESO' WHEN 2 THEN '2. HASTA 1000 SOLES'
           WHEN 3 THEN '3. DE 1000 A 2500 SOLES' WHEN 4 THEN '4. DE 2500 A 3500 SOLES'
           WHEN 5 THEN '5. DE 3500 A 7000 SOLES' WHEN 6 THEN '6. DE 7000 A 10000 SOLES'
           WHEN 7 THEN '7. DE 10,000 A MÁS' END AS income_band,
         r.agency_code, r.segment_code,
         r.flag_vip, r.flag_vph, r.flag_tc, r.flag_aho, r.flag_seg, r.flag_sbs
  FROM latest_rows r LEFT JOIN geo_members g ON upper(rtrim(g.geo_code)) = r.geo_code
),
latest_totals AS (
  SELECT customer_id,
         round(sum(premium_soles), 2)::DECIMAL(18,2) AS total_premium,
         round(sum(capital_soles), 2)::DECIMAL(18,2) AS total_insured_capital,
         round(sum(commission_soles), 2)::DECIMAL(18,2) AS total_commission,
         min(channel_code) FILTER (WHERE currency = 'PEN') AS pen_channel,
         min(channel_code) AS any_channel
  FROM latest_rows GROUP BY customer_id
),
preferred_channel AS (
  SELECT customer_id, coalesce(pen_channel, any_channel) AS channel_code,
         CASE coalesce(pen_channel, any_channel) WHEN '01' THEN 'AGENCIAS' WHEN '02' THEN 'DIGITAL'
              WHEN '03' THEN 'TELEMARKETING' END AS channel
  FROM latest_totals
),
customer_profile AS (
  SELECT a.customer_id, a.age, a.age_band, a.generation, a.sex, a.geo_code, a.department,
         a.province, a.district, a.employment, a.income, a.income_band, c.channel,
         a.agency_code, a.segment_code, t.total_premium, t.total_insured_capital,
         t.total_commission, a.flag_vip, a.flag_vph, a.flag_tc, a.flag_aho, a.flag_seg, a.flag_sbs
  FROM latest_attributes a
  JOIN latest_totals t USING (customer_id)
  JOIN preferred_channel c USING (customer_id)
),
rfm_mart AS (
  SELECT s.customer_id, s.recency, s.frequency, s.monetary, s.tier,
         p.age, p.age_band, p.generation, p.sex, p.geo_code, p.department, p.province, p.district,
         p.employment, p.income, p.income_band, p.channel, p.agency_code, p.segment_code,
         p.total_premium, p.total_insured_capital, p.total_commission,
         p.flag_vip, p.flag_vph, p.flag_tc, p.flag_aho, p.flag_seg, p.flag_sbs
  FROM rfm_scores s JOIN customer_profile p USING (customer_id)
)

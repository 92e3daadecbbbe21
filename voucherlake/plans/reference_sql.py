"""Reference SQL for the report, gold and dimension jobs.

Each statement states what a job returns, in the DuckDB dialect over views
named after the input tables (session time zone UTC). Tests run them and
compare the rows with the Spark jobs.
"""

# Vouchers per (category, domain), nulls as their own groups.
VOUCHERS_PER_CATEGORY_DOMAIN_SQL = """
SELECT new_category, domain, count(*) AS access_count FROM voucher_log GROUP BY new_category, domain
"""

# Every (category, domain) ranked by vouchers within its category.
RANKED_CATEGORY_DOMAINS_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY new_category ORDER BY access_count DESC) AS INTEGER) AS rank
FROM (""" + VOUCHERS_PER_CATEGORY_DOMAIN_SQL + ") c"

# The top five per category, ties at the cut kept.
TOP_FIVE_DOMAINS_PER_CATEGORY_SQL = "SELECT * FROM (" + RANKED_CATEGORY_DOMAINS_SQL + ") r WHERE rank <= 5"

# The same over vouchers created before 2026-10-02 (the 2026-10-01 commit).
TOP_FIVE_DOMAINS_AS_OF_OCTOBER_FIRST_SQL = """
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY new_category ORDER BY access_count DESC) AS INTEGER) AS rank FROM (
    SELECT new_category, domain, count(*) AS access_count FROM voucher_log
    WHERE created_at < TIMESTAMPTZ '2026-10-02 00:00:00+00' GROUP BY new_category, domain) c) r
WHERE rank <= 5
"""

# Leaders collapsed to one row per domain: highest count, then category order, null last.
TOP_DOMAINS_ONE_PER_DOMAIN_SQL = """
SELECT new_category, domain, access_count, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY domain
      ORDER BY access_count DESC, new_category IS NULL, new_category) AS rn
  FROM (""" + TOP_FIVE_DOMAINS_PER_CATEGORY_SQL + """) t WHERE domain IS NOT NULL) x
WHERE rn = 1
"""

# The first 50 leaders by category, rank and domain, nulls first.
TOP_DOMAINS_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY new_category ASC NULLS FIRST, rank, domain ASC NULLS FIRST) AS INTEGER) AS pos,
       new_category, domain, access_count, rank
FROM (""" + TOP_FIVE_DOMAINS_PER_CATEGORY_SQL + """) t
ORDER BY pos LIMIT 50
"""

# Top ten known campaigns per target category by vouchers.
CAMPAIGN_LEADERBOARD_SQL = """
SELECT * FROM (
  SELECT c.target_category, v.store_id, v.vouchers,
         CAST(rank() OVER (PARTITION BY c.target_category ORDER BY v.vouchers DESC) AS INTEGER) AS rank
  FROM (SELECT store_id, count(*) AS vouchers FROM voucher_log GROUP BY store_id) v
  JOIN campaigns c ON c.store_id = v.store_id) r
WHERE rank <= 10
"""

# Vouchers and distinct subscribers per day, store, rule and province.
VOUCHER_SUMMARY_SQL = """
SELECT CAST(created_at AS DATE) AS day, store_id, type_ad, province_id,
       count(*) AS vouchers, count(DISTINCT msisdn) AS subscribers
FROM voucher_log GROUP BY ALL
"""

# Vouchers per number and UTC day.
VOUCHERS_PER_SUBSCRIBER_DAY_SQL = """
SELECT msisdn, CAST(created_at AS DATE) AS day, count(*) AS vouchers FROM voucher_log GROUP BY ALL
"""

# Rows repeating the content of an earlier id within six hours; the smallest such id.
SUSPECTED_REPLAYS_SQL = """
SELECT a.id, min(b.id) AS original_id
FROM voucher_log a JOIN voucher_log b
  ON b.id < a.id
 AND a.msisdn IS NOT DISTINCT FROM b.msisdn AND a.province_name IS NOT DISTINCT FROM b.province_name
 AND a.province_id IS NOT DISTINCT FROM b.province_id AND a.new_category IS NOT DISTINCT FROM b.new_category
 AND a.domain IS NOT DISTINCT FROM b.domain AND a.store_id IS NOT DISTINCT FROM b.store_id
 AND a.store_name IS NOT DISTINCT FROM b.store_name AND a.gender IS NOT DISTINCT FROM b.gender
 AND a.age IS NOT DISTINCT FROM b.age AND a.type_ad IS NOT DISTINCT FROM b.type_ad
 AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= CAST(21600000000 AS BIGINT)
GROUP BY a.id
"""

_DISTINCT_EVENTS = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_id) AS rn FROM dpi_events) WHERE rn = 1
"""

# Distinct events per UTC hour and province.
EVENTS_PER_HOUR_PROVINCE_SQL = """
SELECT date_trunc('hour', event_time) AS hour, province_id, count(*) AS events
FROM (""" + _DISTINCT_EVENTS + """) e WHERE event_time IS NOT NULL GROUP BY ALL
"""

# The numbers with the most distinct events, ties at the cut kept.
TOP_SUBSCRIBERS_SQL = """
SELECT * FROM (
  SELECT msisdn, count(DISTINCT event_id) AS events,
         CAST(rank() OVER (ORDER BY count(DISTINCT event_id) DESC) AS INTEGER) AS rank
  FROM dpi_events GROUP BY msisdn) r
WHERE rank <= 20
"""

# Lateness against the latest earlier event time, per UTC day.
LATENESS_PER_DAY_SQL = """
WITH e AS (SELECT event_id, event_time FROM (""" + _DISTINCT_EVENTS + """) d WHERE event_time IS NOT NULL),
l AS (
  SELECT event_time, greatest(coalesce(epoch_us(max(event_time) OVER (ORDER BY event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(event_time), 0), 0) AS late_us
  FROM e)
SELECT CAST(event_time AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE late_us > CAST(3600000000 AS BIGINT)) AS late_events,
       CAST(floor(max(late_us) / 1000000) AS BIGINT) AS max_lateness_s
FROM l GROUP BY ALL
"""

# The five smallest distinct event ids with their rows.
FIRST_FIVE_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_id) AS INTEGER) AS pos, *
FROM (""" + _DISTINCT_EVENTS + """) e ORDER BY event_id LIMIT 5
"""

# The five campaigns with the smallest ids.
FIRST_FIVE_STORES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY store_id) AS INTEGER) AS pos, * FROM campaigns ORDER BY store_id LIMIT 5
"""

_FIRST_SUBSCRIBERS = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY load_id, line_no) AS rn FROM subscribers) WHERE rn = 1
"""

# Distinct events of known numbers with the first-delivered age and gender.
ENRICHED_EVENTS_SQL = """
SELECT e.event_id, e.msisdn, s.age, s.gender
FROM (""" + _DISTINCT_EVENTS + """) e JOIN (""" + _FIRST_SUBSCRIBERS + """) s ON e.msisdn = s.msisdn
"""

# The same, for subscribers with an age.
AGED_EVENTS_SQL = "SELECT event_id, msisdn, age FROM (" + ENRICHED_EVENTS_SQL + ") x WHERE age IS NOT NULL"

# The latest delivered row per number.
LATEST_SUBSCRIBER_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY load_id DESC, line_no DESC) AS rn FROM subscribers)
WHERE rn = 1
"""

# The first delivered row per number, conformed to the declared columns.
FIRST_SUBSCRIBER_ROWS_SQL = """
SELECT msisdn, age, CASE WHEN gender IN ('Male', 'Female') THEN gender END AS gender,
       substring(address, 1, 255) AS address, load_id, line_no
FROM (""" + _FIRST_SUBSCRIBERS + ") s"

# The first row per lower-cased, non-blank catalogue domain.
FIRST_CATALOG_ROWS_SQL = """
SELECT domain_key, substring(domain, 1, 255) AS domain, substring(category, 1, 100) AS category FROM (
  SELECT *, lower(domain) AS domain_key,
         row_number() OVER (PARTITION BY lower(domain) ORDER BY load_id, line_no) AS rn
  FROM domain_catalog WHERE domain IS NOT NULL AND domain <> '') x
WHERE rn = 1
"""

# Rows whose (age, gender) differ from the number's previous delivery row.
SUBSCRIBER_CHANGES_SQL = """
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY line_no) AS rn FROM subscribers) WHERE rn = 1),
l AS (
  SELECT *, lag(age) OVER w AS old_age, lag(gender) OVER w AS old_gender, lag(line_no) OVER w AS prev_line
  FROM d WINDOW w AS (PARTITION BY msisdn ORDER BY load_id, line_no))
SELECT msisdn, load_id, line_no, old_age, age AS new_age, old_gender, gender AS new_gender
FROM l WHERE prev_line IS NOT NULL
  AND NOT (age IS NOT DISTINCT FROM old_age AND gender IS NOT DISTINCT FROM old_gender)
"""

# Catalogue keys delivered with more than one category.
CATALOG_CONFLICTS_SQL = """
SELECT lower(domain) AS domain_key, count(*) AS n_rows,
       list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories
FROM domain_catalog WHERE domain IS NOT NULL AND domain <> ''
GROUP BY lower(domain) HAVING count(DISTINCT category) > 1
"""

# Dense ids after 1000 for catalogue keys in load order.
CATALOG_SURROGATE_IDS_SQL = """
SELECT domain_key, 1000 + row_number() OVER (ORDER BY load_id, line_no) AS domain_id FROM (
  SELECT *, lower(domain) AS domain_key,
         row_number() OVER (PARTITION BY lower(domain) ORDER BY load_id, line_no) AS rn
  FROM domain_catalog WHERE domain IS NOT NULL AND domain <> '') x
WHERE rn = 1
"""

# Pairs whose store is set but unknown.
ORPHAN_PAIRS_SQL = """
SELECT id, store_id, domain FROM campaign_domains p
WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.store_id = p.store_id)
"""

# Distinct non-blank paired domains per campaign, sorted and comma-joined.
STORE_TARGET_TEXT_SQL = """
SELECT c.store_id, coalesce(string_agg(DISTINCT p.domain, ',' ORDER BY p.domain), '') AS target_text
FROM campaigns c LEFT JOIN campaign_domains p
  ON p.store_id = c.store_id AND p.domain IS NOT NULL AND p.domain <> ''
GROUP BY c.store_id
"""

# Each store's slot and the last store sharing its (radius, category).
SHADOWED_CAMPAIGNS_SQL = """
SELECT a.store_id AS slot, max(b.store_id) AS effective_store_id
FROM campaigns a JOIN campaigns b
  ON a.target_radius IS NOT DISTINCT FROM b.target_radius AND a.target_category IS NOT DISTINCT FROM b.target_category
GROUP BY a.store_id
"""

# The first broken rule of each unusable campaign row.
CAMPAIGN_PROBLEMS_SQL = """
WITH f AS (
  SELECT c.store_id, (SELECT min(b.store_id) FROM campaigns b
     WHERE b.store_name IS NOT DISTINCT FROM c.store_name AND b.address IS NOT DISTINCT FROM c.address
       AND b.latitude IS NOT DISTINCT FROM c.latitude AND b.longitude IS NOT DISTINCT FROM c.longitude
       AND b.target_category IS NOT DISTINCT FROM c.target_category
       AND b.target_radius IS NOT DISTINCT FROM c.target_radius AND b.min_age IS NOT DISTINCT FROM c.min_age
       AND b.max_age IS NOT DISTINCT FROM c.max_age AND b.target_gender IS NOT DISTINCT FROM c.target_gender
  ) AS first_id, c.* EXCLUDE (store_id) FROM campaigns c),
r AS (
  SELECT store_id, CASE
    WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_location'
    WHEN target_radius IS NULL THEN 'missing_radius'
    WHEN target_radius <= 0 THEN 'bad_radius'
    WHEN min_age IS NULL OR max_age IS NULL OR min_age > max_age THEN 'bad_age_band'
    WHEN target_category IS NULL OR target_category NOT IN ('Fashion', 'Technology', 'Sports', 'Gaming', 'News')
      THEN 'bad_category'
    WHEN first_id < store_id THEN 'repeat' END AS reason
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# Distinct events whose coordinates cannot be read, with the reason.
BAD_COORDINATE_EVENTS_SQL = r"""
WITH t AS (
  SELECT event_id, latitude, longitude,
         regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS lat_t, regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS lon_t
  FROM (""" + _DISTINCT_EVENTS + r""") e),
r AS (
  SELECT *, CASE
    WHEN lat_t IS NULL OR lon_t IS NULL OR lat_t = '' OR lon_t = '' THEN 'missing_coordinate'
    WHEN NOT (regexp_matches(lat_t, '^(?i)[+-]?nan$') OR regexp_matches(lat_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
      OR NOT (regexp_matches(lon_t, '^(?i)[+-]?nan$') OR regexp_matches(lon_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
      THEN 'bad_coordinate' END AS reason
  FROM t)
SELECT event_id, latitude, longitude, reason FROM r WHERE reason IS NOT NULL
"""

_LOADED_CATALOG = """
  SELECT domain, category FROM (
    SELECT substring(domain, 1, 255) AS domain, substring(category, 1, 100) AS category,
           row_number() OVER (PARTITION BY lower(domain) ORDER BY load_id, line_no) AS rn
    FROM domain_catalog WHERE domain IS NOT NULL AND domain <> '') x WHERE rn = 1
"""

# Up to three same-category catalogue domains per campaign by seeded MD5, comma-joined.
SAMPLED_CATEGORY_DOMAINS_SQL = """
WITH cand AS (
  SELECT c.store_id, d.domain,
         row_number() OVER (PARTITION BY c.store_id ORDER BY md5('42|' || c.store_id || '|' || d.domain), d.domain) AS rk
  FROM campaigns c JOIN (""" + _LOADED_CATALOG + """) d ON d.category = c.target_category)
SELECT c.store_id, coalesce(string_agg(cand.domain, ',' ORDER BY cand.domain), '') AS sampled
FROM campaigns c LEFT JOIN cand ON cand.store_id = c.store_id AND cand.rk <= 3
GROUP BY c.store_id
"""

# Three catalogue domains by seeded MD5 for each of the five earliest campaigns.
SAMPLED_STORE_DOMAINS_SQL = """
WITH s AS (SELECT store_id FROM campaigns ORDER BY store_id LIMIT 5),
d AS (""" + _LOADED_CATALOG + """),
cand AS (
  SELECT s.store_id, d.domain,
         row_number() OVER (PARTITION BY s.store_id ORDER BY md5('42|' || s.store_id || '|' || d.domain), d.domain) AS rk
  FROM s, d)
SELECT store_id, domain FROM cand WHERE rk <= 3 AND (SELECT count(*) FROM d) >= 3
"""

# Distinct subscribers per campaign and UTC day.
REACH_BY_STORE_DAY_SQL = """
SELECT store_id, CAST(created_at AS DATE) AS day, CAST(count(DISTINCT msisdn) AS DOUBLE) AS est_subscribers
FROM voucher_log GROUP BY ALL
"""

# Distinct phone numbers per province of the probe feed.
SUBSCRIBERS_PER_PROVINCE_SQL = """
SELECT province_id, CAST(count(DISTINCT msisdn) AS DOUBLE) AS est_subscribers FROM dpi_events GROUP BY ALL
"""

# Domains with at least 1% of distinct events that have a domain, with exact counts.
HEAVY_HITTER_DOMAINS_SQL = """
WITH c AS (SELECT domain, count(DISTINCT event_id) AS n FROM dpi_events
           WHERE domain IS NOT NULL AND domain <> '' GROUP BY domain)
SELECT domain, n AS est_events FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

# Rows read and rows kept by an idempotent load of the four dimension tables.
DIMENSION_LOAD_COUNTS_SQL = """
SELECT 'subscribers' AS table_name, count(*) AS rows_in, count(DISTINCT msisdn) AS rows_loaded FROM subscribers
UNION ALL
SELECT 'domain_catalog', count(*), count(DISTINCT lower(domain)) FILTER (WHERE domain IS NOT NULL AND domain <> '')
FROM domain_catalog
UNION ALL
SELECT 'campaigns', count(*), count(*) FROM campaigns
UNION ALL
SELECT 'campaign_domains', count(*),
       count(*) FILTER (WHERE store_id IS NULL OR store_id IN (SELECT store_id FROM campaigns)) FROM campaign_domains
"""

# One bronze row per exact domain: the latest delivered row, stamped with the load time.
BRONZE_DOMAINS_SQL = """
SELECT domain, category, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS ts FROM (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY load_id DESC, line_no DESC) AS rn
  FROM domain_catalog WHERE domain IS NOT NULL) x
WHERE rn = 1
"""

# Distinct non-blank paired domains per campaign, sorted.
CAMPAIGN_DOMAIN_SETS_SQL = """
SELECT c.store_id, coalesce(list_sort(list(DISTINCT p.domain) FILTER (WHERE p.domain IS NOT NULL)), []) AS domains
FROM campaigns c LEFT JOIN campaign_domains p ON p.store_id = c.store_id AND p.domain <> ''
GROUP BY c.store_id
"""

# Agreement of the probe's category guess with the catalogue, per catalogue category.
CATEGORY_GUESS_ACCURACY_SQL = """
WITH e AS (SELECT DISTINCT event_id, domain, new_category FROM dpi_events WHERE domain IS NOT NULL AND domain <> ''),
k AS (""" + FIRST_CATALOG_ROWS_SQL + """)
SELECT k.category AS catalog_category, count(*) AS events,
       count(*) FILTER (WHERE k.category IS NOT NULL AND e.new_category = k.category) AS agreeing,
       count(*) FILTER (WHERE k.category IS NOT NULL AND e.new_category = k.category) / count(*) AS agree_rate
FROM e LEFT JOIN k ON lower(e.domain) = k.domain_key
GROUP BY k.category
"""

# Leaders as of the end of every UTC day from the first to the last day of the log.
_DAILY_LEADERS = """
WITH days AS (
  SELECT CAST(d AS DATE) AS commit_day FROM range(
    (SELECT CAST(min(created_at) AS DATE) FROM voucher_log),
    (SELECT CAST(max(created_at) AS DATE) FROM voucher_log) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
counts AS (
  SELECT d.commit_day, v.new_category, v.domain, count(*) AS access_count
  FROM days d JOIN voucher_log v ON CAST(v.created_at AS DATE) <= d.commit_day
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY commit_day, new_category ORDER BY access_count DESC) AS INTEGER) AS rank
  FROM counts)
SELECT * FROM ranked WHERE rank <= 5
"""

# The gold snapshot as of each daily commit.
DAILY_LEADERS_SQL = "SELECT commit_day, new_category, domain, access_count, rank FROM (" + _DAILY_LEADERS + ") x"

# Each daily commit: leaders written plus keys of the day before that left the leaders.
DAILY_COMMITS_SQL = """
WITH l AS (""" + _DAILY_LEADERS + """),
days AS (SELECT DISTINCT commit_day FROM l),
gone AS (
  SELECT p.commit_day + INTERVAL 1 DAY AS commit_day, p.new_category, p.domain FROM l p
  WHERE p.commit_day < (SELECT max(commit_day) FROM days)
    AND NOT EXISTS (SELECT 1 FROM l c WHERE c.commit_day = p.commit_day + INTERVAL 1 DAY
                    AND c.new_category IS NOT DISTINCT FROM p.new_category AND c.domain IS NOT DISTINCT FROM p.domain)),
w AS (
  SELECT commit_day, count(*) AS n FROM (
    SELECT commit_day FROM l UNION ALL SELECT CAST(commit_day AS DATE) FROM gone) u GROUP BY commit_day)
SELECT commit_day, CAST(row_number() OVER (ORDER BY commit_day) AS INTEGER) AS seq, n AS rows_written,
       commit_day = (SELECT max(commit_day) FROM days) - INTERVAL 1 DAY AS is_cursor
FROM w
"""

# Full snapshot and incremental read after the daily replay: both hold the last day's leaders.
FULL_AND_INCREMENTAL_COUNTS_SQL = """
SELECT 'full' AS read, count(*) AS rows FROM (""" + TOP_FIVE_DOMAINS_PER_CATEGORY_SQL + """) a
UNION ALL
SELECT 'incremental', count(*) FROM (""" + TOP_FIVE_DOMAINS_PER_CATEGORY_SQL + """) b
"""

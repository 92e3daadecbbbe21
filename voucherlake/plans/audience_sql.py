"""Reference SQL for the audience jobs and the nightly batch, in the DuckDB dialect over views named after the input tables."""

from voucherlake.plans.silver_sql import CLEAN_EVENTS, CLEANING_MACROS
from voucherlake.plans.targeting_sql import FIRST_MATCH_VOUCHERS_SQL

IMPOSSIBLE_MOVES_SQL = CLEANING_MACROS + "WITH " + CLEAN_EVENTS + """,
place AS (
  SELECT *, lag(event_id) OVER w AS before_id, lag(event_time) OVER w AS before_time, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
  FROM silver WHERE msisdn IS NOT NULL AND event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY msisdn ORDER BY event_time, event_id)),
move AS (
  SELECT event_id, before_id, msisdn, (epoch_us(event_time) - epoch_us(before_time)) / 1e6 AS seconds,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(latitude - lat) / 2), 2)
        + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(longitude - lon) / 2), 2)))) AS km
  FROM place WHERE before_id IS NOT NULL)
SELECT event_id, before_id AS previous_event_id, msisdn, km AS distance_km, seconds FROM move WHERE km > 50 AND km > 1000 * seconds / 3600
"""

SUGGESTED_DOMAINS_SQL = CLEANING_MACROS + "WITH " + CLEAN_EVENTS + r""",
visit AS (SELECT DISTINCT msisdn, category, domain FROM silver WHERE msisdn IS NOT NULL AND category IS NOT NULL),
taker AS (
  SELECT DISTINCT store_id, phone(msisdn) AS msisdn FROM voucher_log JOIN campaigns USING (store_id)
  WHERE phone(msisdn) IN (SELECT msisdn FROM visit)),
seen AS (
  SELECT t.store_id, v.domain, count(*) AS visitors FROM taker t JOIN visit v USING (msisdn) JOIN campaigns c ON c.store_id = t.store_id
  WHERE v.category = c.target_category GROUP BY ALL),
compared AS (
  SELECT *, (SELECT count(*) FROM taker t WHERE t.store_id = seen.store_id) AS takers,
    (SELECT count(*) FROM visit v WHERE v.domain = seen.domain) AS everywhere, (SELECT count(DISTINCT msisdn) FROM visit) AS everyone FROM seen)
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY visitors * everyone - takers * everywhere DESC, domain))::INT AS rank,
       domain, visitors, takers * everywhere / everyone AS expected
FROM compared WHERE visitors * everyone > takers * everywhere QUALIFY rank <= 3
"""

LEADERS_BEFORE_AND_AFTER_SQL = """
WITH granted AS (""" + FIRST_MATCH_VOUCHERS_SQL + """),
vouchers AS (SELECT new_category, domain, 1 AS old FROM voucher_log UNION ALL SELECT new_category, domain, 0 FROM granted),
pair AS (SELECT new_category, domain, sum(old)::BIGINT AS before, count(*) AS after FROM vouchers GROUP BY ALL),
place AS (
  SELECT *, rank() OVER (PARTITION BY new_category ORDER BY before DESC)::INT AS was, rank() OVER (PARTITION BY new_category ORDER BY after DESC)::INT AS now
  FROM pair)
SELECT new_category, domain, before AS previous_count, after AS access_count,
       CASE WHEN was <= 5 AND before > 0 THEN was END AS previous_rank, CASE WHEN now <= 5 THEN now END AS rank
FROM place WHERE now <= 5 OR (was <= 5 AND before > 0)
"""

"""Reference SQL for the silver layer, in the DuckDB dialect over views named after the input tables."""

from voucherlake.plans.reference_sql import FIRST_CATALOG_ROWS_SQL

# Trimmed text, null if nothing is left; a coordinate, null if unreadable or out of bounds.
CLEANING_MACROS = r"""
CREATE OR REPLACE TEMP MACRO tidy(x) AS nullif(trim(x, E' \t\n\r'), '');
CREATE OR REPLACE TEMP MACRO phone(x) AS CASE WHEN regexp_full_match(tidy(x), '\+?84[0-9]{9}') THEN '0' || right(tidy(x), 9) ELSE tidy(x) END;
CREATE OR REPLACE TEMP MACRO coordinate(x, most) AS CASE
  WHEN regexp_full_match(trim(x, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
   AND abs(TRY_CAST(trim(x, E' \t\n\r') AS DOUBLE)) <= most THEN TRY_CAST(trim(x, E' \t\n\r') AS DOUBLE) END;
"""

CLEAN_EVENTS = r"""
ev AS (
  SELECT DISTINCT event_id, event_time,
    phone(msisdn) AS msisdn,
    coordinate(latitude, 90) AS latitude, coordinate(longitude, 180) AS longitude,
    nullif(lower(rtrim(tidy(domain), '/')), '') AS domain, tidy(new_category) AS new_category, tidy(province_name) AS province_name,
    CASE WHEN regexp_full_match(tidy(province_id), '[0-9]') THEN '0' || tidy(province_id) ELSE tidy(province_id) END AS province_id
  FROM dpi_events),
catalog AS (""" + FIRST_CATALOG_ROWS_SQL + r"""),
silver AS (
  SELECT event_id, event_time, msisdn, latitude, longitude, ev.domain, tidy(c.category) AS category, new_category, province_name, province_id
  FROM ev LEFT JOIN catalog c ON ev.domain = c.domain_key)
"""

SILVER_EVENTS_SQL = CLEANING_MACROS + "WITH " + CLEAN_EVENTS + "SELECT * FROM silver"

SUBSCRIBER_INTERESTS_SQL = CLEANING_MACROS + "WITH " + CLEAN_EVENTS + """,
visits AS (
  SELECT msisdn, category, domain, count(*) AS n FROM silver WHERE msisdn IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT msisdn, category, sum(n)::BIGINT AS visits, sum(n) / sum(sum(n)) OVER (PARTITION BY msisdn) AS share,
       rank() OVER (PARTITION BY msisdn ORDER BY sum(n) DESC)::INT AS rank, first(domain ORDER BY n DESC, domain) AS top_domain
FROM visits GROUP BY msisdn, category
"""

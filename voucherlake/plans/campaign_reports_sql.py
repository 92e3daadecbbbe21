"""Reference SQL for the campaign reports, in the DuckDB dialect over views named after the input tables."""

CAPPED_VOUCHERS_SQL = """
SELECT id, msisdn, CAST(created_at AS DATE) AS day, CASE WHEN msisdn IS NOT NULL THEN n::INT END AS position, msisdn IS NULL OR n <= 2 AS kept
FROM (SELECT *, row_number() OVER (PARTITION BY msisdn, CAST(created_at AS DATE) ORDER BY created_at, id) AS n FROM voucher_log)
"""

# Every first voucher against every later event of the same number.
STORE_VISITS_SQL = r"""
WITH point AS (
  SELECT DISTINCT msisdn, event_time, CASE WHEN NOT isnan(lat) AND NOT isnan(lon) THEN lat END AS lat, lon FROM (
    SELECT msisdn, event_time,
           CASE WHEN regexp_full_match(trim(latitude, E' \t\n\r'), '(?i)[+-]?(nan|([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?)') THEN TRY_CAST(trim(latitude, E' \t\n\r') AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(trim(longitude, E' \t\n\r'), '(?i)[+-]?(nan|([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?)') THEN TRY_CAST(trim(longitude, E' \t\n\r') AS DOUBLE) END AS lon
    FROM dpi_events)),
store AS (
  SELECT store_id, latitude AS slat, longitude AS slon, target_radius FROM campaigns
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND target_radius IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(target_radius)),
first_grant AS (
  SELECT store_id, msisdn, min(created_at) AS first_at FROM voucher_log JOIN store USING (store_id) WHERE msisdn IS NOT NULL GROUP BY ALL),
seen AS (
  SELECT DISTINCT g.store_id, g.msisdn FROM first_grant g JOIN point p USING (msisdn) JOIN store s USING (store_id)
  WHERE p.event_time > g.first_at AND p.lat IS NOT NULL AND p.lon IS NOT NULL
    AND 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(p.lat - slat) / 2), 2)
          + cos(radians(p.lat)) * cos(radians(slat)) * pow(sin(radians(p.lon - slon) / 2), 2)))) <= target_radius)
SELECT g.store_id, count(*) AS subscribers, count(s.msisdn) AS visitors
FROM first_grant g LEFT JOIN seen s ON g.store_id = s.store_id AND g.msisdn = s.msisdn GROUP BY g.store_id
"""

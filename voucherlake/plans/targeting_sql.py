"""Reference SQL for the targeting jobs, written as a plain nested-loop query.

Each statement states what a job returns by checking every (event, store)
pair directly, in the DuckDB dialect over views named after the input
tables. Tests run them and compare with the Spark jobs, which compute the
same result with per-rule lookups and a grid join instead.
"""

# Shared building blocks: distinct events, first subscriber row, parsed
# coordinates. {extra_event_cols} lets a statement carry more fields.
_PREPARED_EVENTS = r"""
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_id) AS rn FROM dpi_events) WHERE rn = 1
),
subs AS (
  SELECT msisdn, age, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY load_id, line_no) AS rn FROM subscribers) WHERE rn = 1
),
trimmed AS (
  SELECT ev.*, s.age, s.gender, s.msisdn IS NOT NULL AS known,
         regexp_replace(ev.latitude, '^\s+|\s+$', '', 'g') AS lat_t,
         regexp_replace(ev.longitude, '^\s+|\s+$', '', 'g') AS lon_t
  FROM ev LEFT JOIN subs s ON ev.msisdn = s.msisdn
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(lat_t, '^(?i)[+-]?nan$') THEN 'nan'::DOUBLE
         WHEN regexp_matches(lat_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(lat_t AS DOUBLE)
    END AS lat,
    CASE WHEN regexp_matches(lon_t, '^(?i)[+-]?nan$') THEN 'nan'::DOUBLE
         WHEN regexp_matches(lon_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(lon_t AS DOUBLE)
    END AS lon
  FROM trimmed
)"""

# Every rule an event and a store meet, and each event's best store. {divisor}:
# km divisor; {gender_rule}: extra predicate for the age-band rules; {slots}:
# the campaign visiting order.
_RULE_HITS = r"""
WITH """ + _PREPARED_EVENTS + r""",
slots AS ({slots}),
pair_dom AS (
  SELECT DISTINCT store_id, domain FROM campaign_domains WHERE domain IS NOT NULL AND domain <> ''
),
checked AS (
  SELECT p.*, c.slot, c.store_id, c.store_name,
    (c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.target_radius IS NOT NULL
     AND NOT isnan(c.target_radius) AND NOT isnan(p.lat) AND NOT isnan(p.lon)
     AND (6371 * 2 * atan2(sqrt(pow(sin((radians(c.latitude) - radians(p.lat)) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(c.latitude)) * pow(sin((radians(c.longitude) - radians(p.lon)) / 2), 2)),
          sqrt(1 - (pow(sin((radians(c.latitude) - radians(p.lat)) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(c.latitude)) * pow(sin((radians(c.longitude) - radians(p.lon)) / 2), 2))))) / {divisor}
         <= c.target_radius
     AND p.age BETWEEN c.min_age AND c.max_age {gender_rule}) AS loc_ok,
    EXISTS (SELECT 1 FROM pair_dom d WHERE d.store_id = c.store_id AND d.domain = p.domain) AS dom_ok,
    (p.new_category IS NOT DISTINCT FROM c.target_category AND p.age BETWEEN c.min_age AND c.max_age {gender_rule}) AS cat_ok
  FROM parsed p, slots c
  WHERE p.known AND p.age IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL
),
hits AS (
  SELECT *, CASE WHEN loc_ok THEN 0 WHEN dom_ok THEN 1 WHEN cat_ok THEN 2 END AS prio
  FROM checked WHERE loc_ok OR dom_ok OR cat_ok
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY slot, prio) AS rn FROM hits) WHERE rn = 1
)
"""

_FIRST_MATCH = _RULE_HITS + r"""
SELECT event_id, nullif(msisdn, '') AS msisdn, nullif(province_name, '') AS province_name,
       nullif(province_id, '') AS province_id, nullif(new_category, '') AS new_category,
       nullif(domain, '') AS domain, store_id, nullif(store_name, '') AS store_name,
       nullif(gender, '') AS gender, age,
       CASE prio WHEN 0 THEN 1 WHEN 1 THEN 3 ELSE 2 END AS type_ad
FROM best
"""

_ALL_SLOTS = "SELECT store_id AS slot, * FROM campaigns"
_SHADOWED_SLOTS = """
  SELECT m.slot, c.* FROM (
    SELECT a.store_id AS slot, max(b.store_id) AS eff FROM campaigns a JOIN campaigns b
      ON a.target_radius IS NOT DISTINCT FROM b.target_radius
     AND a.target_category IS NOT DISTINCT FROM b.target_category
    GROUP BY a.store_id) m JOIN campaigns c ON c.store_id = m.eff"""
_GENDER_RULE = "AND (c.target_gender IS NULL OR c.target_gender = p.gender)"

FIRST_MATCH_VOUCHERS_SQL = _FIRST_MATCH.format(divisor="100.0", gender_rule="", slots=_ALL_SLOTS)
FIRST_MATCH_VOUCHERS_TRUE_KM_SQL = _FIRST_MATCH.format(divisor="1.0", gender_rule="", slots=_ALL_SLOTS)
FIRST_MATCH_VOUCHERS_BY_GENDER_SQL = _FIRST_MATCH.format(divisor="100.0", gender_rule=_GENDER_RULE,
                                                         slots=_ALL_SLOTS)
FIRST_MATCH_VOUCHERS_SHADOWED_SQL = _FIRST_MATCH.format(divisor="100.0", gender_rule="", slots=_SHADOWED_SLOTS)

# Events each store meets by any rule, and those it wins.
WIN_RATE_SQL = _RULE_HITS.format(divisor="100.0", gender_rule="", slots=_ALL_SLOTS) + """
SELECT c.store_id, coalesce(m.n, 0) AS matched, coalesce(w.n, 0) AS won, coalesce(w.n, 0) / m.n AS win_rate
FROM campaigns c LEFT JOIN (SELECT store_id, count(*) AS n FROM hits GROUP BY store_id) m USING (store_id)
LEFT JOIN (SELECT store_id, count(*) AS n FROM best GROUP BY store_id) w USING (store_id)
"""

# Vouchers and distinct subscribers per (store, rule) of a first-match run.
REACH_BY_RULE_SQL = ("SELECT store_id, type_ad, count(*) AS vouchers, count(DISTINCT msisdn) AS subscribers FROM ("
                     + FIRST_MATCH_VOUCHERS_SQL + ") v GROUP BY store_id, type_ad")

# One outcome per distinct event, in the order the rules are checked.
OUTCOME_COUNTS_SQL = r"""
WITH """ + _PREPARED_EVENTS + r""",
v AS (""" + FIRST_MATCH_VOUCHERS_SQL + r"""),
o AS (
  SELECT CASE WHEN NOT p.known THEN 'unknown_subscriber'
              WHEN p.age IS NULL THEN 'no_age'
              WHEN p.lat IS NULL OR p.lon IS NULL THEN 'rejected'
              WHEN v.event_id IS NULL THEN 'no_match'
              ELSE 'voucher_type_' || v.type_ad END AS outcome
  FROM parsed p LEFT JOIN v ON p.event_id = v.event_id
)
SELECT outcome, count(*) AS events FROM o GROUP BY outcome
"""

# Share of distinct events earning a voucher per delivered category.
GRANT_RATE_SQL = r"""
WITH """ + _PREPARED_EVENTS + r""",
v AS (""" + FIRST_MATCH_VOUCHERS_SQL + r""")
SELECT p.new_category, count(*) AS events, count(v.event_id) AS granted, count(v.event_id) / count(*) AS grant_rate
FROM parsed p LEFT JOIN v ON p.event_id = v.event_id GROUP BY p.new_category
"""

_HAVERSINE_KM = r"""(6371 * 2 * atan2(sqrt(pow(sin((radians(c.latitude) - radians(p.lat)) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(c.latitude)) * pow(sin((radians(c.longitude) - radians(p.lon)) / 2), 2)),
          sqrt(1 - (pow(sin((radians(c.latitude) - radians(p.lat)) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(c.latitude)) * pow(sin((radians(c.longitude) - radians(p.lon)) / 2), 2)))))"""

# Every (eligible event, store) pair inside a true-km geofence and age band.
LOCATION_PAIRS_TRUE_KM_SQL = r"""
WITH """ + _PREPARED_EVENTS + r"""
SELECT p.event_id, c.store_id, """ + _HAVERSINE_KM + r""" AS distance_km
FROM parsed p, campaigns c
WHERE p.known AND p.age IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL
  AND NOT isnan(p.lat) AND NOT isnan(p.lon)
  AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.target_radius IS NOT NULL
  AND NOT isnan(c.target_radius)
  AND """ + _HAVERSINE_KM + r""" <= c.target_radius
  AND p.age BETWEEN c.min_age AND c.max_age
"""

# Nearest store to every event with numeric, non-NaN coordinates.
NEAREST_STORE_SQL = r"""
WITH """ + _PREPARED_EVENTS + r""",
d AS (
  SELECT p.event_id, c.store_id, """ + _HAVERSINE_KM + r""" AS distance_km
  FROM parsed p, campaigns c
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT isnan(p.lat) AND NOT isnan(p.lon)
    AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
)
SELECT event_id, arg_min(store_id, (distance_km, store_id)) AS store_id, min(distance_km) AS distance_km
FROM d GROUP BY event_id
"""

# Counts of stores meeting each rule, per eligible event, ignoring store order.
MATCH_COUNTS_SQL = r"""
WITH """ + _PREPARED_EVENTS + r""",
pair_dom AS (
  SELECT DISTINCT d.store_id, d.domain FROM campaign_domains d JOIN campaigns c ON c.store_id = d.store_id
  WHERE d.domain IS NOT NULL AND d.domain <> ''
),
e AS (SELECT * FROM parsed WHERE known AND age IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT p.event_id,
  (SELECT count(*) FROM campaigns c WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
     AND c.target_radius IS NOT NULL AND NOT isnan(c.target_radius) AND NOT isnan(p.lat) AND NOT isnan(p.lon)
     AND """ + _HAVERSINE_KM + r""" / 100.0 <= c.target_radius AND p.age BETWEEN c.min_age AND c.max_age) AS n_location,
  (SELECT count(*) FROM pair_dom d WHERE d.domain = p.domain) AS n_domain,
  (SELECT count(*) FROM campaigns c WHERE p.new_category IS NOT DISTINCT FROM c.target_category
     AND p.age BETWEEN c.min_age AND c.max_age) AS n_category
FROM e p
"""

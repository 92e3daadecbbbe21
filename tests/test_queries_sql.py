"""Each job with a reference SQL statement returns the same rows as the
statement run in DuckDB, on the smallest table set and on the table set
with nulls, repeated rows and repeated keys."""

import pytest

from voucherlake.plans import analytics, dimensions, feed, gold, targeting
from voucherlake.plans import reference_sql as ref
from voucherlake.plans import targeting_sql as tsql

from conftest import duck, norm_rows

CASES = [
    (targeting.grant_vouchers, tsql.FIRST_MATCH_VOUCHERS_SQL),
    (targeting.grant_vouchers_true_km, tsql.FIRST_MATCH_VOUCHERS_TRUE_KM_SQL),
    (targeting.grant_vouchers_by_gender, tsql.FIRST_MATCH_VOUCHERS_BY_GENDER_SQL),
    (targeting.grant_vouchers_shadowed, tsql.FIRST_MATCH_VOUCHERS_SHADOWED_SQL),
    (targeting.unmatched_event_reasons, tsql.OUTCOME_COUNTS_SQL),
    (targeting.event_match_counts, tsql.MATCH_COUNTS_SQL),
    (targeting.match_by_location, tsql.LOCATION_PAIRS_TRUE_KM_SQL),
    (targeting.nearest_store, tsql.NEAREST_STORE_SQL),
    (targeting.enrich_subscriber, ref.ENRICHED_EVENTS_SQL),
    (targeting.resolve_shadowed_campaigns, ref.SHADOWED_CAMPAIGNS_SQL),
    (analytics.rank_all_domains, ref.RANKED_CATEGORY_DOMAINS_SQL),
    (analytics.top_domains_domain_key, ref.TOP_DOMAINS_ONE_PER_DOMAIN_SQL),
    (analytics.campaign_leaderboard, ref.CAMPAIGN_LEADERBOARD_SQL),
    (analytics.voucher_summary, ref.VOUCHER_SUMMARY_SQL),
    (analytics.suspected_replay_grants, ref.SUSPECTED_REPLAYS_SQL),
    (analytics.event_volume_by_hour_province, ref.EVENTS_PER_HOUR_PROVINCE_SQL),
    (analytics.top_subscribers_by_events, ref.TOP_SUBSCRIBERS_SQL),
    (analytics.late_event_report, ref.LATENESS_PER_DAY_SQL),
    (analytics.first_events, ref.FIRST_FIVE_EVENTS_SQL),
    (gold.top_domains_report, ref.TOP_DOMAINS_REPORT_SQL),
    (gold.gold_snapshot, ref.TOP_FIVE_DOMAINS_PER_CATEGORY_SQL),
    (gold.gold_as_of, ref.TOP_FIVE_DOMAINS_AS_OF_OCTOBER_FIRST_SQL),
    (gold.daily_top_domains_refresh, ref.DAILY_LEADERS_SQL),
    (gold.gold_commit_history, ref.DAILY_COMMITS_SQL),
    (gold.gold_changes_since, ref.TOP_FIVE_DOMAINS_PER_CATEGORY_SQL),
    (gold.full_vs_incremental_counts, ref.FULL_AND_INCREMENTAL_COUNTS_SQL),
    (gold.refresh_top_domains_incremental, ref.TOP_FIVE_DOMAINS_PER_CATEGORY_SQL),
    (dimensions.load_subscribers, ref.FIRST_SUBSCRIBER_ROWS_SQL),
    (dimensions.load_domain_catalog, ref.FIRST_CATALOG_ROWS_SQL),
    (dimensions.current_subscribers, ref.LATEST_SUBSCRIBER_ROWS_SQL),
    (dimensions.subscriber_changes, ref.SUBSCRIBER_CHANGES_SQL),
    (dimensions.catalog_conflicts, ref.CATALOG_CONFLICTS_SQL),
    (dimensions.assign_surrogate_ids, ref.CATALOG_SURROGATE_IDS_SQL),
    (dimensions.validate_campaigns, ref.CAMPAIGN_PROBLEMS_SQL),
    (dimensions.enforce_store_fk, ref.ORPHAN_PAIRS_SQL),
    (dimensions.store_target_text, ref.STORE_TARGET_TEXT_SQL),
    (dimensions.sample_category_domains, ref.SAMPLED_CATEGORY_DOMAINS_SQL),
    (dimensions.sample_store_domains, ref.SAMPLED_STORE_DOMAINS_SQL),
    (feed.quarantine_bad_events, ref.BAD_COORDINATE_EVENTS_SQL),
    (analytics.approx_reach_by_store, ref.REACH_BY_STORE_DAY_SQL),
    (analytics.approx_distinct_subscribers_by_province, ref.SUBSCRIBERS_PER_PROVINCE_SQL),
    (analytics.approx_domain_heavy_hitters, ref.HEAVY_HITTER_DOMAINS_SQL),
    (dimensions.load_dimensions, ref.DIMENSION_LOAD_COUNTS_SQL),
    (dimensions.ingest_bronze_domains, ref.BRONZE_DOMAINS_SQL),
    (dimensions.campaign_domain_sets, ref.CAMPAIGN_DOMAIN_SETS_SQL),
    (feed.category_guess_accuracy, ref.CATEGORY_GUESS_ACCURACY_SQL),
]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    got = norm_rows(job(spark, root).collect())
    want = norm_rows(duck(root).execute(sql).fetchall())
    assert got == want


def test_distance_quantiles_rank_bound(spark, small_root):
    import bisect
    rows = targeting.approx_distance_quantiles(spark, small_root).collect()
    pairs = ("SELECT p.distance_km / 100 FROM (" + tsql.FIRST_MATCH_VOUCHERS_SQL + ") v JOIN ("
             + tsql.LOCATION_PAIRS_TRUE_KM_SQL.replace("<= c.target_radius", "<= c.target_radius * 100")
             + ") p ON p.event_id = v.event_id AND p.store_id = v.store_id WHERE v.type_ad = 1")
    dists = sorted(r[0] for r in duck(small_root).execute(pairs).fetchall())
    n = len(dists)
    assert [r.q for r in rows] == [0.5, 0.9, 0.99] and n > 0
    for r in rows:
        lo, hi = bisect.bisect_left(dists, r.value - 1e-9), bisect.bisect_right(dists, r.value + 1e-9)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n

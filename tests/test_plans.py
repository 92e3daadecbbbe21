"""Plan checks: the jobs stay inside the JVM and never pair every row with
every other row."""

import re

import pytest

from voucherlake.operators import targeting as tg
from voucherlake.plans import analytics, audience, dimensions, gold, targeting
from voucherlake.sources.tables import read_input

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [analytics.top_domains_by_category, analytics.suspected_replay_grants,
                                 analytics.late_event_report, analytics.top_subscribers_by_events,
                                 dimensions.sample_category_domains, dimensions.validate_campaigns,
                                 dimensions.assign_surrogate_ids, gold.gold_snapshot])
def test_no_python_or_cartesian_nodes(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert not any(node in plan for node in FORBIDDEN), plan


def test_targeting_plan(spark, small_root):
    events, subs, campaigns, pairs = (read_input(spark, small_root, n) for n in
                                      ("dpi_events", "subscribers", "campaigns", "campaign_domains"))
    plan = _plan(tg.assign_vouchers(events, subs, tg.campaign_slots(campaigns), pairs).vouchers)
    assert not any(node in plan for node in FORBIDDEN), plan
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark, small_root):
    plan = _plan(analytics.domain_access_counts(spark, small_root))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "new_category" in scan and "domain" in scan and "msisdn" not in scan and "store_name" not in scan


def test_top_k_is_a_group_limit(spark, small_root):
    df = analytics.top_domains_by_category(spark, small_root)
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def _broadcast_parts(plan: str) -> list[str]:
    """The text below each broadcast of a plan."""
    lines = plan.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    parts = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next((k for k in range(i + 1, len(lines)) if depth(lines[k]) <= depth(line)), len(lines))
            parts.append("\n".join(lines[i:below]))
    return parts


def test_busy_numbers_stay_spread_when_subscribers_are_many(spark, small_root):
    events, subs = (read_input(spark, small_root, n) for n in ("dpi_events", "subscribers"))
    plan = _plan(tg.prepare_events(events, subs.hint("merge"), hot=["0988000001"], salts=4))
    assert "SortMergeJoin" in plan
    above_scan = plan[:plan.index("FileScan parquet [event_id")]
    (keys,) = re.findall(r"Exchange hashpartitioning\((.*?)\)", above_scan)
    assert "msisdn" in keys and "_salt" in keys


@pytest.mark.parametrize("job", [targeting.match_by_location, audience.impossible_moves])
def test_coordinates_are_not_parsed_in_filters(spark, small_root, job):
    """Filters on parsed values would repeat the parsing for each of their conditions."""
    nodes = re.split(r"[+:]- ", job(spark, small_root)._jdf.queryExecution().optimizedPlan().toString())
    reads = [node for node in nodes if "try_cast" in node]
    assert reads and not any(node.startswith("Filter") for node in reads)

"""Plan shape: filters reach the scans, no cartesian joins, Python only in the HTML reader."""

from __future__ import annotations

import pytest

from offerlens.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("runner", [jobs.match_cpu_configs, jobs.match_gpu_configs, jobs.resolve_ram_type,
                                    jobs.unmatched_own_configs, jobs.new_matches, jobs.compare_catalogs])
def test_matchers_have_no_cartesian_or_python(spark, sf, runner):
    plan = plan_text(runner(spark, sf))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                 "MapInPandas"):
        assert node not in plan


def test_only_html_cards_run_python(spark, sf):
    assert "MapInPandas" in plan_text(jobs.extract_html_cards(spark, sf))
    for runner in (jobs.normalize_flat_feed, jobs.normalize_base_feed, jobs.normalize_sale_feed,
                   jobs.validate_records, jobs.explode_json_feed):
        plan = plan_text(runner(spark, sf))
        assert "MapInPandas" not in plan and "EvalPython" not in plan


def test_lookback_reaches_the_price_scan(spark, sf):
    plan = plan_text(jobs.current_offers(spark, sf))
    assert "GreaterThanOrEqual(date,2024-11-15)" in plan and "LessThanOrEqual(date,2024-12-15)" in plan


def test_latest_per_key_is_a_partial_aggregate(spark, sf):
    plan = plan_text(jobs.latest_offer(spark, sf))
    assert "partial_max" in plan and "Window" not in plan


def test_groups_of_pairs_are_reduced_before_the_shuffle(spark, sf):
    for runner in (jobs.match_cpu_configs, jobs.match_gpu_configs, jobs.prefer_frequency):
        plan = plan_text(runner(spark, sf))
        assert "partial_min" in plan and "Window" not in plan


def test_new_pairs_build_each_matcher_once(spark, sf):
    plan = plan_text(jobs.compare_catalogs(spark, sf))
    assert plan.count("FileScan") == plan.count("pair_matches.parquet")


@pytest.mark.parametrize("runner", [jobs.ingest_offers, jobs.ingest_rejects])
def test_pages_of_each_dialect_are_scanned_once(spark, sf, runner):
    plan = plan_text(runner(spark, sf))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "body" in line]
    assert sorted(line.split("EqualTo(dialect,")[1].split(")")[0] for line in scans) == ["base", "flat", "html", "sale"]


def test_page_histories_read_written_outcomes(spark, sf):
    for runner in (jobs.listing_changes, jobs.listing_lifetimes):
        assert "FileScan" not in plan_text(runner(spark, sf))
    scans = [line for line in plan_text(jobs.strict_ingest(spark, sf)).splitlines() if "FileScan" in line]
    assert scans and not any("body" in line for line in scans)


def test_catalog_and_offers_are_read_once(spark, sf):
    for runner in (jobs.own_price_position, jobs.provider_coverage, jobs.unmatched_own_configs):
        assert plan_text(runner(spark, sf)).count("FileScan") <= 10


def test_loading_parses_no_page_twice(spark, sf):
    plan = plan_text(jobs.load_offers(spark, sf))
    assert "feed_pages" not in plan and "Scan ExistingRDD" in plan

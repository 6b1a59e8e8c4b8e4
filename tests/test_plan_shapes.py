"""Test the physical plan properties that queries need to scale to large datasets."""

import re

import pytest

from scorelake.cli import get_batch_commands
from scorelake.operators import links, snapshots
from scorelake.plans import crawl, extraction, models, serving
from scorelake.sources.lake import read_input
from tests.support import assert_same_rows, get_physical_plan, records, setting


@pytest.fixture
def large_input(spark, no_broadcasts):
    """Simulate large inputs by making the sample tables span many file splits."""
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16"):
        yield


@pytest.mark.parametrize(
    "query",
    [extraction.game_headers, extraction.footer_totals, extraction.extract_schedule],
)
def test_pages_are_parsed_once_and_never_shuffled(spark, tiny_dir, large_input, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*status,200", plan)


@pytest.mark.parametrize(
    "query", [extraction.extract_team_games, extraction.extract_compat_values]
)
def test_game_extraction_shuffles_once_without_page_bodies(
    spark, tiny_dir, large_input, query
):
    df = query(spark, tiny_dir)
    plan = get_physical_plan(df)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 1)
    assert (
        plan.rindex("Sort ") < plan.index("ArrowEvalPython")
        and "html" not in plan[: plan.rindex("Sort ")]
    )


def test_latest_pages_are_selected_after_parsing(
    spark, tiny_dir, large_input, monkeypatch
):
    monkeypatch.setattr(snapshots, "materialize", lambda df: df)
    for df in (
        links.get_latest_season_links(read_input(spark, tiny_dir, "index_pages")),
        snapshots.parse_latest_season_tables(
            read_input(spark, tiny_dir, "season_pages")
        ),
        extraction.todays_games(spark, tiny_dir),
    ):
        after_parsing, before_parsing = get_physical_plan(df).split("ArrowEvalPython")
        stream_side, broadcast_side = before_parsing.split("BroadcastExchange")
        assert "html#" not in after_parsing + broadcast_side and not re.search(
            "Exchange|Sort", stream_side
        )


@pytest.mark.parametrize(
    "query", [crawl.discover_schedule_urls, extraction.todays_games]
)
def test_latest_pages_match_with_and_without_broadcast_joins(
    spark, data_dir, request, query
):
    expected = records(query(spark, data_dir))
    request.getfixturevalue("no_broadcasts")
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


def test_links_are_extracted_in_one_pass(spark, tiny_dir, large_input):
    plan = get_physical_plan(
        crawl.extract_box_score_links(read_input(spark, tiny_dir, "schedule_pages"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_table_functions_are_planned_without_joins(spark, tiny_dir, large_input):
    plan = get_physical_plan(extraction.sql_page_extractors(spark, tiny_dir))
    assert plan.count("ArrowEvalPython") == 3 and "Join" not in plan


@pytest.mark.parametrize(
    "query", [crawl.classify_responses, crawl.resolve_fetch_attempts]
)
def test_queries_on_fetch_logs_do_not_read_page_bodies(spark, tiny_dir, query):
    assert "html" not in get_physical_plan(query(spark, tiny_dir))


@pytest.mark.parametrize("query", [models.regression_metrics, models.forecast_backtest])
def test_all_models_predict_in_one_arrow_eval_node(spark, tiny_dir, query):
    assert get_physical_plan(query(spark, tiny_dir)).count("ArrowEvalPython") == 1


def test_club_lookup_falls_back_from_broadcast_to_salted_join(spark, tiny_dir, request):
    assert "_salt" not in get_physical_plan(serving.score_matchups(spark, tiny_dir))
    request.getfixturevalue("no_broadcasts")
    assert re.search(
        r"SortMergeJoin \[visitor#\d+, _salt",
        get_physical_plan(serving.score_matchups(spark, tiny_dir)),
    )


@pytest.mark.parametrize("name", ["pregame_averages", "game_reports"])
def test_plans_have_no_cartesian_or_nested_loop_joins(
    spark, tiny_dir, no_broadcasts, name
):
    assert not re.search(
        "Cartesian|NestedLoop",
        get_physical_plan(get_batch_commands()[name](spark, tiny_dir)),
    )

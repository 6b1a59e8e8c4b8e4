"""Integration tests for jobs that read the output of upstream jobs."""

from datetime import date

import pytest

from scorelake.ml.suite import NAME_BY_SLUG
from scorelake.plans import daily, facts, serving
from scorelake.plans.sql import load_query_sql
from scorelake.schema import AVERAGES
from scorelake.sources.lake import Lake
from tests import plain_files, plain_pages
from tests.support import (
    assert_same_rows,
    read_table,
    records,
    run_sql,
    values,
    write_inputs,
)


def pending(*urls):
    return [dict(game_url=url, scraped_status=0) for url in urls]


def compute_expected_scores(folder, sample_dir, stage, **overrides):
    tables = {
        name: read_table(sample_dir, name)
        for name in ("team_average", "model_store", "slate_games")
    }
    sql = f"SELECT {stage} AS stage, * FROM ({load_query_sql('score_matchups')})"
    return run_sql(write_inputs(folder, **tables | overrides), sql)


def build_refreshed_averages(sample_dir):
    snapshot = sorted(
        plain_pages.refresh_team_averages(sample_dir),
        key=lambda row: list(row.values())[:3],
    )
    return [
        {**row, **{name: str(row[name]) for name in AVERAGES}, "row_id": i}
        for i, row in enumerate(snapshot)
    ]


def test_database_refresh_updates_database_and_lake_scores(
    spark, tiny_dir, tmp_path, out
):
    refreshed = compute_expected_scores(
        tmp_path / "2", tiny_dir, 2, team_average=build_refreshed_averages(tiny_dir)
    )
    assert refreshed
    assert_same_rows(
        serving.score_from_database(spark, tiny_dir, out),
        compute_expected_scores(tmp_path, tiny_dir, 1) + refreshed,
    )
    assert_same_rows(
        serving.score_matchups(spark, out).selectExpr("2 AS stage", "*"), refreshed
    )


def test_full_pipeline_scores_with_models_trained_on_backfill(
    spark, tiny_dir, tmp_path, out
):
    scores_df = daily.crawl_to_predictions(spark, tiny_dir, out)
    lake = Lake(spark, tiny_dir, out)
    backfill_dir = write_inputs(
        tmp_path / "facts", team_games=plain_files.backfill_site_to_facts(tiny_dir)
    )
    train_rows = [
        row
        for row in run_sql(backfill_dir, load_query_sql("training_matrix"))
        if not row["is_test"]
    ]
    assert set(values(scores_df, "train_rows")) == {len(train_rows)} and set(
        values(scores_df, "model")
    ) == set(NAME_BY_SLUG)
    expected = compute_expected_scores(
        tmp_path,
        tiny_dir,
        1,
        slate_games=plain_pages.todays_games(tiny_dir),
        team_average=build_refreshed_averages(tiny_dir),
        model_store=records(lake.read("model_store")),
    )
    assert values(scores_df, "predicted_score") == pytest.approx(
        values(expected, "predicted_score")
    )
    assert set(values(lake.read("outbox"), "game_date")) == {date(2025, 3, 5)}

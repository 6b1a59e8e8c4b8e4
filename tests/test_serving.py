from datetime import date

import pytest

from scorelake.ml.suite import NAME_BY_SLUG
from scorelake.operators import matchups, reports
from scorelake.plans import daily, serving
from scorelake.plans.sql import load_query_sql
from scorelake.runtime import create_small_df
from scorelake.schema import AVERAGES, GAME_KEY, HEADERS
from scorelake.sources.lake import Lake
from tests import plain_pages
from tests.support import (
    assert_same_rows,
    read_table,
    records,
    run_sql,
    values,
    write_inputs,
)

SCORE_COLUMNS = "site, game_seq, side, model, team_name, predicted_score"


def test_snapshot_with_raw_headers_prefers_tm_over_team(spark, tmp_path):
    stat_exprs = [f"'1.5' AS `{HEADERS[name]}`" for name in AVERAGES]
    snapshot_df = spark.range(1).selectExpr(
        "'Owls*' AS Team", "'Rooks' AS Tm", *stat_exprs
    )
    snapshot_df.write.parquet(str(tmp_path / "team_average.parquet"))
    features_df = serving.serving_features(spark, str(tmp_path))
    assert values(features_df, "team_name", "complete", "ff_efg_pct") == [
        ("Rooks", True, 1.5)
    ]
    assert values(
        matchups.build_serving_features(snapshot_df.drop("Tm")), "team_name"
    ) == ["Owls"]
    with pytest.raises(ValueError, match="Tm, Team"):
        matchups.build_serving_features(snapshot_df.drop("Tm", "Team"))


def test_every_game_is_either_scored_or_skipped(spark, tiny_dir):
    team_stats_df = serving.lookup_team_stats(spark, tiny_dir)
    scored_keys, skipped_keys = (
        set(values(query(spark, tiny_dir), *GAME_KEY))
        for query in (serving.matchup_features, serving.skipped_games)
    )
    slate_keys = set(values(read_table(tiny_dir, "slate_games"), *GAME_KEY))
    assert scored_keys | skipped_keys == slate_keys and not scored_keys & skipped_keys
    assert values(team_stats_df, *GAME_KEY) == sorted([*slate_keys, *slate_keys])
    assert (
        set(values(team_stats_df.filter("complete IS NOT TRUE"), *GAME_KEY))
        == skipped_keys
    )


def test_game_report_layout(spark):
    game = dict(
        site="s", game_date=date(2025, 4, 1), game_seq=1, visitor="Owls", home="Rooks"
    )
    scores = [
        (1, "Rooks", "sgdregressor", 99.96),
        (0, "Owls", "multi-layer_perceptron", 101.24),
    ]
    rows = (
        game | dict(zip(("side", "team_name", "model", "predicted_score"), score))
        for score in scores
    )
    schema = "site string, game_date date, game_seq int, visitor string, home string, side int, team_name string"
    predictions_df = create_small_df(
        spark, rows, f"{schema}, model string, predicted_score double"
    )
    report = reports.game_reports(predictions_df).first().report
    assert report.split("\n") == [
        "============================================================",
        "                    Game: Owls vs Rooks                     ",
        "============================================================",
        "Team                      Model                     Predicted Score",
        "------------------------- ------------------------- ---------------",
        "Owls                      Multi-Layer Perceptron         101.2",
        "Rooks                     Sgdregressor                   100.0",
        "============================================================",
    ]


def test_metrics_report_lists_standard_models_first(spark):
    rows = (
        dict(model=slug, mae=1.0, mse=1.0, rmse=1.0, r2=-123456.0)
        for slug in ("b", "sgdregressor", "a", "ridge_regression")
    )
    metrics_df = create_small_df(
        spark, rows, "model string, mae double, mse double, rmse double, r2 double"
    )
    lines = [
        line
        for _, line in values(
            reports.format_metrics_report(metrics_df, NAME_BY_SLUG, "Set"),
            "line_no",
            "line",
        )
    ]
    assert [line[:30].rstrip() for line in lines[2:]] == [
        "Ridge Regression",
        "SGDRegressor",
        "a",
        "b",
    ]
    assert lines[2].endswith("1.0000         -123456.0000")
    assert (
        reports.format_metrics_report(metrics_df.limit(0), NAME_BY_SLUG, "Set").count()
        == 2
    )


def build_slate_inputs(output_dir, sample_dir, **overrides):
    """Write the default date's sample games as slate inputs so the slate SQL can compute expected scores."""
    tables = {
        name: read_table(sample_dir, name) for name in ("team_average", "model_store")
    }
    return write_inputs(
        output_dir,
        slate_games=plain_pages.todays_games(sample_dir),
        **tables | overrides,
    )


def test_daily_job_overwrites_only_its_run_date(spark, data_dir, tmp_path, out):
    slate_dir = build_slate_inputs(tmp_path, data_dir)
    lake = Lake(spark, data_dir, out)
    first_run_df = daily.daily_predictions(
        spark, data_dir, out, recipients=["first@example.com"]
    )
    earlier_date_rows = records(
        daily.daily_predictions(
            spark, data_dir, out, date(2025, 3, 1), ["a@example.com", "b@example.com"]
        )
    )
    expected = run_sql(slate_dir, load_query_sql("daily_digests"))

    assert_same_rows(daily.daily_predictions(spark, data_dir, out), expected)
    assert set(values(first_run_df, "recipients")) == {"first@example.com"}
    assert set(values(earlier_date_rows, "recipients")) == {
        "a@example.com, b@example.com"
    }
    assert_same_rows(lake.table("outbox").read(), earlier_date_rows + expected)
    for table, query in (
        ("predictions", "score_matchups"),
        ("skipped_games", "skipped_games"),
    ):
        assert_same_rows(
            lake.table(table).read().filter("game_date = '2025-03-05'"),
            run_sql(slate_dir, load_query_sql(query)),
        )


def test_scoring_uses_refreshed_averages(spark, data_dir, tmp_path):
    snapshot = sorted(
        plain_pages.refresh_team_averages(data_dir),
        key=lambda row: list(row.values())[:3],
    )
    string_rows = [
        {**row, **{name: str(row[name]) for name in AVERAGES}, "row_id": i}
        for i, row in enumerate(snapshot)
    ]
    slate_dir = build_slate_inputs(tmp_path, data_dir, team_average=string_rows)
    expected = run_sql(
        slate_dir, f"SELECT {SCORE_COLUMNS} FROM ({load_query_sql('score_matchups')})"
    )
    assert expected
    assert_same_rows(daily.refresh_and_predict(spark, data_dir), expected)


def test_trial_run_scores_with_newly_saved_models(spark, tiny_dir, tmp_path, out):
    scores_df = daily.train_and_trial_run(spark, tiny_dir, out)
    lake = Lake(spark, tiny_dir, out)
    (run_id,) = set(values(lake.table("training_metrics").read(), "run_id"))
    slate_dir = build_slate_inputs(
        tmp_path,
        tiny_dir,
        model_store=records(lake.read("model_store").filter(f"run_id = '{run_id}'")),
    )
    assert set(values(scores_df, "model")) == set(NAME_BY_SLUG)
    assert_same_rows(
        scores_df,
        run_sql(
            slate_dir,
            f"SELECT {SCORE_COLUMNS} FROM ({load_query_sql('score_matchups')})",
        ),
    )
    assert_same_rows(
        lake.table("outbox").read(), run_sql(slate_dir, load_query_sql("daily_digests"))
    )

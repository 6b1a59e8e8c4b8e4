"""Daily prediction jobs for the games listed on the stored schedule pages.

Output tables are partitioned by day, so rerunning a day overwrites only that day's rows.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.ml.models import Bundle
from scorelake.operators import matchups, reports, schedules
from scorelake.plans.defaults import GAME_DAY
from scorelake.plans.models import publish_models
from scorelake.plans.scrape import backfill_site_to_facts
from scorelake.plans.seasons import refresh_team_averages
from scorelake.plans.training import retrain_models, train_model_suite
from scorelake.runtime import run_concurrently, materialize
from scorelake.sources.lake import Lake
from scorelake.sources.model_store import load_models, load_published

_SCORE_COLUMNS = ("site", "game_seq", "side", "model", "team_name", "predicted_score")


def daily_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = GAME_DAY,
    recipients: Sequence[str] = reports.RECIPIENTS,
    serving_dir: str | None = None,
) -> DataFrame:
    """Score the games on ``as_of`` with the stored averages and models, and write one message per site to ``outbox``.

    Uses the models published at ``serving_dir`` if given, otherwise the latest run in the model store. Also writes
    ``predictions``, ``skipped_games`` and ``sites_without_schedule``. Messages are not sent.
    """
    lake = Lake(spark, input_dir, output_dir)
    load_bundle = (
        partial(load_published, spark, serving_dir)
        if serving_dir
        else partial(_load_latest_models, lake)
    )
    predictions = _predict_day(
        lake, as_of, partial(lake.read, "team_average"), load_bundle
    )
    return _write_digests(lake, as_of, predictions, recipients)


def crawl_to_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = GAME_DAY,
    recipients: Sequence[str] = reports.RECIPIENTS,
) -> DataFrame:
    """Run the pipeline from stored pages to predictions for ``as_of``: backfill, train, publish, refresh and score.

    Each job reads the output of the upstream jobs, and the model store starts empty. ``train_rows`` is the training
    row count of the published run. Reruns do not duplicate facts, predictions or messages.
    """
    lake = Lake(spark, input_dir, output_dir)
    dirs = (input_dir, lake.output_dir)
    backfill_site_to_facts(spark, *dirs)
    lake.model_store(empty=True)
    train_rows = (
        train_model_suite(spark, *dirs).selectExpr("max(train_rows)").first()[0]
    )
    publish_models(spark, *dirs)
    refresh = partial(refresh_team_averages, spark, *dirs, as_of)
    predictions = _predict_day(
        lake, as_of, refresh, partial(load_published, spark, lake.path("serving"))
    )
    _write_digests(lake, as_of, predictions, recipients)
    return predictions.select(
        *_SCORE_COLUMNS, F.lit(train_rows).cast("long").alias("train_rows")
    )


def refresh_and_predict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = GAME_DAY,
) -> DataFrame:
    """Refresh the team averages from the season pages, then use them to score the games on ``as_of``."""
    lake = Lake(spark, input_dir, output_dir)
    refresh = partial(refresh_team_averages, spark, input_dir, lake.output_dir, as_of)
    return _predict_day(
        lake, as_of, refresh, partial(_load_latest_models, lake)
    ).select(*_SCORE_COLUMNS)


def train_and_trial_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = GAME_DAY,
    recipients: Sequence[str] = reports.RECIPIENTS,
) -> DataFrame:
    """Train and save the six standard models, then reload them and score the games on ``as_of``."""
    lake = Lake(spark, input_dir, output_dir)

    def train_and_reload() -> Bundle:
        run_id = retrain_models(spark, input_dir, lake.output_dir).first().run_id
        return load_models(lake.read("model_store"), run_id)

    predictions = _predict_day(
        lake, as_of, partial(lake.read, "team_average"), train_and_reload
    )
    _write_digests(lake, as_of, predictions, recipients)
    return predictions.select(*_SCORE_COLUMNS)


def _load_latest_models(lake: Lake) -> Bundle:
    return load_models(lake.read("model_store"))


def _predict_day(
    lake: Lake,
    day: date,
    load_snapshot: Callable[[], DataFrame],
    load_bundle: Callable[[], Bundle],
) -> DataFrame:
    """Load games, averages and models concurrently; write the day's predictions, skipped games and missing schedules."""
    schedule_fetches = lake.read("schedule_pages")
    write_partition = partial(_write_daily_partition, lake, day)
    games, clubs, bundle, _ = run_concurrently(
        lake.spark,
        lambda: materialize(schedules.get_games_for_day(schedule_fetches, day)),
        lambda: materialize(matchups.build_serving_features(load_snapshot())),
        load_bundle,
        lambda: write_partition(
            "sites_without_schedule",
            schedules.sites_without_schedule(schedule_fetches, day),
        ),
    )
    predictions, _ = run_concurrently(
        lake.spark,
        lambda: write_partition(
            "predictions",
            matchups.score_matchups(
                games, matchups.filter_complete_clubs(clubs), bundle
            ),
        ),
        lambda: write_partition("skipped_games", matchups.skipped_games(games, clubs)),
    )
    return predictions


def _write_digests(
    lake: Lake, day: date, predictions: DataFrame, recipients: Sequence[str]
) -> DataFrame:
    """Publish the day's digests to ``outbox`` atomically, since a mailer may be reading them during a rerun."""
    digests = reports.build_daily_digest(reports.game_reports(predictions), recipients)
    return lake.table("outbox").publish(digests, part=day.isoformat())


def _write_daily_partition(
    lake: Lake, day: date, name: str, rows: DataFrame
) -> DataFrame:
    return lake.table(name).append(rows, part=day.isoformat())

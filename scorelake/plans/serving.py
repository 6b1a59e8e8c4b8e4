"""Predictions and reports for a slate of upcoming games."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.dates import date_literal, season_label
from scorelake.functions.labels import PADDED_NAME_PATTERNS
from scorelake.ml.suite import NAME_BY_SLUG, STANDARD_MODELS, train_suite
from scorelake.operators import averages, features, matchups, reports
from scorelake.plans.defaults import FACTS_CUTOFF, FALLBACK_RUN, GAME_DAY
from scorelake.plans.facts import read_latest_games
from scorelake.plans.models import publish_models
from scorelake.plans.seasons import refresh_team_averages
from scorelake.runtime import run_concurrently, materialize, materialize_measured
from scorelake.schema import FEATURES, GAME_KEY, LABEL, STATS
from scorelake.sources.database import DatabaseTable
from scorelake.sources.lake import Lake, read_input
from scorelake.sources.model_store import load_models, load_published

# Field goal attempts, effective field goal percentage and free throws almost fully determine points scored.
SCORING_FEATURES = ("fga", "efg_pct", "ft")


def serving_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one row of 27 features per club from the team averages snapshot."""
    return matchups.build_serving_features(read_input(spark, input_dir, "team_average"))


def lookup_team_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up snapshot stats for both sides of each upcoming game, keeping incomplete rows to expose missing data."""
    team_stats = matchups.lookup_team_stats(
        read_input(spark, input_dir, "slate_games"), serving_features(spark, input_dir)
    )
    return team_stats.select(*GAME_KEY, "side", "team_name", "complete", *FEATURES)


def lookup_database_averages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like ``lookup_team_stats``, but read ``team_average`` from the database at ``url``.

    The filter on the slate's clubs is pushed down to the database. If the table does not exist, it is seeded from the
    lake's copy.
    """
    lake = Lake(spark, input_dir, output_dir)
    slate = lake.read("slate_games")
    snapshot = _read_slate_averages(
        slate, _get_or_create_averages_table(lake, url, properties)
    )
    team_stats = matchups.lookup_team_stats(
        slate, materialize_measured(matchups.build_serving_features(snapshot))
    )
    return team_stats.select(*GAME_KEY, "side", "team_name", "complete", *FEATURES)


def _get_or_create_averages_table(
    lake: Lake, url: str | None, properties: Mapping[str, str] | None
) -> DatabaseTable:
    table = lake.database("team_average", url, properties)
    if not table.exists():
        table.replace(lake.read("team_average"))
    return table


def _read_slate_averages(slate: DataFrame, table: DatabaseTable) -> DataFrame:
    """Read all rows whose club name could normalise to one on the slate. Spark normalises and matches exactly later."""
    return table.read_matching(
        matchups.resolve_club_column(table.read()),
        matchups.get_club_name_variants(slate),
        PADDED_NAME_PATTERNS,
    )


def matchup_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join both clubs' features to each upcoming game that can be scored."""
    clubs = matchups.filter_complete_clubs(serving_features(spark, input_dir))
    return matchups.join_club_features(
        read_input(spark, input_dir, "slate_games"), clubs
    )


def skipped_games(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the upcoming games that cannot be scored and the club that caused each to be skipped."""
    return matchups.skipped_games(
        read_input(spark, input_dir, "slate_games"), serving_features(spark, input_dir)
    )


def score_matchups(
    spark: SparkSession, input_dir: str, run_id: str | None = None
) -> DataFrame:
    """Predict both clubs' scores in each upcoming game with every model in ``run_id``, defaulting to the latest run."""
    bundle = load_models(read_input(spark, input_dir, "model_store"), run_id)
    clubs = matchups.filter_complete_clubs(serving_features(spark, input_dir))
    return matchups.score_matchups(
        read_input(spark, input_dir, "slate_games"), clubs, bundle
    )


def score_slate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    serving_dir: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    stage: int = 1,
) -> DataFrame:
    """Write predictions for upcoming games to ``slate_predictions`` and skipped games to ``slate_skipped_games``.

    Uses the models published at ``serving_dir`` if given, otherwise the latest run in the model store. Reads
    ``team_average`` for the slate's clubs from the database at ``url`` if given, otherwise from the lake. A rerun
    overwrites the partition for its ``stage``.
    """
    lake = Lake(spark, input_dir, output_dir)
    slate = lake.read("slate_games")
    snapshot = (
        _read_slate_averages(slate, lake.database("team_average", url, properties))
        if url
        else lake.read("team_average")
    )
    bundle, clubs = run_concurrently(
        spark,
        lambda: (
            load_published(spark, serving_dir)
            if serving_dir
            else load_models(lake.read("model_store"))
        ),
        lambda: materialize_measured(matchups.build_serving_features(snapshot)),
    )

    def write_partition(table_name: str, df: DataFrame) -> DataFrame:
        return lake.table(table_name).append(
            df.select(F.lit(stage).alias("stage"), "*"), part=f"stage-{stage}"
        )

    predictions, _ = run_concurrently(
        spark,
        lambda: write_partition(
            "slate_predictions",
            matchups.score_matchups(
                slate, matchups.filter_complete_clubs(clubs), bundle
            ),
        ),
        lambda: write_partition(
            "slate_skipped_games", matchups.skipped_games(slate, clubs)
        ),
    )
    return predictions


def publish_and_roll_back(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    serving_dir: str | None = None,
    run_id: str = FALLBACK_RUN,
) -> DataFrame:
    """Publish the latest run and score the upcoming games as stage 1, then roll back to ``run_id`` for stage 2."""
    lake = Lake(spark, input_dir, output_dir)
    dirs = (input_dir, lake.output_dir, serving_dir or lake.path("serving"))
    publish_models(spark, *dirs)
    initial_predictions = score_slate(spark, *dirs, stage=1)
    publish_models(spark, *dirs, run_id)
    return initial_predictions.union(score_slate(spark, *dirs, stage=2))


def score_from_database(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = GAME_DAY,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Score the upcoming games before (stage 1) and after (stage 2) refreshing the averages in the database.

    If ``team_average`` does not exist in the database at ``url``, it is seeded from the lake's copy.
    """
    lake = Lake(spark, input_dir, output_dir)
    database = _get_or_create_averages_table(lake, url, properties).database
    job_kwargs = {
        "output_dir": lake.output_dir,
        "url": database.url,
        "properties": properties,
    }
    initial_predictions = score_slate(spark, input_dir, **job_kwargs, stage=1)
    refresh_team_averages(spark, input_dir, **job_kwargs, as_of=as_of)
    return initial_predictions.union(
        score_slate(spark, input_dir, **job_kwargs, stage=2)
    )


def predictions_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot predictions to one row per game, with a score column for each side and standard model."""
    return reports.pivot_predictions(
        score_matchups(spark, input_dir), list(NAME_BY_SLUG)
    )


def predictions_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode per-game score maps, keyed by club and model name, into long format."""
    return reports.explode_score_maps(
        reports.build_score_maps(score_matchups(spark, input_dir))
    )


def game_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each game's predictions as a fixed-width text block."""
    return reports.game_reports(score_matchups(spark, input_dir))


def daily_digests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    recipients: Sequence[str] = reports.RECIPIENTS,
) -> DataFrame:
    """Overwrite ``slate_outbox`` with one message per site and day of the slate. Messages are not sent."""
    lake = Lake(spark, input_dir, output_dir)
    clubs = matchups.filter_complete_clubs(
        matchups.build_serving_features(lake.read("team_average"))
    )
    predictions = matchups.score_matchups(
        lake.read("slate_games"), clubs, load_models(lake.read("model_store"))
    )
    return lake.table("slate_outbox").replace(
        reports.build_daily_digest(reports.game_reports(predictions), recipients)
    )


def forecast_from_facts(
    spark: SparkSession, input_dir: str, as_of: date = FACTS_CUTOFF
) -> DataFrame:
    """Predict each club's score in games on or after ``as_of``, using only facts from before that date.

    Fits a linear regression on three features and applies it to each club's current-season averages.
    """
    cutoff = date_literal(as_of)
    unused_columns = set(STATS) - {*FEATURES, "fg", LABEL}
    history = materialize(
        read_latest_games(spark, input_dir)
        .filter(f"game_date < {cutoff}")
        .drop(*unused_columns)
    )
    regressors = {"Linear Regression": STANDARD_MODELS["Linear Regression"]}
    bundle = train_suite(
        features.training_matrix(history), regressors, SCORING_FEATURES
    ).complete_bundle()

    season_averages = averages.team_averages(
        history.filter(f"season = {season_label(cutoff)}")
    )
    clubs = season_averages.select("team_name", *SCORING_FEATURES).dropna()
    upcoming_games = read_input(spark, input_dir, "slate_games").filter(
        f"game_date >= {cutoff}"
    )
    predictions = matchups.score_matchups(upcoming_games, clubs, bundle)
    return predictions.select(
        *GAME_KEY, "side", "team_name", "model", "predicted_score"
    )

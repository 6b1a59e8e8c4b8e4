"""Streaming inference for games as they are added to the slate."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scorelake.operators import matchups, reports
from scorelake.operators.rows import semi_join, one_per_key
from scorelake.runtime import run_concurrently, materialize
from scorelake.schema import GAME_KEY, INPUT_SCHEMAS
from scorelake.sources.lake import Lake
from scorelake.sources.model_store import load_models
from scorelake.streaming.batches import BatchTable
from scorelake.streaming.runner import start

_DAY_KEY = ("site", "game_date")
_SCORE_SCHEMA = (
    f"{INPUT_SCHEMAS['slate_games']}, side int, model string, team_name string, run_id string, predicted_score double, "
    "reason string"
)
_OUTBOX_SCHEMA = "site string, game_date date, games int, recipients string, subject string, body string"

# Predictions and skipped games share one write, so a game is never in both, even if inputs change before a replay.
SCORES = BatchTable("live_scores", by="game_date")
# A day's games are append-only, so the message with the most games is the latest.
OUTBOX = BatchTable("live_outbox", partial(one_per_key, keys=_DAY_KEY, order=["games"]))


def start_slate_scoring(
    slate: DataFrame,
    lake: Lake,
    every: str | None = None,
    recipients: Sequence[str] = reports.RECIPIENTS,
) -> StreamingQuery:
    """Score each game once, when it first appears, using the team averages and models stored at that time.

    Writes to ``live_scores``, where skipped games have a ``reason`` instead of a prediction, and refreshes the
    ``live_outbox`` message for every site and day that a batch adds games to.
    """
    SCORES.create(lake, StructType.fromDDL(_SCORE_SCHEMA))
    OUTBOX.create(lake, StructType.fromDDL(_OUTBOX_SCHEMA))

    def score_batch(games_df: DataFrame, batch_id: int) -> None:
        features_df, model_bundle = run_concurrently(
            lake.spark,
            lambda: materialize(
                matchups.build_serving_features(lake.read("team_average"))
            ),
            lambda: load_models(lake.read("model_store")),
        )
        scores_df = matchups.score_matchups(
            games_df, matchups.filter_complete_clubs(features_df), model_bundle
        )
        results_df = scores_df.unionByName(
            matchups.skipped_games(games_df, features_df), allowMissingColumns=True
        )
        appended_df = _predictions(SCORES.write(lake, results_df, batch_id))
        daily_df = _predictions(
            SCORES.rows(
                lake, of=appended_df.selectExpr("collect_set(game_date)").first()[0]
            )
        )
        reports_df = reports.game_reports(semi_join(daily_df, appended_df, _DAY_KEY))
        OUTBOX.write(lake, reports.build_daily_digest(reports_df, recipients), batch_id)

    return start(
        slate.select(*GAME_KEY).dropDuplicates(),
        score_batch,
        lake,
        "slate_scoring",
        every,
    )


def _predictions(scores_df: DataFrame) -> DataFrame:
    return scores_df.filter("reason IS NULL").drop("reason")


def read_live_predictions(lake: Lake) -> DataFrame:
    """Return the predictions written so far by ``start_slate_scoring``."""
    return _predictions(SCORES.read(lake))


def read_live_skipped_games(lake: Lake) -> DataFrame:
    """Return the games that could not be scored on arrival, with the team that caused each skip."""
    return (
        SCORES.read(lake)
        .filter("reason IS NOT NULL")
        .select(*GAME_KEY, "side", "team_name", "reason")
    )


def live_outbox(lake: Lake) -> DataFrame:
    """Return the latest message for each site and day."""
    return OUTBOX.read(lake)

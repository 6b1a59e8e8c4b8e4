"""Views, data quality checks and profiling queries for the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorelake.ml.correlations import compute_pairwise_correlations
from scorelake.operators import averages, facts, features, profiles
from scorelake.plans.defaults import FACTS_CUTOFF
from scorelake.runtime import run_concurrently, materialize
from scorelake.schema import FACT_KEY, FEATURES, LABEL, STATS
from scorelake.sources.lake import Lake, read_input


def read_latest_games(spark: SparkSession, input_dir: str) -> DataFrame:
    return facts.get_latest_games(read_input(spark, input_dir, "team_games"))


def current_team_games(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest record per game and team, with the row count before deduplication in ``copies``."""
    return facts.get_latest_games(
        read_input(spark, input_dir, "team_games"), count_as="copies"
    )


def drop_incomplete_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the latest facts into ``clean_games`` and ``dropped_games``, and return each row's missing columns."""
    lake = Lake(spark, input_dir, output_dir)
    flagged = materialize(
        facts.flag_incomplete(facts.get_latest_games(lake.read("team_games")))
    )
    run_concurrently(
        spark,
        lambda: lake.table("clean_games").replace(
            flagged.filter("kept").drop("kept", "missing_columns")
        ),
        lambda: lake.table("dropped_games").replace(
            flagged.filter("NOT kept").drop("kept")
        ),
    )
    return flagged.select(*FACT_KEY, "season", "kept", "missing_columns")


def missing_stats_by_season(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute stat coverage per season to identify empty columns and unusable seasons."""
    return facts.compute_stat_coverage(read_latest_games(spark, input_dir))


def fact_consistency_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fact rows that fail box-score arithmetic checks or have no matching opponent row."""
    return facts.find_rule_violations(read_latest_games(spark, input_dir))


def team_season_averages(
    spark: SparkSession, input_dir: str, as_of: date = FACTS_CUTOFF
) -> DataFrame:
    """Compute each club's season averages over its games before ``as_of``."""
    return averages.team_averages(read_latest_games(spark, input_dir), as_of)


def pregame_averages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each club's point-in-time averages for every historical game, as of the start of game day."""
    return averages.pregame_averages(read_latest_games(spark, input_dir))


def feature_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations of the stats, including points, to detect target leakage and redundant features."""
    return compute_pairwise_correlations(read_latest_games(spark, input_dir), STATS)


def approx_feature_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature and of points per season to detect drift between eras."""
    complete_games = features.select_training_features(
        read_latest_games(spark, input_dir)
    )
    return profiles.approx_quantiles(complete_games, (*FEATURES, LABEL))


def approx_season_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate distinct counts of games and clubs in the raw fact table, per season and overall."""
    return profiles.approx_counts(read_input(spark, input_dir, "team_games"))

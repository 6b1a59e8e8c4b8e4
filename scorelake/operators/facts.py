"""Fact table deduplication, change detection and data quality checks.

Loads are append-only. A correction is a row with the same game and team and a later ``loaded_at``.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.expressions import array, literal, string_array
from scorelake.functions.text import finite, is_finite
from scorelake.functions.urls import extract_origin
from scorelake.operators.rows import (
    lookup_join,
    semi_join,
    one_per_key,
    apply_bloom_filter,
)
from scorelake.runtime import materialize_measured
from scorelake.schema import FACT_COLUMNS, FACT_KEY, FEATURES, LABEL, QUARTERS, STATS

# Violation predicate for each box-score consistency rule. A comparison that evaluates to null is not a violation.
_VIOLATION_CONDITIONS = {
    "points": "pts <> 2L * fg + coalesce(fg3, 0) + ft",
    "rebounds": "trb <> bigint(orb) + drb",
    "made_over_attempts": "fg > fga OR fg3 > fg3a OR ft > fta",
    "total": "total_pts <> pts",
    "quarters": f"0L + {' + '.join(QUARTERS)} > pts",
}
_SITE_EXPR = f"coalesce({extract_origin('game_url')}, '') AS site"
# Look up stored rows by an 8-byte hash instead of the URL so that larger loads can still be broadcast. A hash
# collision is harmless: it only includes all versions of another key.
_KEY_HASH = f"xxhash64({', '.join(FACT_KEY)}) AS key_hash"


def get_latest_games(team_games: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest version of each game and team, breaking ``loaded_at`` ties on the remaining columns."""
    return one_per_key(team_games, FACT_KEY, ["loaded_at"], count_as=count_as)


def get_latest_stored_games(team_games: DataFrame) -> DataFrame:
    """Deduplicate like ``get_latest_games``, for input that is cheap to scan three times, such as a stored table.

    Most keys have one version. Counting key hashes finds the duplicates, so only those rows are shuffled and compared.
    """
    hashed_df = team_games.selectExpr("*", _KEY_HASH)
    duplicate_keys_df = hashed_df.groupBy("key_hash").count().filter("count > 1")
    unique_df = apply_bloom_filter(
        hashed_df, duplicate_keys_df, "key_hash", "anti"
    ).drop("key_hash")
    return unique_df.union(
        get_latest_games(
            apply_bloom_filter(hashed_df, duplicate_keys_df, "key_hash").drop(
                "key_hash"
            )
        )
    )


def get_game_versions(team_games: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all versions of the keys in ``keys_df``. A Bloom filter prunes nearly all other rows at the scan."""
    candidates_df = apply_bloom_filter(
        team_games.selectExpr("*", _KEY_HASH), keys_df.selectExpr(_KEY_HASH), "key_hash"
    )
    return semi_join(candidates_df.drop("key_hash"), keys_df, FACT_KEY)


def next_load_time(team_games: DataFrame) -> Column:
    """Return a ``loaded_at`` for new rows: the current UTC time, advanced if needed to exceed every stored value."""
    now = datetime.now(UTC).replace(tzinfo=None)
    max_loaded_at = team_games.selectExpr("max(loaded_at)").first()[0] or now
    return F.lit(max(now, max_loaded_at + timedelta(microseconds=1)).isoformat()).cast(
        "timestamp_ntz"
    )


def records_to_facts(records: DataFrame) -> DataFrame:
    """Convert game file records to the fact table schema.

    ``loaded_at`` is the file's modification time. Game files have no ``side`` or ``team_name``, so both are null.
    """
    return records.selectExpr(
        *FACT_COLUMNS,
        "int(NULL) AS side",
        "string(NULL) AS team_name",
        "modified_at AS loaded_at",
    )


def fill_club_names(team_games: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Populate ``side`` and ``team_name`` on incoming rows so that they are included in their clubs' averages.

    A correction inherits the stored row's values. Other rows get the home or away club, whichever appears in the
    latest rows for the same site and team code. If both or neither match, the name stays null. The stored facts are
    scanned, but shuffle size scales with the incoming rows and the number of clubs, not with the length of history.
    """
    team_key = ["site", "team"]
    df = incoming_df.drop("side", "team_name").selectExpr("*", _SITE_EXPR)
    clubs = df.selectExpr(
        *team_key, "explode(array(away_team, home_team)) AS team_name"
    ).filter("site <> ''")
    stored_df = _get_club_lookup_rows(team_games, df.select(*FACT_KEY), clubs)
    df = lookup_join(df, stored_df, FACT_KEY, "left")
    names_df = (
        stored_df.selectExpr(_SITE_EXPR, "team", "team_name")
        .filter("site <> '' AND team_name IS NOT NULL")
        .distinct()
    )
    for club_col in ("away_team", "home_team"):
        lookup_df = names_df.selectExpr(
            *team_key, f"team_name AS {club_col}", f"team_name AS known_{club_col}"
        )
        df = lookup_join(df, lookup_df, [*team_key, club_col], "left")
    matched_name_expr = "if(known_away_team <> known_home_team, NULL, coalesce(known_away_team, known_home_team))"
    enriched_df = df.withColumn(
        "team_name", F.expr(f"coalesce(team_name, {matched_name_expr})")
    )
    side_expr = (
        "coalesce(side, CASE team_name WHEN away_team THEN 0 WHEN home_team THEN 1 END)"
    )
    return enriched_df.withColumn("side", F.expr(side_expr)).select(
        *incoming_df.columns
    )


def _get_club_lookup_rows(
    team_games: DataFrame, keys: DataFrame, clubs: DataFrame
) -> DataFrame:
    """Return the latest club names for ``keys``, plus enough other rows to determine which ``clubs`` exist.

    A club's most recently loaded row is nearly always enough. Its other rows are checked only if a correction
    changed that row's club name.
    """
    names_df = team_games.selectExpr(
        "team", "team_name", "loaded_at", _SITE_EXPR, _KEY_HASH
    )
    latest_hash = F.max_by("key_hash", "loaded_at").alias("key_hash")
    # Aggregate first so each task shuffles one row per club. A join too large to broadcast would shuffle every row.
    club_keys_df = materialize_measured(
        semi_join(
            names_df.groupBy(*clubs.columns).agg(latest_hash), clubs, clubs.columns
        )
    )
    lookup_df = _get_latest_names(
        team_games, keys.selectExpr(_KEY_HASH).union(club_keys_df.select("key_hash"))
    )
    renamed_df = club_keys_df.join(
        lookup_df.selectExpr("*", _SITE_EXPR, _KEY_HASH), club_keys_df.columns, "anti"
    )
    if renamed_df.isEmpty():
        return lookup_df
    fallback_df = semi_join(names_df, renamed_df, clubs.columns).join(
        lookup_df.selectExpr(_KEY_HASH), "key_hash", "anti"
    )
    return lookup_df.union(
        _get_latest_names(
            team_games, materialize_measured(fallback_df.select("key_hash"))
        )
    )


def _get_latest_names(team_games: DataFrame, key_hashes: DataFrame) -> DataFrame:
    """Return the latest ``side`` and ``team_name`` for the keys in ``key_hashes``.

    Stat columns are read only when versions tied on ``loaded_at`` conflict and ``get_latest_games`` must pick one.
    """
    versions_df = team_games.selectExpr(
        *FACT_KEY, "loaded_at", "struct(side, team_name) AS club", _KEY_HASH
    )
    matched_df = semi_join(
        apply_bloom_filter(versions_df, key_hashes, "key_hash"),
        key_hashes,
        ["key_hash"],
    )
    min_max_df = matched_df.groupBy(*FACT_KEY).agg(
        F.expr("max(struct(loaded_at, club)).club AS greatest"),
        F.expr(
            "min(struct(TIMESTAMP_NTZ '1970-01-01' - loaded_at, club)).club AS least"
        ),
    )
    latest_df = materialize_measured(
        min_max_df.selectExpr(*FACT_KEY, "greatest.*", "greatest <=> least AS agreed")
    )
    consistent_df = latest_df.filter("agreed").drop("agreed")
    conflicts_df = latest_df.filter("NOT agreed")
    if conflicts_df.isEmpty():
        return consistent_df
    resolved_df = get_latest_games(
        semi_join(team_games, conflicts_df, FACT_KEY)
    ).select(*consistent_df.columns)
    return consistent_df.union(materialize_measured(resolved_df))


def detect_fact_changes(team_games: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming rows that have a new key or are newer than every stored version.

    Expects one incoming row per game and team. Adds an ``action`` column of ``inserted`` or ``updated``. Only keys
    and load times are read from the stored table.
    """
    stored_df = (
        get_game_versions(team_games, incoming_df)
        .groupBy(*FACT_KEY)
        .agg(F.max("loaded_at").alias("stored_at"))
    )
    changes_df = incoming_df.join(stored_df, list(FACT_KEY), "left").filter(
        "stored_at IS NULL OR loaded_at > stored_at"
    )
    return changes_df.selectExpr(
        *incoming_df.columns, "if(stored_at IS NULL, 'inserted', 'updated') AS action"
    )


def drop_incomplete(
    games: DataFrame, required: Sequence[str] = (*FEATURES, LABEL)
) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any ``required`` column."""
    return games.filter(" AND ".join(map(is_finite, required)))


def flag_incomplete(
    games: DataFrame, required: Sequence[str] = (*FEATURES, LABEL)
) -> DataFrame:
    """Add ``missing_columns`` (required columns that are null, NaN or infinite) and flag complete rows as ``kept``."""
    missing_expr = array(
        f"if({is_finite(name)}, NULL, {literal(name)})" for name in required
    )
    flagged_df = games.selectExpr(
        "*", f"array_compact({missing_expr}) AS missing_columns"
    )
    return flagged_df.selectExpr("*", "size(missing_columns) = 0 AS kept")


def compute_stat_coverage(games: DataFrame, by: str = "season") -> DataFrame:
    """Compute the missing value count and the min and max of the finite values for each group and stat."""
    values_expr = array(f"double({finite(name)})" for name in STATS)
    grouped = games.selectExpr(
        by, f"posexplode({values_expr}) AS (place, value)"
    ).groupBy(by, "place")
    coverage_df = grouped.agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(value IS NULL) AS missing"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    stat_expr = f"{string_array(STATS)}[place] AS stat"
    return coverage_df.selectExpr(
        by,
        stat_expr,
        "n_rows",
        "missing",
        "missing = n_rows AS all_missing",
        "min_value",
        "max_value",
    )


def find_rule_violations(games: DataFrame) -> DataFrame:
    """Return a row per current fact row and violated ``rule``. ``team_count`` flags games without exactly two rows."""
    invalid_games_df = (
        games.groupBy("game_url").agg(F.expr("count(*) AS teams")).filter("teams <> 2")
    )
    rules_expr = array(
        f"if({condition}, {literal(rule)}, NULL)"
        for rule, condition in _VIOLATION_CONDITIONS.items()
    )
    validated_df = lookup_join(
        games.selectExpr(*FACT_KEY, "season", f"{rules_expr} AS rules"),
        invalid_games_df,
        ["game_url"],
        "left",
    )
    all_rules_expr = "array_append(rules, if(teams IS NULL, NULL, 'team_count'))"
    return validated_df.selectExpr(
        *FACT_KEY, f"explode({all_rules_expr}) AS rule", "season"
    ).filter("rule IS NOT NULL")

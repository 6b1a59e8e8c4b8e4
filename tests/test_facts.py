import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scorelake.operators import facts as fact_operators
from scorelake.operators import features, fetches
from scorelake.operators.facts import fill_club_names
from scorelake.operators.rows import lookup_join, one_per_key
from scorelake.plans import facts, training
from scorelake.runtime import create_small_df
from scorelake.schema import FEATURES, LABEL
from scorelake.sources.lake import Lake
from tests.support import (
    START_TIME,
    assert_same_rows,
    make_fact,
    create_input_df,
    read_table,
    records,
    setting,
    count_shuffled_rows,
    values,
    write_inputs,
)


def test_one_per_key_breaks_ties_by_column_with_null_lowest_and_nan_highest(spark):
    versions = [
        (1, 9.0, "older"),
        (2, None, "null"),
        (2, float("inf"), "infinite"),
        (2, float("nan"), "nan"),
    ]
    df = create_small_df(
        spark,
        (dict(zip("kvxn", ("a", *row))) for row in versions),
        "k string, x double, n string, v int",
    )
    assert values(one_per_key(df, ["k"], ["v"], count_as="copies"), "n", "copies") == [
        ("nan", 4)
    ]
    assert values(one_per_key(df.filter("v = 2"), ["k"], ["v"], keep="first"), "n") == [
        "null"
    ]


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_latest_stored_games_match_latest_games_for_any_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("scorelake.operators.rows._FILTER_WORDS", filter_words)
    games = [make_fact(f"u{i % 200}", "OWL", loaded=i % 3, pts=i) for i in range(220)]
    games += [make_fact("hot", "OWL", loaded=i % 2, pts=i) for i in range(100)]
    games += [make_fact("twice", "OWL")] * 2 + [
        make_fact("tied", "OWL", pace=pace) for pace in (None, float("nan"), 1.0)
    ]
    games += [
        make_fact(*key)
        for key in ((None, "OWL"), ("OWL", None), (None, None), (None, None), ("", ""))
    ]
    games += [make_fact("undated", "OWL") | {"loaded_at": None}]
    stored_df = create_input_df(spark, "team_games", games)
    assert_same_rows(
        fact_operators.get_latest_stored_games(stored_df),
        fact_operators.get_latest_games(stored_df),
    )
    assert fact_operators.get_latest_stored_games(stored_df.limit(0)).isEmpty()


@pytest.fixture
def skewed(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    return skewed_df, spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(skewed, no_broadcasts, how):
    skewed_df, lookup_df = skewed
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, ["key"], how),
    )


def test_salted_lookup_join_balances_hot_and_null_keys_across_partitions(
    spark, skewed, no_broadcasts
):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        by_partition = lookup_join(*skewed, ["key"], "left").groupBy(
            F.spark_partition_id()
        )
        partition_sizes = values(
            by_partition.agg(F.count("*").alias("rows"), F.count("value")), "rows"
        )
    assert len(partition_sizes) == 8 and partition_sizes[-1] < 1.5 * 30_000 / 8


def test_complete_and_incomplete_rows_are_written_to_separate_tables(
    spark, tmp_path, out
):
    complete_stats = dict.fromkeys((*FEATURES, LABEL), 0)
    games = [
        make_fact("u1", "OWL", **complete_stats),
        make_fact("u2", "OWL", **complete_stats),
    ]
    games.append(
        make_fact(
            "u2",
            "OWL",
            loaded=1,
            **complete_stats | {"pts": None, "pace": float("inf")},
        )
    )
    lake = Lake(spark, write_inputs(tmp_path, team_games=games), out)
    facts.drop_incomplete_records(spark, lake.input_dir, out)
    assert_same_rows(
        lake.table("clean_games").read(),
        create_input_df(spark, "team_games", games[:1]),
    )
    assert values(
        lake.table("dropped_games").read(), "game_url", "missing_columns"
    ) == [("u2", ["pace", "pts"])]


@pytest.mark.parametrize("job", [training.training_matrix, training.train_model_suite])
def test_missing_training_columns_raise(spark, tmp_path, job):
    games_df = create_input_df(spark, "team_games", [make_fact("u1", "OWL")])
    games_df.drop("pace", "pts").write.parquet(str(tmp_path / "team_games.parquet"))
    with pytest.raises(ValueError, match="pace, pts"):
        job(spark, str(tmp_path))


@pytest.mark.parametrize("size", [0, 1, 5, 6, 10_001])
def test_exact_split_holds_out_one_fifth_rounded_up(spark, size):
    is_test_flags = values(
        features.split_exact_fraction(spark.range(size), ["id"]), "is_test"
    )
    assert (len(is_test_flags), sum(is_test_flags)) == (size, math.ceil(size / 5))


def test_exact_split_is_balanced_and_independent_of_partitioning_and_search_depth(
    spark, monkeypatch
):
    df = spark.range(20_000).selectExpr(
        "string(id DIV 2) AS game_url", "string(id % 2) AS team"
    )
    split_df = features.split_exact_fraction(df)
    assert all(
        1800 < count < 2200
        for count in values(split_df.filter("is_test").groupBy("team").count(), "count")
    )
    monkeypatch.setattr(features, "_FEW_ROWS", 1)
    assert_same_rows(features.split_exact_fraction(df.repartition(3)), split_df)
    with pytest.raises(ValueError, match="unique"):
        monkeypatch.setattr(features, "_DIGITS_PER_STEP", 64)
        features.split_exact_fraction(df, ["team"])


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in records(training.training_matrix(spark, data_dir)):
        for stat in (*FEATURES, LABEL):
            groups[row["season"], stat].append(row[stat])
    for row in records(facts.approx_feature_quantiles(spark, data_dir)):
        sorted_values = sorted(groups.pop((row["season"], row["stat"])))
        assert (
            row["n_rows"] == len(sorted_values)
            and row["p05"] <= row["p50"] <= row["p95"]
        )
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            low_rank = bisect_left(sorted_values, row[name])
            high_rank = bisect_right(sorted_values, row[name])
            assert (
                low_rank < high_rank
                and low_rank <= (quantile + 0.01) * len(sorted_values)
                and high_rank >= (quantile - 0.01) * len(sorted_values)
            )
    assert not groups


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    games = read_table(data_dir, "team_games")
    counts = records(facts.approx_season_counts(spark, data_dir))
    assert len(counts) == len({game["season"] for game in games}) + 1
    for row in counts:
        group_games = [
            game
            for game in games
            if row["level"] == "all" or game["season"] == row["season"]
        ]
        assert row["n_rows"] == len(group_games)
        for name, column in (("games", "game_url"), ("clubs", "team_name")):
            assert row[name] == pytest.approx(
                len({game[column] for game in group_games} - {None}), rel=0.05, abs=2
            )


def test_finds_frequently_failing_urls_in_long_tail(spark):
    url_expr = "CASE WHEN id % 50 = 0 THEN 'spread out' WHEN id > 9000 THEN 'at the end' ELSE string(id) END AS url"
    fetch_log_df = spark.range(10_000).selectExpr(
        url_expr, "if(id % 2 = 0, NULL, 404) AS status"
    )
    actual = values(
        fetches.find_most_retried_urls(fetch_log_df), "url", "failures", "all_failures"
    )
    assert actual == [("at the end", 980, 10_000), ("spread out", 200, 10_000)]
    assert fetches.find_most_retried_urls(
        fetch_log_df.selectExpr("url", "200 AS status")
    ).isEmpty()


def test_correction_inherits_name_from_current_row_when_load_times_tie(spark):
    stored_rows = [
        make_fact("u1", "OWL", pts=1, team_name="Zebras"),
        make_fact("u1", "OWL", pts=2, team_name="Owls", side=1),
    ]
    incoming_df = create_input_df(
        spark, "team_games", [make_fact("u1", "OWL", loaded=1, team_name=None)]
    )
    filled_df = fill_club_names(
        create_input_df(spark, "team_games", stored_rows), incoming_df
    )
    assert values(filled_df, "team_name", "side") == [("Owls", 1)]


def test_fill_club_names_intermediate_results_do_not_grow_with_history(
    spark, monkeypatch
):
    def make_game(game_id, team, **overrides):
        return make_fact(
            f"http://s/{game_id}", team, home_team="OWL", away_team="ELK", **overrides
        )

    row_counts = []
    monkeypatch.setattr(
        fact_operators,
        "materialize_measured",
        lambda df: row_counts.append(df.count()) or df,
    )
    history_df = create_input_df(
        spark, "team_games", [make_game(i, "OWL", loaded=i) for i in range(2000)]
    )
    filled_df = fill_club_names(
        history_df,
        create_input_df(spark, "team_games", [make_game("new", "OWL", team_name=None)]),
    )
    assert values(filled_df, "team_name", "side") == [("OWL", 1)] and row_counts == [
        1,
        1,
    ]


def test_load_too_large_to_broadcast_does_not_shuffle_history(
    spark, monkeypatch, no_broadcasts
):
    def make_game(game_id, **overrides):
        return make_fact(
            f"http://s/{game_id}", "OWL", home_team="OWL", away_team="ELK", **overrides
        )

    history_df = create_input_df(
        spark, "team_games", [make_game(i, loaded=i) for i in range(2000)]
    )
    incoming_df = create_input_df(
        spark,
        "team_games",
        [make_game(game_id, loaded=9, team_name=None) for game_id in (8, 9, "new")],
    )
    changes_df = fact_operators.detect_fact_changes(history_df, incoming_df)
    assert count_shuffled_rows(changes_df, "game_url") < 50
    assert values(changes_df, "game_url", "action") == [
        ("http://s/8", "updated"),
        ("http://s/new", "inserted"),
    ]

    intermediate_dfs = []
    original_materialize = fact_operators.materialize_measured
    monkeypatch.setattr(
        fact_operators,
        "materialize_measured",
        lambda df: intermediate_dfs.append(df) or original_materialize(df),
    )
    assert values(fill_club_names(history_df, incoming_df), "team_name") == ["OWL"] * 3
    assert [count_shuffled_rows(df, "team") < 50 for df in intermediate_dfs] == [
        True,
        True,
    ]


def test_load_does_not_match_null_keys_and_preserves_duplicates(spark):
    clubs = dict(home_team="OWL", away_team="ELK")
    stored_rows = [
        make_fact(None, "OWL"),
        make_fact("http://s/1", None, team_name="ELK"),
        *[make_fact("http://s/2", "OWL")] * 2,
    ]
    keys = [
        (None, "OWL"),
        ("http://s/1", None),
        ("http://s/2", "OWL"),
        *[("http://s/3", "OWL")] * 2,
    ]
    history_df = create_input_df(spark, "team_games", stored_rows)
    incoming_df = create_input_df(
        spark, "team_games", [make_fact(*key, team_name=None, **clubs) for key in keys]
    )
    changes_df = fact_operators.detect_fact_changes(history_df, incoming_df.distinct())
    assert values(changes_df, "game_url", "action") == [
        (url, "inserted") for url in (None, "http://s/1", "http://s/3")
    ]
    filled_names = values(
        fill_club_names(history_df, incoming_df), "game_url", "team_name"
    )
    assert filled_names == [
        (None, None),
        ("http://s/1", None),
        ("http://s/2", "OWL"),
        *[("http://s/3", "OWL")] * 2,
    ]


def test_club_name_resolves_until_all_its_rows_are_renamed(spark):
    stored_rows = [
        make_fact(f"http://s/{i}", team, loaded=i)
        for i, team in enumerate(["OWL", "OWL", "ELK"])
    ]
    stored_rows += [
        row | {"team_name": "Renamed", "loaded_at": START_TIME.replace(2026)}
        for row in stored_rows[1:]
    ]
    incoming_rows = [
        make_fact(
            "http://s/new", team, home_team="OWL", away_team="ELK", team_name=None
        )
        for team in ("OWL", "ELK")
    ]
    filled_df = fill_club_names(
        create_input_df(spark, "team_games", stored_rows),
        create_input_df(spark, "team_games", incoming_rows),
    )
    assert values(filled_df, "team", "team_name") == [("ELK", None), ("OWL", "OWL")]


def test_fill_club_names_handles_key_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(fact_operators, "_KEY_HASH", "bigint(length(team)) AS key_hash")
    stored_rows = [
        make_fact("http://s/1", "OWL"),
        make_fact("http://s/1", "ELK"),
        make_fact("http://s/1", "ELK", loaded=1, team_name="X"),
    ]
    keys = [
        ("http://s/1", "ELK"),
        ("http://s/2", "ELK"),
        ("http://s/2", "OWL"),
        ("http://t/2", "OWL"),
    ]
    incoming_rows = [
        make_fact(*key, home_team="OWL", away_team="ELK", team_name=None)
        for key in keys
    ]
    filled_df = fill_club_names(
        create_input_df(spark, "team_games", stored_rows),
        create_input_df(spark, "team_games", incoming_rows),
    )
    assert [
        name for *_, name in values(filled_df, "game_url", "team", "team_name")
    ] == ["X", None, "OWL", None]

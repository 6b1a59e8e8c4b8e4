"""Tests for jobs that use database-backed ledger, averages and fact tables."""

from datetime import date

import pytest

from scorelake.plans import serving
from scorelake.plans.sql import load_query_sql
from scorelake.schema import AVERAGES
from scorelake.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    create_input_df,
    read_table,
    run_sql,
    values,
    write_inputs,
)


def create_lake_with_ledger(spark, folder, output_dir, *entries, **inputs):
    lake = Lake(spark, write_inputs(folder, **inputs), output_dir)
    lake.database("game_urls", None, None).database.execute(
        "CREATE TABLE game_urls (game_url VARCHAR(200), scraped_status INT, note VARCHAR(9))",
        *(f"INSERT INTO game_urls VALUES {entry!r}" for entry in entries),
    )
    return lake


def read_ledger_rows(lake):
    return values(
        lake.database("game_urls", None, None).read(),
        "GAME_URL",
        "SCRAPED_STATUS",
        "NOTE",
    )


def test_scoring_matches_team_names_with_whitespace_or_asterisk_on_preferred_key(
    spark, tiny_dir, tmp_path, out
):
    team_names = [
        "\N{NO-BREAK SPACE}Owls",
        "Owls",
        "Elks*",
        "Emus\t*",
        "owls",
        "Rooks**",
        "Unwanted",
    ]
    snapshot = [
        dict.fromkeys(AVERAGES, str(i)) | dict(row_id=i, team_name=name)
        for i, name in enumerate(team_names)
    ]
    base_game = dict(site="s", game_date=date(2025, 4, 1), game_seq=1)
    slate = [
        base_game | dict(visitor="Owls", home=home)
        for home in ("Elks", "Emus", "Rooks", "ELKS")
    ]
    model_store = read_table(tiny_dir, "model_store")
    lake = Lake(
        spark,
        write_inputs(
            tmp_path, team_average=snapshot, slate_games=slate, model_store=model_store
        ),
        out,
    )
    table = lake.database("team_average", None, None)
    table.replace(
        create_input_df(spark, "team_average", snapshot).selectExpr(
            "* EXCEPT (team_name)", "team_name Tm", "'' Team"
        )
    )

    for _ in range(2):
        serving.score_slate(spark, lake.input_dir, out, url=table.database.url)
    assert_same_rows(
        lake.read("slate_predictions").drop("stage"),
        run_sql(tmp_path, load_query_sql("score_matchups")),
    )
    assert values(lake.read("slate_skipped_games"), "team_name") == ["ELKS", "Rooks"]
    assert values(
        serving._read_slate_averages(lake.read("slate_games"), table), "row_id"
    ) == [0, 1, 2, 3]

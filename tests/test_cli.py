from datetime import date

from scorelake import cli
from tests.support import make_fact, values, write_inputs


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in (*cli.get_batch_commands(), *cli.STREAMS))


def test_batch_command_saves_result(spark, tmp_path, out):
    input_dir = write_inputs(
        tmp_path,
        team_games=[
            make_fact("u1", "OWL", day=1, fga=80),
            make_fact("u2", "OWL", day=2, fga=90),
        ],
    )
    cli.main(
        [
            "team_season_averages",
            "--input-dir",
            input_dir,
            "--as-of",
            "2025-01-02",
            "--save",
            out,
        ]
    )
    assert values(spark.read.parquet(out), "games", "fga") == [(1, 80.0)]

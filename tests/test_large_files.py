"""Test that split file reads match single-task reads. All data is synthetic, and some is deliberately malformed."""

import os
import random

import pytest
from scorelake.sources import large_files
from scorelake.sources.large_files import read_csv_files
from tests.support import setting, values

FIELDS = [
    "Owls",
    '"a,b"',
    '"two\nlines"',
    '"x""\r\n\n""y,"',
    '5" tall',
    '""',
    "N/A",
    "青鷺",
    '"' + "long,\n" * 60 + '"',
]


@pytest.fixture
def small_splits(spark):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        yield


def generate_edge_case_csv(header, seed, num_rows):
    rng = random.Random(seed)
    lines = [
        ",".join([f"u{i}", *rng.choices(FIELDS, k=rng.choice([2, 2, 2, 1]))])
        for i in range(num_rows)
    ]
    lines[40:40] = ["", header]
    return (
        "\N{BOM}\n"
        + "".join(line + rng.choice(["\n", "\r\n"]) for line in [header, *lines])
        + "last,Owls,OWL"
    )


def test_unclosed_quote_exceeding_max_record_size_raises(
    spark, tmp_path, small_splits, monkeypatch
):
    (tmp_path / "games.csv").write_text('Game URL,Team\nu1,"OWL\n' + "u2,OWL\n" * 500)
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 2000)
    with pytest.raises(Exception, match=r"after byte 0 of .*games\.csv is not closed"):
        read_csv_files(spark, str(tmp_path))

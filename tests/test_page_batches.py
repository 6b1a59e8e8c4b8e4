"""Test that Python workers receive pages in batches of a few megabytes, regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorelake.cli import get_batch_commands
from scorelake.functions.html_readers import PageReader
from scorelake.operators.table_functions import register_table_functions
from tests.markup import (
    cells,
    commented_table,
    line,
    schedule_page,
    simple_box_page,
    team_table,
)
from tests.support import (
    assert_same_rows,
    make_fetch,
    records,
    setting,
    values,
    write_parquet,
    write_inputs,
)

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_COUNT = 40
PADDING = f"<p>{'x' * (1 << 20)}</p>"
LAST_FIVE_HEADERS = {f"last{i}": f"L{i}" for i in range(5)}
PER_GAME_TABLE = team_table(
    "per_game-team",
    dict(ranker="Rk", team="Team", fga="FGA"),
    cells(team="Owls", fga=80),
)
ADVANCED_TABLE = team_table(
    "advanced-team",
    dict(ranker="Rk", team="Team", efg="eFG%", opp_efg="eFG%", **LAST_FIVE_HEADERS),
    cells(team="Owls", efg=".540", opp_efg=".510", **LAST_FIVE_HEADERS),
)
PAGE_BODIES = {
    "box_fetches": simple_box_page(OWL=7)
    + commented_table("line_score", line("OWL", 1, 2, 3, 1, 7)),
    "schedule_pages": schedule_page(("Wed, Mar 5, 2025", "Owls", "Rooks")),
    "season_pages": PER_GAME_TABLE + ADVANCED_TABLE,
}


@pytest.fixture(autouse=True)
def readers_refuse_large_batches(spark, monkeypatch):
    """Make readers fail on multi-page batches over 8 MB, using one partition and Spark's default batch limit."""
    original_udf = PageReader.udf

    def make_size_checked_udf(reader):
        udf = original_udf(reader)
        read_batch = udf.func

        def read_with_size_check(pages: pa.Array) -> pa.Array:
            if len(pages) > 1 and pages.nbytes > 8 << 20:
                raise MemoryError(f"{len(pages)} pages came at once")
            return read_batch(pages)

        return F.arrow_udf(read_with_size_check, udf.returnType)

    monkeypatch.setattr(PageReader, "udf", make_size_checked_udf)
    monkeypatch.setattr(
        "scorelake.operators.pages.spread", lambda pages_df, *keys: pages_df.coalesce(1)
    )
    with setting(spark, BATCH_BYTES_CONFIG_KEY, "64m"):
        yield


def make_padded_fetches(html):
    return [
        make_fetch(i, f"https://a.example/{i}/NBA_2025.html", PADDING + html)
        for i in range(PAGE_COUNT)
    ]


def test_table_functions_handle_page_larger_than_batch_limit(spark, tmp_path):
    rows = [
        make_fetch(-1, "large", PADDING * 9 + simple_box_page(OWL=9)),
        *make_padded_fetches(simple_box_page(OWL=7)),
    ]
    write_parquet(tmp_path / "pages.parquet", "box_fetches", rows)
    register_table_functions(spark)
    pages_df = spark.read.parquet(str(tmp_path / "pages.parquet"))
    result_df = spark.sql(
        "SELECT pts FROM {pages}, LATERAL box_score_rows(html)", pages=pages_df
    )
    assert values(result_df, "pts") == [7] * PAGE_COUNT + [9]


def test_lower_session_batch_limit_is_preserved(spark):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "1m")
    register_table_functions(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"


@pytest.mark.parametrize(
    ("query", "log"),
    [
        ("extract_schedule", "schedule_pages"),
        ("footer_totals", "box_fetches"),
        ("commented_html", "box_fetches"),
    ],
)
def test_padded_and_unpadded_pages_produce_same_rows(spark, tmp_path, query, log):
    padded_pages = make_padded_fetches(PAGE_BODIES[log])
    unpadded_pages = [page | {"html": PAGE_BODIES[log]} for page in padded_pages]
    game_url_rows = [
        dict(game_url=page["url"], scraped_status=0) for page in padded_pages
    ]
    actual, expected = (
        records(
            get_batch_commands()[query](
                spark,
                write_inputs(tmp_path / name, game_urls=game_url_rows, **{log: pages}),
            )
        )
        for name, pages in (("long", padded_pages), ("short", unpadded_pages))
    )
    assert len(expected) >= PAGE_COUNT
    assert_same_rows(actual, expected)

"""Streaming ingestion of facts from box-score pages and game files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorelake.operators import box_scores, fetches, game_files
from scorelake.operators.rows import one_per_key
from scorelake.runtime import run_concurrently, materialize
from scorelake.schema import FACT_COLUMNS, FACT_KEY
from scorelake.sources.lake import Lake
from scorelake.sources.large_files import read_csv_files
from scorelake.streaming.batches import BatchTable
from scorelake.streaming.runner import improvements, start

# All facts of a URL are nested in one row, so a late-arriving earlier fetch replaces them atomically.
GAMES = BatchTable("ingested_games", fetches.earliest)
QUARANTINED_PAGES = BatchTable("ingest_quarantine")
RECORDS = BatchTable(
    "loaded_records", partial(one_per_key, keys=FACT_KEY, order=game_files.RECORD_ORDER)
)
QUARANTINED_RECORDS = BatchTable("load_quarantine")


def start_page_ingest(
    box_fetches: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Parse incoming box-score pages into ``ingested_games``, and write invalid pages to ``ingest_quarantine``.

    The earliest accepted fetch of each URL is kept regardless of arrival order; later fetches are not stored. Pages
    are parsed in the tasks that read them, and only the bodies of invalid pages are passed downstream.
    """
    validated_df = box_scores.validate_pages(fetches.filter_accepted(box_fetches))
    games_schema = validated_df.drop("html").schema
    GAMES.create(lake, games_schema)
    QUARANTINED_PAGES.create(lake, box_scores.broken_pages(validated_df).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            lake.spark,
            partial(GAMES.write, lake, batch_df.select(*games_schema.names), batch_id),
            partial(
                QUARANTINED_PAGES.write,
                lake,
                box_scores.broken_pages(batch_df),
                batch_id,
            ),
        )

    earliest_df = improvements(validated_df, ["url"], fetches.FETCH_ORDER, keep="first")
    return start(earliest_df, write_batch, lake, "page_ingest", every, "update")


def read_ingested_facts(lake: Lake) -> DataFrame:
    """Return the fact rows written so far by ``start_page_ingest``, one per game and team."""
    return box_scores.explode_fact_rows(GAMES.read(lake))


def start_file_load(
    files: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming game files into ``loaded_records``, and write invalid records to ``load_quarantine``.

    The record from the most recently modified file is kept regardless of arrival order. If the stream has no
    ``content`` column, each file is read from its ``path`` by parallel tasks, which supports files of any size.
    """
    read_by_path = "content" not in files.columns
    parsed_df = game_files.read_records(
        read_csv_files(lake.spark, []) if read_by_path else files
    )
    RECORDS.create(lake, game_files.good_records(parsed_df).schema)
    QUARANTINED_RECORDS.create(lake, game_files.bad_records(parsed_df).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if read_by_path:
            paths = [row.path for row in batch_df.collect()]
            batch_df = materialize(
                game_files.read_records(read_csv_files(lake.spark, paths))
            )
        run_concurrently(
            lake.spark,
            partial(RECORDS.write, lake, game_files.good_records(batch_df), batch_id),
            partial(
                QUARANTINED_RECORDS.write,
                lake,
                game_files.bad_records(batch_df),
                batch_id,
            ),
        )

    return start(
        files if read_by_path else parsed_df, write_batch, lake, "file_load", every
    )


def loaded_records(lake: Lake) -> DataFrame:
    """Return the latest record per game and team written by ``start_file_load``, with its source path."""
    return RECORDS.read(lake).select(*FACT_COLUMNS, "path")

"""Compaction of the tables written by long-running streams, to keep reads fast."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.runtime import create_small_df
from scorelake.sources.lake import Lake
from scorelake.streaming import averages, crawl, ingest, scoring

STREAM_TABLES = (
    ingest.GAMES,
    ingest.QUARANTINED_PAGES,
    ingest.RECORDS,
    ingest.QUARANTINED_RECORDS,
    averages.VERSIONS,
    averages.CLUBS,
    scoring.SCORES,
    scoring.OUTBOX,
    crawl.REQUEST_RATE,
    crawl.PROGRESS,
)


def compact_stream_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact each streaming table in ``output_dir`` to its current rows and return the row count per table.

    Safe to run while streams and readers are active. Subsequent reads use ``<table>_compacted`` plus the batches after
    ``through_batch``, so the caller can then expire batches 0 to ``through_batch`` inclusive and older compactions.
    """
    lake = Lake(spark, input_dir, output_dir)
    summaries = []
    for table in STREAM_TABLES:
        if batches := table.batches(lake):
            summaries.append(
                {
                    "table": table.name,
                    "through_batch": max(batches),
                    "rows": table.compact(lake).count(),
                }
            )
    return create_small_df(
        spark, summaries, "table string, through_batch bigint, rows bigint"
    )

"""Streaming jobs that monitor a crawl as its fetch results arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelake.functions.urls import extract_origin
from scorelake.operators import fetches, ledger
from scorelake.sources.lake import Lake
from scorelake.streaming.batches import BatchTable, summed
from scorelake.streaming.runner import start

REQUEST_RATE = BatchTable("request_rate", summed("site", "minute_start"))
PROGRESS = BatchTable("backfill_progress", summed("site"))

_WATCHED_URLS = BatchTable("watched_urls")
_PROGRESS_COUNTS = ("urls", "done_before", "fetched", "failed", "waiting")


def start_request_rate(
    fetch_log: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Count requests per site and minute, and write the counts to ``request_rate``.

    Each batch writes partial counts that are summed on read, so the query is stateless and never drops late data.
    """
    requests_df = fetch_log.select("url", "status", "fetched_at")
    REQUEST_RATE.create(lake, fetches.count_requests_per_minute(requests_df).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        REQUEST_RATE.write(lake, fetches.count_requests_per_minute(batch_df), batch_id)

    return start(requests_df, write_batch, lake, "request_rate", every)


def request_rate(
    lake: Lake, rate_limit: int = fetches.REQUESTS_PER_MINUTE
) -> DataFrame:
    """Return the counts written by ``start_request_rate``, flagging minutes that exceed ``rate_limit``."""
    return REQUEST_RATE.read(lake).withColumn(
        "over_limit", F.col("requests") > rate_limit
    )


def start_backfill_progress(
    box_fetches: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain per-site counts of done, failed and waiting ledger URLs in ``backfill_progress``.

    Each start adds new ledger URLs to the watched set. A waiting URL counts as failed once it exhausts its attempts,
    and as fetched once any fetch is accepted. Each batch writes these transitions as deltas that are summed on read.
    """
    watched_df = _read_ledger_stream(lake)
    accepted_expr = fetches.is_accepted()
    terminal_df = box_fetches.filter(
        f"{accepted_expr} OR attempt >= {fetches.ATTEMPT_LIMIT}"
    )
    events_df = terminal_df.selectExpr(
        "url", f"explode(array(false, {accepted_expr})) AS has_page"
    ).dropDuplicates()
    transitions_df = events_df.join(watched_df.filter("pending"), "url")
    deltas_df = _counts(
        watched_df, urls="1", done_before="NOT pending", waiting="pending"
    ).union(
        _counts(
            transitions_df,
            fetched="has_page",
            failed="if(has_page, -1, 1)",
            waiting="if(has_page, 0, -1)",
        )
    )
    PROGRESS.create(lake, deltas_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        PROGRESS.write(lake, PROGRESS.resolve(batch_df), batch_id)

    return start(deltas_df, write_batch, lake, "backfill_progress", every)


def _read_ledger_stream(lake: Lake) -> DataFrame:
    """Return a stream with one row per ledger ``url`` and whether it was ``pending`` when first seen."""
    urls = ledger.ledger_state(lake.read("game_urls"))
    urls = urls.selectExpr(
        "game_url AS url", f"scraped_status = {ledger.PENDING} AS pending"
    )
    _WATCHED_URLS.create(lake, urls.schema)
    # The stream also reads files left by an interrupted write, so their URLs must count as already watched.
    watched_df = lake.spark.read.schema(urls.schema).parquet(
        lake.path(_WATCHED_URLS.name), recursiveFileLookup=True
    )
    _WATCHED_URLS.write(
        lake, urls.join(watched_df, "url", "anti"), max(_WATCHED_URLS.batches(lake)) + 1
    )
    return lake.spark.readStream.schema(urls.schema).parquet(
        lake.path(_WATCHED_URLS.name), recursiveFileLookup=True
    )


def _counts(df: DataFrame, **deltas: str) -> DataFrame:
    count_exprs = (
        f"bigint({deltas.get(name, 0)}) AS {name}" for name in _PROGRESS_COUNTS
    )
    return df.selectExpr(f"{extract_origin('url')} AS site", *count_exprs)


def backfill_progress(lake: Lake) -> DataFrame:
    """Return the counts written so far by ``start_backfill_progress``."""
    return PROGRESS.read(lake)

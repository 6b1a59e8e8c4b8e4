"""Fetch log transformations: classify responses and deduplicate fetches by URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.urls import extract_origin
from scorelake.operators.rows import one_per_key, apply_bloom_filter
from scorelake.runtime import fits_broadcast

# Maximum attempts per URL in one crawl pass, and the per-site rate limit.
ATTEMPT_LIMIT = 3
REQUESTS_PER_MINUTE = 19

IS_OK = "(status <=> 200)"
IS_THROTTLED = "(status <=> 403 OR status <=> 429)"
RESPONSE_OUTCOME = f"CASE WHEN {IS_OK} THEN 'ok' WHEN {IS_THROTTLED} THEN 'throttled' ELSE 'failed' END"
FETCH_ORDER = ("fetched_at", "fetch_id")


def filter_successful(fetches: DataFrame) -> DataFrame:
    """Return all HTTP 200 fetches, including repeated fetches of the same URL."""
    return fetches.filter(IS_OK)


def throttled(fetches: DataFrame) -> DataFrame:
    """Return rate-limited requests (HTTP 403 or 429) without their response bodies."""
    return fetches.filter(IS_THROTTLED).drop("html")


def get_recent_pages(fetches: DataFrame) -> DataFrame:
    """Return a superset of each URL's latest successful fetch: ``url``, ``fetched_at``, ``fetch_id`` and ``html``.

    For large logs, a first pass without response bodies finds the latest fetches, so few older copies are parsed.
    """
    pages = filter_successful(fetches).select("url", *FETCH_ORDER, "html")
    return (
        pages
        if fits_broadcast(fetches)
        else apply_bloom_filter(pages, newest(pages), "fetch_id")
    )


def newest(parsed: DataFrame) -> DataFrame:
    """Return the latest row per URL, for mutable pages. Parse first: ``html`` is dropped to avoid shuffling it."""
    return one_per_key(parsed.drop("html"), ["url"], FETCH_ORDER)


def filter_accepted(fetches: DataFrame, max_attempts: int = ATTEMPT_LIMIT) -> DataFrame:
    """Return ``url``, ``fetched_at``, ``fetch_id`` and ``html`` for successful fetches within ``max_attempts``."""
    return fetches.filter(is_accepted(max_attempts)).select("url", *FETCH_ORDER, "html")


def earliest(parsed: DataFrame) -> DataFrame:
    """Return the earliest row per URL, for immutable pages. Parse first: ``html`` is dropped to avoid shuffling it."""
    return one_per_key(parsed.drop("html"), ["url"], FETCH_ORDER, keep="first")


def resolve_attempts(
    fetches: DataFrame, max_attempts: int = ATTEMPT_LIMIT
) -> DataFrame:
    """Return each URL's outcome, earliest accepted fetch (see ``filter_accepted``) and request count.

    The outcome is ``ok`` if a fetch was accepted, ``failed`` once attempts are exhausted, and ``open`` otherwise.
    """
    per_url_df = fetches.groupBy("url").agg(
        F.expr(
            f"min(struct(fetched_at, fetch_id, attempt)) FILTER (WHERE {is_accepted(max_attempts)}) AS page"
        ),
        F.expr("max(attempt) AS attempts"),
        F.expr("count(*) AS requests"),
    )
    outcome_expr = f"CASE WHEN page IS NOT NULL THEN 'ok' WHEN attempts >= {max_attempts} THEN 'failed' ELSE 'open' END"
    return per_url_df.selectExpr(
        "url", f"{outcome_expr} AS outcome", "page.fetch_id", "page.attempt", "requests"
    )


def is_accepted(max_attempts: int = ATTEMPT_LIMIT) -> str:
    return f"{IS_OK} AND attempt <= {max_attempts}"


def classify_responses(fetches: DataFrame, *by: str) -> DataFrame:
    """Count requests, distinct URLs and network errors, grouped by the ``by`` columns, site and outcome."""
    per_url_df = fetches.groupBy(
        *by, "url", F.expr(f"{RESPONSE_OUTCOME} AS outcome")
    ).agg(
        F.expr("count(*) AS requests"),
        F.expr("count_if(status IS NULL) AS network_errors"),
    )
    return per_url_df.groupBy(
        *by, F.expr(f"{extract_origin('url')} AS site"), "outcome"
    ).agg(
        F.expr("sum(requests) AS requests"),
        F.expr("count(*) AS urls"),
        F.expr("sum(network_errors) AS network_errors"),
    )


def get_fetch_states(fetches: DataFrame) -> DataFrame:
    """Return each URL's state and request count.

    The state is ``stored`` if any fetch succeeded. Otherwise the latest fetch determines whether it is ``absent``,
    ``throttled`` or ``failed``.
    """
    per_url_df = fetches.groupBy("url").agg(
        F.expr(f"bool_or({IS_OK}) AS stored"),
        F.expr(f"max_by(status, struct({', '.join(FETCH_ORDER)})) AS status"),
        F.expr("count(*) AS requests"),
    )
    state_expr = f"CASE WHEN stored THEN 'stored' WHEN status = 404 THEN 'absent' ELSE {RESPONSE_OUTCOME} END"
    return per_url_df.selectExpr("url", f"{state_expr} AS state", "requests")


def count_requests_per_minute(fetches: DataFrame) -> DataFrame:
    """Count total, throttled and failed requests per site in one-minute tumbling windows."""
    per_minute_df = fetches.groupBy(
        F.expr(f"{extract_origin('url')} AS site"), F.window("fetched_at", "1 minute")
    ).agg(
        F.expr("count(*) AS requests"),
        F.expr(f"count_if({IS_THROTTLED}) AS throttled"),
        F.expr(f"count_if({RESPONSE_OUTCOME} = 'failed') AS failed"),
    )
    return per_minute_df.selectExpr(
        "site", "window.start AS minute_start", "requests", "throttled", "failed"
    )


def find_most_retried_urls(fetches: DataFrame, min_fraction: float = 0.02) -> DataFrame:
    """Return the URLs that each account for at least ``min_fraction`` of all failed requests.

    A frequent-items sketch yields at most ``2 / min_fraction`` candidates, with no false negatives. A second scan
    counts the candidates exactly, so the long tail of URLs is never shuffled.
    """
    failures_df = fetches.filter(f"NOT {IS_OK}").select("url")
    candidates = failures_df.freqItems(["url"], min_fraction / 2).first()[0]
    candidate_url = F.when(F.col("url").isin(candidates), F.col("url"))
    counts_df = failures_df.groupBy(candidate_url.alias("url")).agg(
        F.expr("count(*) AS failures")
    )
    summary_df = counts_df.selectExpr(
        "collect_list(struct(url, failures)) AS urls", "sum(failures) AS all_failures"
    )
    return summary_df.selectExpr("inline(urls)", "all_failures").filter(
        f"url IS NOT NULL AND failures >= {min_fraction} * all_failures"
    )

"""The ledger that tracks each game URL's scrape status: pending, done or failed.

The ledger is an append-only log. An entry either registers a URL with a status, or is a status update that records
a scrape outcome and its ``run_id``. ``ledger_state`` aggregates the log into the current state of each URL.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.expressions import literal
from scorelake.functions.text import strip_text
from scorelake.functions.urls import is_web_url, extract_origin
from scorelake.operators.rows import lookup_join, semi_join
from scorelake.runtime import spread

# Values of ``scraped_status``, and the number of URLs per crawler batch.
PENDING, DONE, FAILED = 0, 1, 2
BATCH_SIZE = 10
FETCH_FAILED = "fetch_failed"
REFUSED = "refused"
# Fallback for a URL with no status updates: pending if any entry is pending, otherwise the highest status.
LISTED_STATUS = (
    f"if(bool_or(scraped_status = {PENDING}), {PENDING}, max(scraped_status))"
)

STATUS_UPDATE_COLUMNS = {"error": "string", "team_rows": "int", "run_id": "string"}
_REJECTION_REASONS = ("known", "repeated", "invalid")


def to_ledger_entries(df: DataFrame) -> DataFrame:
    """Conform rows with ``game_url`` and ``scraped_status`` to the ledger schema, adding missing columns as nulls."""
    update_cols = [
        name if name in df.columns else f"{dtype}(NULL) AS {name}"
        for name, dtype in STATUS_UPDATE_COLUMNS.items()
    ]
    return df.selectExpr("game_url", "scraped_status", *update_cols)


def build_pending_entries(urls: DataFrame) -> DataFrame:
    """Build a pending ledger entry for each ``game_url``."""
    return to_ledger_entries(
        urls.selectExpr("game_url", f"{PENDING} AS scraped_status")
    )


def mark_done(outcomes: DataFrame, run_id: str) -> DataFrame:
    """Build status updates marking each ``game_url`` as done with its ``team_rows``, or failed with its ``error``."""
    status_expr = f"if(error IS NULL, {DONE}, {FAILED}) AS scraped_status"
    return outcomes.selectExpr(
        "game_url", status_expr, "error", "team_rows", f"{literal(run_id)} AS run_id"
    )


def requeue_failed_fetches(
    ledger: DataFrame, fetched_df: DataFrame, run_id: str
) -> DataFrame:
    """Build status updates that reset URLs in ``fetched_df`` to pending if their current error is ``FETCH_FAILED``."""
    failed_df = semi_join(
        ledger_state(ledger).filter(F.col("error") == FETCH_FAILED),
        fetched_df,
        ["game_url"],
    )
    return build_pending_entries(failed_df).withColumn("run_id", F.lit(run_id))


def ledger_state(ledger: DataFrame, run_id: str | None = "") -> DataFrame:
    """Return each URL's status, error and number of team rows written by ``run_id`` (by any run if None).

    Status updates take precedence: a scraped page's result first, then a requeue, then a failed fetch. A URL with
    no status updates falls back to ``LISTED_STATUS``.
    """
    priority_expr = f"""CASE WHEN error = '{FETCH_FAILED}' THEN 0 WHEN scraped_status = {PENDING} THEN 1
        WHEN scraped_status = {FAILED} THEN 2 ELSE 3 END"""
    top_update_expr = f"(max(struct({priority_expr}, scraped_status, error)) FILTER (WHERE run_id IS NOT NULL))"
    run_filter = (
        "run_id IS NOT NULL" if run_id is None else f"run_id = {literal(run_id)}"
    )
    grouped = to_ledger_entries(ledger).groupBy("game_url")
    return grouped.agg(
        F.expr(
            f"coalesce({top_update_expr}.scraped_status, {LISTED_STATUS}) AS scraped_status"
        ),
        F.expr(f"{top_update_expr}.error AS error"),
        F.expr(f"coalesce(max(team_rows) FILTER (WHERE {run_filter}), 0) AS team_rows"),
    )


def get_pending_urls(ledger: DataFrame) -> DataFrame:
    """Return the distinct ``game_url`` values that are waiting to be scraped."""
    return ledger_state(ledger).filter(f"scraped_status = {PENDING}").select("game_url")


def find_new_urls(ledger: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the distinct non-null ``game_url`` values in ``urls`` that are not in the ledger."""
    existing_df = ledger.select("game_url").distinct()
    return (
        urls.select("game_url")
        .dropna()
        .distinct()
        .join(existing_df, "game_url", "anti")
    )


def get_next_batch(ledger: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return each site's first ``batch_size`` pending URLs in URL order, with the site's total pending count.

    Spark applies the limit within each task before the shuffle, so a large site does not cause partition skew.
    """
    pending_df = get_pending_urls(ledger).selectExpr(
        f"{extract_origin('game_url')} AS site", "game_url"
    )
    position = F.row_number().over(Window.partitionBy("site").orderBy("game_url"))
    batch_df = pending_df.withColumn("position", position).filter(
        F.col("position") <= batch_size
    )
    totals_df = pending_df.groupBy(F.col("site").alias("counted_site")).agg(
        F.expr("count(*) AS pending")
    )
    return batch_df.join(totals_df, F.expr("site <=> counted_site")).select(
        "site", "position", "game_url", "pending"
    )


def parse_url_lists(files: DataFrame) -> DataFrame:
    """Parse list files into one row per non-blank line: ``path``, 1-based ``line_no`` and stripped ``game_url``."""
    lines_expr = rf"array_remove(transform(split(content, '[\r\n]'), line -> {strip_text('line')}), '')"
    exploded_df = spread(files, "path").selectExpr(
        "path", f"posexplode({lines_expr}) AS (place, game_url)"
    )
    return exploded_df.selectExpr("path", "place + 1 AS line_no", "game_url")


def enqueue_urls(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each line's ``outcome`` as ``invalid``, ``known`` (in the ledger), ``repeated`` or ``inserted``.

    If a new URL appears on several lines, only the first by path and line number is inserted.
    """
    occurrences_df = lines.selectExpr(
        "game_url", "struct(path, line_no) AS line"
    ).unionByName(ledger.select("game_url"), allowMissingColumns=True)
    per_url_df = occurrences_df.groupBy("game_url").agg(
        F.expr("min(line) AS first"), F.expr("bool_or(line IS NULL) AS known")
    )
    outcome_expr = f"""CASE WHEN NOT {is_web_url("game_url")} THEN 'invalid' WHEN first IS NULL THEN 'known'
        WHEN first = struct(path, line_no) THEN 'inserted' ELSE 'repeated' END"""
    joined_df = lookup_join(
        lines, per_url_df.filter("NOT known").drop("known"), ["game_url"], "left"
    )
    return joined_df.selectExpr(
        "path", "line_no", "game_url", f"{outcome_expr} AS outcome"
    )


def mark_refused(outcomes: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Change ``inserted`` outcomes to ``refused`` for URLs in ``rejected_df`` and attach their ``error``."""
    # Join only the single inserted line per URL to avoid hot keys.
    inserts_df = outcomes.filter("outcome = 'inserted'").join(
        rejected_df.select("game_url", "error"), "game_url", "left"
    )
    updated_df = inserts_df.withColumn(
        "outcome", F.expr(f"if(error IS NULL, outcome, '{REFUSED}')")
    )
    return outcomes.filter("outcome <> 'inserted'").unionByName(
        updated_df, allowMissingColumns=True
    )


def summarize_load(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count loaded, inserted and failed lines (in total and by reason) per list file, including empty files."""
    lines = outcomes.unionByName(files.select("path"), allowMissingColumns=True)
    return lines.groupBy("path").agg(
        F.expr("count(outcome) AS loaded"),
        F.expr("count_if(outcome = 'inserted') AS inserted"),
        F.expr("count_if(outcome <> 'inserted') AS failed"),
        *(
            F.expr(f"count_if(outcome = '{reason}') AS {reason}")
            for reason in _REJECTION_REASONS
        ),
        F.expr(
            "min(line_no) FILTER (WHERE outcome <> 'inserted') AS first_failed_line"
        ),
    )


def audit_ledger(ledger: DataFrame, facts: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile the ledger, the fact table and the game file records, returning the URLs with discrepancies."""
    teams_df = facts.selectExpr("game_url", "team", "true AS loaded").union(
        records.selectExpr("game_url", "team", "false AS loaded")
    )
    teams_df = teams_df.groupBy("game_url", "team").agg(
        F.expr("bool_or(loaded) AS in_facts"), F.expr("bool_or(NOT loaded) AS in_files")
    )
    statuses_df = ledger_state(ledger).select("game_url", "scraped_status")
    state_expr = f"""CASE WHEN max(scraped_status) IS NULL THEN 'absent'
        WHEN max(scraped_status) = {PENDING} THEN 'pending' ELSE 'done' END"""
    per_url = teams_df.unionByName(statuses_df, allowMissingColumns=True).groupBy(
        "game_url"
    )
    per_url = per_url.agg(
        F.expr(f"{state_expr} AS ledger_state"),
        F.expr("int(count_if(in_facts)) AS fact_teams"),
        F.expr("int(count_if(in_files)) AS file_teams"),
    )
    finding_expr = """CASE WHEN ledger_state = 'absent' THEN 'not_in_ledger'
        WHEN ledger_state = 'done' AND fact_teams = 0 AND file_teams = 0 THEN 'done_without_rows'
        WHEN ledger_state = 'pending' AND (fact_teams > 0 OR file_teams > 0) THEN 'pending_with_rows'
        WHEN file_teams > fact_teams THEN 'not_loaded' END"""
    findings_df = per_url.selectExpr(
        "game_url",
        f"{finding_expr} AS finding",
        "ledger_state",
        "fact_teams",
        "file_teams",
    )
    return findings_df.filter("finding IS NOT NULL")

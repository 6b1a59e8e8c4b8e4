"""Parallel earliest-deadline-first scheduling of unit-time jobs by bisecting the time axis (Dekel and Sahni 1983).

The bottom-up pass sets bit ``level`` of ``fits`` if a job would be scheduled within the span of ``2 ** level`` slots
containing its release time, assuming no backlog from earlier spans. The top-down pass assigns the first half of each
span to the earliest-deadline jobs that are backlogged or fit there. The result matches sequential scheduling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.frames import ScratchSpace

# Number of bisection levels between shuffles. Affects only the query plan, not the result.
_LEVELS_PER_TIER = 7


def schedule_earliest_deadline_first(
    jobs: DataFrame, n_slots: int, scratch: ScratchSpace
) -> DataFrame:
    """Add a ``slot`` column to ``jobs``, assuming all can be scheduled at or after ``release`` and before ``deadline``.

    Deadlines must not exceed ``n_slots``. Ties on deadline are broken by ascending ``stream``.
    """
    initial_jobs = jobs.selectExpr("*", "1L AS n_jobs", "0L AS fits", "0 AS tier")
    return _assign_slots(initial_jobs, 0, n_slots.bit_length(), scratch).select(
        *jobs.columns, "slot"
    )


def _assign_slots(
    jobs: DataFrame, start_level: int, n_levels: int, scratch: ScratchSpace
) -> DataFrame:
    """Set each job's ``slot`` to the start of the span of ``2 ** start_level`` slots in which it is scheduled."""
    end_level = min(start_level + _LEVELS_PER_TIER, n_levels)
    jobs = jobs.withColumn("span", F.shiftright("release", end_level)).repartition(
        "span"
    )
    if start_level == 0:
        jobs = jobs.withColumn(
            "fits", F.expr(f"bigint({_within_capacity_sql('true', 'release', 0)})")
        )
    for level in range(start_level, end_level):
        fits_bit = f"getbit(fits, {level})"
        # A job is eligible for the second half of a span if it overflowed the first half or fits in the second.
        eligible = f"{fits_bit} = getbit(release, {level})"
        scheduled = _within_capacity_sql(
            eligible, f"shiftright(release, {level + 1})", level
        )
        jobs = jobs.withColumn(
            "fits",
            F.expr(
                f"fits + if({eligible}, bigint({scheduled}), {fits_bit}) * {2 << level}"
            ),
        )
    if end_level == n_levels:
        jobs = jobs.withColumn("slot", F.lit(0).cast("long"))
    else:
        jobs = _assign_spans(scratch.stage(jobs), end_level, n_levels, scratch)
    for level in reversed(range(start_level, end_level)):
        eligible = f"release < slot OR (release < slot + {1 << level} AND getbit(fits, {level}) = 1)"
        jobs = jobs.withColumn(
            "slot",
            F.expr(
                f"slot + if({_within_capacity_sql(eligible, 'slot', level)}, 0, {1 << level})"
            ),
        )
    return jobs


def _assign_spans(
    jobs: DataFrame, level: int, n_levels: int, scratch: ScratchSpace
) -> DataFrame:
    """Repartition ``jobs`` by the span in which they are scheduled.

    Jobs that are due within their release span are aggregated into one row per span for the next tier.
    """
    is_local = f"shiftright(deadline - 1, {level}) = span"
    span_start = f"shiftleft(span, {level})"
    local_jobs = jobs.filter(is_local)
    span_totals = local_jobs.groupBy("span").agg(
        F.expr("sum(n_jobs) AS n_jobs"), F.expr("max(deadline) AS deadline")
    )
    span_totals = span_totals.selectExpr(
        "*", f"{span_start} AS release", f"{1 << level}L AS fits", f"{level} AS tier"
    )
    next_tier_jobs = jobs.filter(f"NOT {is_local}").unionByName(
        span_totals, allowMissingColumns=True
    )
    cross_span_jobs = _assign_slots(next_tier_jobs, level, n_levels, scratch).filter(
        f"tier < {level}"
    )
    assigned_jobs = local_jobs.withColumn("slot", F.expr(span_start)).unionByName(
        cross_span_jobs
    )
    return assigned_jobs.withColumn("span", F.shiftright("slot", level)).repartition(
        "span"
    )


def _within_capacity_sql(eligible: str, group_key: str, level: int) -> str:
    """Build a SQL predicate for whether a job is among its group's ``2 ** level`` earliest-deadline eligible jobs."""
    window_spec = f"PARTITION BY span, {group_key} ORDER BY deadline, stream ROWS UNBOUNDED PRECEDING"
    return f"(({eligible}) AND sum(if({eligible}, n_jobs, 0)) OVER ({window_spec}) <= {1 << level})"

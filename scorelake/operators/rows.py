"""Deduplication and lookup joins that tolerate skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.expressions import quoted
from scorelake.runtime import fits_broadcast, materialize

# A salted join splits its most frequent keys into buckets. Any key beyond this limit has under 0.1% of the rows.
MAX_SALTED_KEYS = 1000
MAX_SALT_BUCKETS = 1000
MIN_SALT_BUCKET_ROWS = 100
# Bloom filter size in 64-bit words. The false positive rate stays below 10% for up to ten million ids.
_FILTER_WORDS = 1 << 20


def one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Literal["first", "last"] = "last",
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first or last row by ``order``, then the other columns (nulls first).

    Uses an aggregation, so each task shuffles at most one row per key. ``count_as`` names an optional column with
    each key's row count before deduplication.
    """
    sort_cols = [
        *order,
        *(name for name in rows.columns if name not in (*keys, *order)),
    ]
    agg_func = {"first": "min", "last": "max"}[keep]
    deduplicated = rows.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({', '.join(map(quoted, sort_cols))})) AS _picked"),
        F.expr("count(*) AS _rows"),
    )
    output_cols = [
        quoted(name) if name in keys else f"_picked.{quoted(name)}"
        for name in rows.columns
    ]
    return deduplicated.selectExpr(
        *output_cols, *([f"_rows AS {count_as}"] if count_as else [])
    )


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys are in ``lookup``. Call before aggregating: Spark will not push the join down."""
    return rows.join(lookup.select(*keys).distinct(), list(keys), "semi")


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str, how: Literal["semi", "anti"] = "semi"
) -> DataFrame:
    """Return the ``rows`` whose integer ``key`` is in ``lookup``, plus false positives, without shuffling ``rows``.

    Only a Bloom filter of at most ``_FILTER_WORDS`` rows is broadcast, regardless of the size of ``lookup``. ``anti``
    returns the exact complement, in which no row matches ``lookup``.
    """
    word_index = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(_FILTER_WORDS))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash(bigint({key}), {seed}))" for seed in range(3))
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def add_partition_offsets(
    rows: DataFrame, partition_col: str, row_number_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Offset per-partition row numbers into one consecutive, 1-based sequence for each ``within`` group.

    The window runs only over partition sizes, not over the rows themselves.
    """
    sizes = rows.groupBy(*within, partition_col).agg(
        F.count("*").alias("_rows"), F.max(row_number_col).alias("_last")
    )
    running_total = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy(partition_col)
    )
    offsets = sizes.select(
        *within, partition_col, (running_total - F.col("_last")).alias("_shift")
    )
    return (
        rows.join(offsets, [*within, partition_col])
        .withColumn(row_number_col, F.col(row_number_col) + F.col("_shift"))
        .drop("_shift")
    )


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[Column | str],
    row_number_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_number`` with a distributed sort, for ``within`` groups too large for a single task."""
    ordered = rows.orderBy(*within, *order)
    with_ids = ordered.withColumns(
        {
            "_task": F.spark_partition_id(),
            row_number_col: F.monotonically_increasing_id(),
        }
    )
    return add_partition_offsets(
        materialize(with_ids), "_task", row_number_col, within
    ).drop("_task")


def rank_distinct_keys(rows: DataFrame, key: str, rank_col: str) -> DataFrame:
    """Return each distinct ``key`` with its 1-based ascending rank in ``rank_col``."""
    return add_row_numbers(rows.select(key).distinct(), [key], rank_col)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
) -> DataFrame:
    """Join distinct ``rows`` to a ``lookup`` that has one row per key.

    If the lookup fits the session's broadcast threshold, broadcasting is left to Spark. Otherwise this is a shuffle
    join that salts skewed keys across several tasks and replicates only those keys' lookup rows.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(lookup, keys, how)
    skewed_keys = F.broadcast(_find_skewed_keys(rows, keys))
    num_buckets = F.coalesce("_slices", F.lit(1))
    # Null keys never match, so their rows can go to any salt bucket.
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    salt = F.pmod(
        F.hash(*map(quoted, rows.columns)),
        F.when(has_null_key, MAX_SALT_BUCKETS).otherwise(num_buckets),
    )
    salted = rows.join(skewed_keys, keys, "left").withColumn("_salt", salt)
    replicated = lookup.join(skewed_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_skewed_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return up to ``MAX_SALTED_KEYS`` skewed keys with their bucket counts. Deterministic, so both join sides agree."""
    counts = (
        rows.groupBy(*keys)
        .agg(F.expr("count(*) AS _rows"))
        .filter(f"_rows >= {2 * MIN_SALT_BUCKET_ROWS}")
    )
    skewed_keys = counts.orderBy(F.desc("_rows"), *keys).limit(MAX_SALTED_KEYS)
    return skewed_keys.selectExpr(
        *keys,
        f"int(least(_rows DIV {MIN_SALT_BUCKET_ROWS}, {MAX_SALT_BUCKETS})) AS _slices",
    )

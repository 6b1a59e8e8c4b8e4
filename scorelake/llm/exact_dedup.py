"""Exact deduplication with skew-safe aggregation, using only built-in Spark functions.

Duplicates are aggregated within each task, then within salted digest groups, and finally across a digest's salts.
Every step groups by the full text as well as the digest, so a hash collision never merges different texts, and no
step receives more than one row per task or per salt for a group.
"""

from collections.abc import Callable
from math import isqrt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.frames import (
    restore_input_columns,
    salted_join,
    stash_input_columns,
    get_shuffle_partitions,
    stage,
)
from scorelake.operators.rows import one_per_key


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def mark_exact_duplicates(
    docs: DataFrame,
    salts: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of the normalised text to every row of ``docs``.

    Texts are compared in full after lower-casing A-Z, with null treated as an empty string. The largest id in each
    group is kept. A null id counts towards its group and is ``kept`` only if the group has no non-null id. Repeated
    rows are counted individually and get the same result. Result columns replace input columns of the same name, and
    empty input gives empty output. ``salts`` defaults to about the square root of the number of shuffle partitions.
    """
    result_cols = {
        name: F.col(name) for name in ("keep_id", "group_size", "kept", "digest")
    }
    return restore_input_columns(
        _mark_duplicates(docs, salts, digest), docs, **result_cols
    )


def drop_exact_duplicates(docs: DataFrame, salts: int | None = None) -> DataFrame:
    """Return the kept row of each ``mark_exact_duplicates`` group unchanged, or the greatest if several are kept."""
    kept_rows = (
        _mark_duplicates(docs, salts, sha256)
        .filter("kept")
        .drop("content", "disputed", "variants")
    )
    return restore_input_columns(
        one_per_key(kept_rows, ["digest", "_salt", "variant"], []), docs
    )


def _mark_duplicates(
    docs: DataFrame, salts: int | None, digest: Callable[[Column], Column]
) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # On ASCII text, lower() is equivalent to translate() and many times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    content = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    hashed = stash_input_columns(
        docs, doc_id=F.col("doc_id"), content=content
    ).withColumn("digest", digest(F.col("content")))
    groups = stage(
        _aggregate_by_digest(
            hashed, salts or isqrt(get_shuffle_partitions(docs.sparkSession)) + 1
        )
    )
    # Shuffle the normalised text with each row only when it is needed to resolve a hash collision.
    no_collisions = groups.filter("size(variants) > 1").isEmpty()
    variant_sql = (
        "variants[0]"
        if no_collisions
        else "filter(variants, own -> own.disputed IS NULL OR own.disputed = content)[0]"
    )
    marked = salted_join(hashed, groups, ["digest"], ["doc_id"]).withColumn(
        "own", F.expr(variant_sql)
    )
    return (
        marked.select("*", "own.*")
        .drop("own")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    )


def _aggregate_by_digest(df: DataFrame, salts: int) -> DataFrame:
    """Collect ``keep_id`` and ``group_size`` for each distinct text per digest, retaining the text only on collisions."""
    # All rows of a task share a salt, so partial aggregation reduces a text to one row per task, then one per salt.
    by_salt = df.withColumn("salt", F.spark_partition_id() % salts).groupBy(
        "digest", "content", "salt"
    )
    partial_aggs = by_salt.agg(
        F.max("doc_id").alias("winner"), F.count("*").alias("size")
    )
    by_content = partial_aggs.repartition("digest").groupBy("digest", "content")
    group_stats = by_content.agg(
        F.max("winner").alias("keep_id"), F.sum("size").alias("group_size")
    )
    digest_window = Window.partitionBy("digest")
    variants = group_stats.withColumns(
        {
            "variant": F.row_number().over(digest_window.orderBy("content")),
            "disputed": F.when(F.count("*").over(digest_window) > 1, F.col("content")),
        }
    )
    return variants.groupBy("digest").agg(
        F.expr("sum(group_size) AS n_rows"),
        F.expr(
            "collect_list(struct(variant, keep_id, group_size, disputed)) AS variants"
        ),
    )

"""Interleaving of sources at target weights by Pfair scheduling (Baruah et al. 1996), in built-in functions only.

Block ``j`` of a source with share ``w`` is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``.
Each slot goes to the released block with the earliest deadline, which keeps every source less than one block away
from its share after any number of slots. With whole weights that order repeats after their sum. So many tasks work
out the blocks of the first period together, and later blocks find their slots by arithmetic.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.deadlines import schedule_earliest_deadline_first
from scorelake.llm.frames import (
    ScratchSpace,
    restore_input_columns,
    stash_input_columns,
    get_shuffle_partitions,
    stage,
)
from scorelake.operators.rows import rank_distinct_keys
from scorelake.runtime import create_small_df

# The weight of the first source of a ranked mixture.
_MAX_WEIGHT = 1_000_000


class Mixture(NamedTuple):
    """Whole ``weights`` of any size, and the length of the mixture in blocks of ``block_size`` documents.

    The weights are a table with one ``weight`` for each ``source``, in which null is a source like any other, or a
    mapping, whose key ``None`` stands for all sources that it does not name, null included. Without ``n_slots`` the
    mixture ends at the first slot whose source has no block left.
    """

    weights: Mapping[str | None, int] | DataFrame
    n_slots: int | None = None
    block_size: int = 1


def damped_mixture(docs: DataFrame, exponent: float = 0.5) -> Mixture:
    """A mixture that needs no repeats: a source above the mean size gives ``mean * (size / mean) ** exponent`` rows.

    That number is rounded up, and all other sources stay whole, as all do with an exponent of 1. The mean is the
    geometric one over documents, which a long tail of tiny sources hardly moves. Null is a source, repeated rows count
    each time, and an empty table gives a mixture without slots. Only two numbers are collected.
    """
    sizes = _count_by_source(docs)
    mean = (
        sizes.selectExpr("round(exp(sum(count * ln(count)) / sum(count)), 2)").first()[
            0
        ]
        or 1.0
    )
    target = F.least("count", F.ceil(mean * F.pow(F.col("count") / mean, exponent)))
    weights = sizes.select("source", target.alias("weight"))
    return Mixture(weights, weights.agg(F.sum("weight")).first()[0] or 0)


def ranked_mixture(docs: DataFrame, exponent: float = 0.5) -> Mixture:
    """Weights that follow only the order of the sources' sizes: the k-th largest gets ``k ** -exponent``.

    Sources of equal size rank by name. Null is a source, and an empty table gives no weights.
    """
    ranked = rank_distinct_keys(
        _count_by_source(docs).selectExpr("struct(-count, source) AS key"),
        "key",
        "rank",
    )
    weight = F.ceil(_MAX_WEIGHT * F.pow("rank", -exponent))
    return Mixture(stage(ranked.select("key.source", weight.alias("weight"))))


def schedule_sources(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with its place in the mixture.

    The results are its source's ``target_share``, its ``block`` in that source, the block's ``release``,
    ``deadline`` and ``slot``, the row's ``position``, and whether it is ``selected``: within the mixture's length.
    A source's documents are drawn in an order fixed by ``seed`` and ``doc_id``; rows with equal or null ids each get
    a place of their own, next to each other. Equal deadlines go to the source that sorts first. A source without
    weight has null places and is not selected; one that runs out before ``n_slots`` leaves slots empty. Texts are
    not read. Input columns named like a result are replaced, and an empty table gives an empty result.
    """
    stream, weights, period = _resolve_streams(docs, mixture)
    draw = F.xxhash64("doc_id", F.lit(seed))
    size = mixture.block_size
    # Stripes are ranges of the draw, so a hot source is ranked by many tasks and ranks do not depend on their number.
    stripe = F.shiftright(
        draw, 64 - get_shuffle_partitions(docs.sparkSession).bit_length()
    )
    rows = stash_input_columns(
        docs, stream=stream, doc_id=F.col("doc_id"), draw=draw, stripe=stripe
    )
    # Decimals, because these products soon outgrow a long.
    times = {
        "release": F.expr(f"cast(block AS decimal(19)) * {period} DIV weight"),
        "deadline": F.expr(
            f"(cast(block + 1 AS decimal(19)) * {period} + weight - 1) DIV weight"
        ),
    }
    with ScratchSpace(docs.sparkSession) as scratch:
        ranks = scratch.stage(
            _rank_within_streams(rows, weights, size, scratch).withColumn(
                "block", F.expr(f"rank DIV {size}")
            )
        )
        jobs = ranks.filter(f"block < weight AND rank % {size} = 0").withColumns(times)
        jobs = jobs.selectExpr("stream", "block AS turn", *times)
        turns = schedule_earliest_deadline_first(
            jobs, jobs.agg(F.max("deadline")).first()[0] or 0, scratch
        )
        places = ranks.withColumn("turn", F.expr("block % weight")).join(
            turns, ["stream", "turn"], "left"
        )
        place = f"struct(weight, rank, block, (block DIV weight) * {period} + slot AS slot) AS place"
        places = stage(places.selectExpr("stream", "stripe", "within", place))
    n_slots = mixture.n_slots
    if n_slots is None:
        n_slots = places.filter("within IS NULL").agg(F.min("place.slot")).first()[0]
    return restore_input_columns(
        _attach_positions(rows, places.filter("within IS NOT NULL")),
        docs,
        target_share=F.try_divide("weight", F.lit(period)),
        block=F.when(F.isnotnull("slot"), F.col("block")),
        **times,
        slot=F.col("slot"),
        position=F.col("slot") * size + F.col("rank") % size,
        selected=F.coalesce(F.col("slot") < F.lit(n_slots), F.lit(False)),
    )


def mix_sources(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``schedule_sources`` selects, in the order of the mixture.

    Files do not keep that order. To store it, store the ``position`` that ``schedule_sources`` gives.
    """
    placed = schedule_sources(
        stash_input_columns(docs, doc_id=F.col("doc_id"), source=F.col("source")),
        mixture,
        seed,
    )
    return restore_input_columns(placed.filter("selected").orderBy("position"), docs)


def _count_by_source(docs: DataFrame) -> DataFrame:
    return stage(docs.groupBy(F.col("source").cast("string").alias("source")).count())


def _resolve_streams(
    docs: DataFrame, mixture: Mixture
) -> tuple[Column, DataFrame, int]:
    """A row's stream, which sorts like its source with null last; each stream's positive weight; and their sum."""

    def stream_of(name: Column) -> Column:
        return F.coalesce(F.concat(F.lit("0"), name), F.lit("1")).alias("stream")

    own = source = F.col("source").cast("string")
    table = mixture.weights
    if isinstance(table, Mapping):
        own = F.when(source.isin(list(table)), source)
        given = (
            {"source": name, "weight": each if isinstance(each, int) else None}
            for name, each in table.items()
        )
        table = create_small_df(docs.sparkSession, given, "source string, weight long")
    period, sound = table.selectExpr(
        "sum(bigint(weight))", "every(weight >= 0 AND weight % 1 <=> 0)"
    ).first()
    if sound is False or mixture.block_size < 1:
        raise ValueError(
            "Weights must be whole and not negative, and a block must hold a document"
        )
    weights = table.filter("weight > 0").select(
        stream_of(source), F.col("weight").cast("long").alias("weight")
    )
    return stream_of(own), weights, period or 0


def _rank_within_streams(
    rows: DataFrame, weights: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Each row's ``rank`` in its stream, by its number ``within`` its stripe, with the stream's ``weight``.

    One more row for each weighted stream, outside all stripes, stands for the first block that the stream lacks.
    """
    before = F.sum("count").over(
        Window.partitionBy("stream").orderBy("stripe")
    ) - F.col("count")
    stripes = scratch.stage(
        rows.groupBy("stream", "stripe").count().withColumn("before", before)
    )
    within = F.row_number().over(Window.partitionBy("stream", "stripe").orderBy("draw"))
    ranked = rows.join(
        stripes.join(weights, "stream", "left"), ["stream", "stripe"]
    ).withColumn("within", within)
    sizes = weights.join(
        stripes.groupBy("stream").agg(F.sum("count").alias("size")), "stream", "left"
    ).fillna(0)
    lacking = sizes.selectExpr(
        "stream", "weight", f"size + pmod(-size, {block_size}) AS rank"
    )
    ranked = ranked.selectExpr(
        "stream", "stripe", "within", "weight", "before + within - 1 AS rank"
    )
    return ranked.unionByName(lacking, allowMissingColumns=True)


def _attach_positions(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Rows meet their places in the shuffle that ranks them. A join would move the texts a second time."""
    both = rows.unionByName(places, allowMissingColumns=True).withColumn(
        "is_row", F.isnull("place")
    )
    rank = F.row_number().over(
        Window.partitionBy("stream", "stripe").orderBy(
            F.desc("is_row"), "draw", "doc_id"
        )
    )
    own = F.lag("place").over(
        Window.partitionBy("stream", "stripe").orderBy("within", "is_row")
    )
    placed = both.withColumn("within", F.coalesce("within", rank)).withColumn(
        "place", own
    )
    return placed.filter("is_row").select("*", "place.*")

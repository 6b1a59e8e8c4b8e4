"""Exact Jaccard self-join on word shingles, using a prefix filter followed by recursive Voronoi partitioning.

Unrelated documents are all at distance 1 from each other, so no pivot can partition a whole corpus. The initial
regions therefore come from a prefix filter with a positional bound (Xiao et al. 2008): two matching sets share one of
their rarest shingles. Each such shingle defines a cell, and cells with the same first document form a region. On
typical text this finds nearly all matches. Within a region, documents serve as pivots. Spark recursively splits
regions too large for one task into Voronoi cells and windows; smaller regions are split the same way inside a task.
Regions that no pivot can split, such as templated text, are prefiltered with compact signatures so that only
candidate sets are compared.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import (
    Texts,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    to_binary_array,
    run_offsets,
)
from scorelake.llm.blocks import (
    BLOCK_BYTES,
    FAN_IN,
    Block,
    count_keys,
    frequency_classes,
    map_blocks,
    pack_blocks,
)
from scorelake.llm.components import connected_components
from scorelake.llm.frames import ScratchSpace, map_groups, salted_join, stage
from scorelake.llm.sieve import find_candidate_components, compute_signatures
from scorelake.llm.voronoi import NUM_PIVOTS, Region, assign_voronoi_cells
from scorelake.llm.words import hash_spans, split_words

# Columns of a region member. Members with the same ``label`` are known to be connected. ``reach`` is the size of the
# largest set the member can match in that region, and ``is_inner`` means its reach is at least its own size. ``load``
# is the fraction of one task's capacity that it uses.
_MEMBER_COLUMNS = ("doc_id", "label", "reach", "is_inner", "load", "shingles")
_LOW_32_MASK = (1 << 32) - 1
# Number of signatures that use the same task capacity as one shingle set.
_SIGNATURES_PER_SET = 16


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity threshold and task size limits for the Jaccard self-join.

    Two documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. A task joins at most about ``task_documents`` documents or ``task_shingles`` shingles at a
    time. These two limits, ``block_bytes`` and ``fan_in`` affect only the execution plan, never the result.
    """

    shingle_words: int = 5
    percent: int = 75
    task_documents: int = 256
    task_shingles: int = 1 << 20
    block_bytes: int = BLOCK_BYTES
    fan_in: int = FAN_IN

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold must be from 1 to 100 percent"
            )


def jaccard_components(
    docs: DataFrame, settings: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the Jaccard similarity graph.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest id.

    Words are split on ASCII whitespace and A-Z is lowercased; shingles are compared by 64-bit fingerprint. A text
    shorter than one shingle yields a single shingle, and long texts are never truncated. Null, empty and blank texts
    have no shingles and no matches. The threshold is inclusive. Rows that share an id form one graph node, each
    contributing its own text. A row with a null id matches nothing and has a null component. Other columns are
    ignored, and empty input produces empty output.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        shingle_sets = _build_shingle_sets(docs, settings, scratch)
        edges = _join_regions(
            _build_initial_regions(shingle_sets, settings, scratch), settings, scratch
        )
        sizes = shingle_sets.select("doc_id", "n_shingles")
        docs_with_id = sizes.filter("doc_id IS NOT NULL").join(
            connected_components(edges, scratch), "doc_id", "left"
        )
        all_docs = docs_with_id.unionByName(
            sizes.filter("doc_id IS NULL"), allowMissingColumns=True
        )
        return stage(
            all_docs.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest id in each ``jaccard_components`` component.

    Rows with a null id are always kept, and all kept rows are returned unchanged.
    """
    duplicates = jaccard_components(docs, settings).filter("doc_id != component_id")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


class _Shingles(NamedTuple):
    """A block's distinct shingle hashes in ascending order, and its distinct (text index, shingle index) pairs."""

    keys: np.ndarray
    text: np.ndarray
    key: np.ndarray


def _extract_shingles(texts: Texts, size: int) -> _Shingles:
    is_upper = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
    words = split_words(
        Texts(texts.data + is_upper.view(np.uint8) * np.uint8(32), texts.offsets)
    )
    _, ngrams = words.windows(size)
    word_counts = np.diff(words.offsets)
    short_idx = np.flatnonzero((word_counts > 0) & (word_counts < size))
    short_hashes = hash_spans(
        words.hashes.view(np.uint8),
        8 * words.offsets[short_idx],
        8 * words.offsets[short_idx + 1],
    )
    keys, key_idx = np.unique(
        np.concatenate([ngrams.hashes, short_hashes]), return_inverse=True
    )
    pairs = np.sort(
        np.concatenate([segment_ids(ngrams.offsets), short_idx]) << 32 | key_idx
    )
    pairs = pairs[run_start_mask(pairs)]
    return _Shingles(keys, pairs >> 32, pairs & _LOW_32_MASK)


def _build_shingle_sets(
    docs: DataFrame, settings: JaccardJoinConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each document's shingle count, shared prefix shingles (``cells``) and, if it has any, full shingle set."""

    def count_doc_frequencies(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        shingles = _extract_shingles(texts, settings.shingle_words)
        return shingles.keys, np.bincount(shingles.key)

    schema = "doc_id long, n_shingles long, cells array<long>, n_unique long, shingles binary"
    with ScratchSpace(docs.sparkSession) as count_scratch:
        blocks = count_scratch.stage(pack_blocks(docs, settings.block_bytes))
        frequencies = count_keys(
            blocks, count_doc_frequencies, count_scratch, settings.fan_in
        )
        return scratch.stage(
            map_blocks(
                blocks, frequencies, partial(_compute_initial_windows, settings), schema
            )
        )


def _compute_initial_windows(
    settings: JaccardJoinConfig, block: Block, frequencies: pa.Table
) -> pa.Table:
    keys, text_idx, key_idx = _extract_shingles(block.texts, settings.shingle_words)
    freq_class = frequency_classes(frequencies)[key_idx]
    n_texts = len(block.doc_ids)
    percent = settings.percent
    sizes = np.bincount(text_idx, minlength=n_texts)
    n_unique = np.bincount(text_idx[freq_class == 0], minlength=n_texts)
    has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    n_cells = np.clip(sizes * (100 - percent) // 100 + 1 - n_unique, 0, sizes) * has_id
    has_cells = n_cells[text_idx] > 0
    rarest_first = np.sort(
        text_idx[has_cells] << 40
        | freq_class[has_cells].astype(np.int64) << 32
        | key_idx[has_cells]
    )
    shingles = keys[rarest_first & _LOW_32_MASK].view(np.int64)
    offsets = lengths_to_offsets(sizes * (n_cells > 0))
    sorted_text_idx = rarest_first >> 40
    position = (
        np.arange(len(sorted_text_idx)) - (offsets[:-1] + n_unique)[sorted_text_idx]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "cells": to_list_array(
                shingles[(position >= 0) & (position < n_cells[sorted_text_idx])],
                lengths_to_offsets(n_cells),
            ),
            "n_unique": n_unique,
            "shingles": to_binary_array(shingles, offsets),
        }
    )


def _build_initial_regions(
    shingle_sets: DataFrame, settings: JaccardJoinConfig, scratch: ScratchSpace
) -> DataFrame:
    """Group the single-shingle cells that may contain a match into regions and return their members.

    Duplicates share many cells but few regions. The later a shingle appears in a set's prefix, the smaller the sets
    it can match in that cell. The smaller set of a matching pair always has a ``reach`` of at least its own size.
    """
    percent = settings.percent
    postings = shingle_sets.selectExpr(
        "doc_id", "n_shingles", "n_unique", "posexplode(cells) AS (place, cell)"
    ).withColumn(
        "reach",
        F.expr(
            f"(n_shingles - n_unique - place) * {100 + percent} DIV {percent} - n_shingles"
        ),
    )
    cell_stats = postings.groupBy("cell").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(doc_id) FILTER (WHERE n_shingles <= reach) AS region"),
        F.expr("min(n_shingles) FILTER (WHERE n_shingles <= reach) AS smallest"),
        F.expr("max(reach) AS largest"),
    )
    cell_stats = scratch.stage(cell_stats.filter("n_rows > 1 AND region IS NOT NULL"))
    assignments = (
        salted_join(postings, cell_stats, ["cell"], ["doc_id"])
        .filter("least(n_shingles, reach) >= smallest AND n_shingles <= largest")
        .groupBy("doc_id", "region")
        .agg(F.max("reach").alias("reach"))
    )
    load_sql = f"least(greatest(n_shingles / {settings.task_shingles}, 1 / {settings.task_documents}), 0.5D)"
    members = assignments.join(
        shingle_sets.filter("size(cells) > 0"), "doc_id"
    ).withColumns(
        {
            "label": F.col("doc_id"),
            "is_inner": F.expr("n_shingles <= reach"),
            "load": F.expr(load_sql),
        }
    )
    return scratch.stage(members.select("region", *_MEMBER_COLUMNS))


def _join_regions(
    members: DataFrame, settings: JaccardJoinConfig, scratch: ScratchSpace
) -> DataFrame:
    """Self-join each region and return (doc_id, label) edges with the same connected components as its matches."""
    edges, leaves = [], []
    for level in count():
        regions = scratch.stage(_find_unresolved_regions(members, "region"))
        small = regions.filter("total <= 1")
        large = regions.filter("total > 1")
        leaves.append(members.join(small, "region", "semi"))
        if large.isEmpty():
            break
        assigned = scratch.stage(
            _assign_voronoi_cells(members, large, level, settings.percent)
        )
        edges.append(assigned.select("doc_id", "label"))
        cell_members = assigned.selectExpr(
            "region", "explode(cells) AS cell", *_MEMBER_COLUMNS
        )
        split_costs = (
            _find_unresolved_regions(cell_members, "region", "cell")
            .groupBy("region")
            .agg(F.expr("sum(total * total) AS work"))
        )
        split_decisions = scratch.stage(
            large.join(split_costs, "region").withColumn(
                "helps", F.expr("work < 0.75 * total * total")
            )
        )
        if not split_decisions.filter("NOT helps").isEmpty():
            unsplit_members = assigned.filter("size(cells) > 0").join(
                split_decisions.filter("NOT helps"), "region", "semi"
            )
            candidates = _apply_signature_filter(
                _apply_length_filter(unsplit_members, scratch),
                settings.percent,
                scratch,
            )
            leaves.append(
                _split_into_tiles(candidates, scratch).selectExpr(
                    "tile AS region", *_MEMBER_COLUMNS
                )
            )
        if split_decisions.filter("helps").isEmpty():
            break
        split_members = cell_members.join(
            split_decisions.filter("helps"), "region", "semi"
        )
        members = scratch.stage(
            split_members.selectExpr(
                "xxhash64(region, cell) AS region", *_MEMBER_COLUMNS
            )
        )
    join_fn = partial(_join_leaves, settings.percent)
    leaf_members = reduce(DataFrame.unionByName, leaves)
    edges.append(
        map_groups(
            leaf_members,
            "region",
            "shingles",
            BLOCK_BYTES,
            join_fn,
            "doc_id long, label long",
        )
    )
    return reduce(DataFrame.unionByName, edges)


def _find_unresolved_regions(members: DataFrame, *keys: str) -> DataFrame:
    """Return the row count and total load of each region that may still contain an undiscovered match."""
    region_stats = members.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(load) AS total"),
        F.expr("bool_or(is_inner) AND min(label) != max(label) AS is_open"),
    )
    return region_stats.filter("is_open").drop("is_open")


def _assign_voronoi_cells(
    members: DataFrame, large: DataFrame, level: int, percent: int
) -> DataFrame:
    """Assign the members of large regions to Voronoi ``cells``, using the same pivots for every slice of a region.

    The first pivot is the member with the highest reach relative to its size, which has the most matches in a group
    of near duplicates. Exact duplicates of a pivot have the same matches as the pivot, so they get no cell. Since
    pivots are not compared again, each slice emits a row with only ``doc_id`` and ``label`` for every pivot that it
    connects to an earlier one.
    """

    def assign_slice(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        combined = pa.concat_tables(
            [pivots.sort_by("slot"), rows], promote_options="default"
        )
        labels = combined["label"].to_numpy()
        shingle_sets = Texts.of(combined["shingles"])
        region = Region(
            shingle_sets.data.view(np.int64), shingle_sets.offsets // 8, labels, percent
        )
        distances = region.measure(np.arange(len(combined)), np.arange(len(pivots)))
        region.join(combined["is_inner"].to_numpy())
        cell_mask = (
            assign_voronoi_cells(distances, percent)
            & distances.all(axis=1, keepdims=True)
        )[len(pivots) :]
        new_labels = labels[region.leaders]
        assigned = rows.drop_columns(["slice", "label"]).append_column(
            "label", pa.array(new_labels[len(pivots) :])
        )
        assigned = assigned.append_column(
            "cells",
            to_list_array(
                np.nonzero(cell_mask)[1], lengths_to_offsets(cell_mask.sum(axis=1))
            ),
        )
        merged_pivots = np.flatnonzero((new_labels != labels)[: len(pivots)])
        edges = pa.table(
            {
                "doc_id": combined["doc_id"].take(merged_pivots),
                "label": new_labels[merged_pivots],
            }
        )
        return pa.concat_tables([assigned, edges], promote_options="default")

    slice_counts = large.selectExpr("region", "n_rows", "ceil(total) AS slices")
    rows = salted_join(members, slice_counts, ["region"], ["doc_id"]).withColumn(
        "draw", F.xxhash64("doc_id", F.lit(level))
    )
    pivots = (
        rows.filter("is_inner")
        .selectExpr("*", f"explode(array(0, 1 + pmod(draw, {NUM_PIVOTS - 1}))) AS slot")
        .groupBy("region", "slices", "slot")
        .agg(
            F.max_by(
                F.struct(*_MEMBER_COLUMNS),
                F.expr("(if(slot = 0, reach / length(shingles), 0), draw)"),
            ).alias("chosen")
        )
        .selectExpr(
            "region AS of_region",
            "explode(sequence(0, slices - 1)) AS of_slice",
            "slot",
            "chosen.*",
        )
    )
    slice_groups = rows.selectExpr(
        "region", "pmod(xxhash64(draw), slices) AS slice", *_MEMBER_COLUMNS
    ).groupBy("region", "slice")
    schema = f"{members.select('region', *_MEMBER_COLUMNS).drop('label').schema.toDDL()}, label long, cells array<long>"
    return slice_groups.cogroup(pivots.groupBy("of_region", "of_slice")).applyInArrow(
        assign_slice, schema
    )


def _apply_length_filter(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Drop members of each region's largest component that are too large to match any member outside it."""
    label_stats = members.groupBy("region", "label").agg(
        F.expr("count(*) AS n_rows"), F.expr("max(reach) AS reach")
    )
    main_labels = label_stats.groupBy("region").agg(
        F.expr("sum(n_rows) AS n_rows"), F.expr("max_by(label, n_rows) AS main")
    )
    main_labels = scratch.stage(main_labels)
    components = salted_join(
        label_stats.drop("n_rows"), main_labels, ["region"], ["label"]
    )
    max_reach = (
        components.filter("label != main")
        .groupBy("region")
        .agg(F.max("reach").alias("farthest"))
    )
    rows = salted_join(
        members,
        scratch.stage(main_labels.join(max_reach, "region")),
        ["region"],
        ["doc_id"],
    )
    return scratch.stage(
        rows.filter("label != main OR length(shingles) <= 8 * farthest").select(
            "region", *_MEMBER_COLUMNS
        )
    )


def _apply_signature_filter(
    members: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Keep members with a candidate match and regroup them into one region per component of the candidate graph.

    Only signatures, not full shingle sets, are compared in tiles.
    """

    @F.arrow_udf("binary")
    def signature_udf(shingles: pa.Array) -> pa.Array:
        shingle_sets = Texts.of(shingles)
        return compute_signatures(
            shingle_sets.data.view(np.int64), shingle_sets.offsets // 8
        ).to_arrow()

    signature_columns = (
        F.expr("length(shingles) DIV 8 AS size"),
        signature_udf("shingles").alias("signature"),
    )
    load = (F.col("load") / _SIGNATURES_PER_SET).alias("load")
    signatures = scratch.stage(
        members.select(
            "region", "doc_id", "label", "is_inner", load, *signature_columns
        )
    )
    candidate_fn = partial(_find_tile_candidates, percent)
    pairs = map_groups(
        _split_into_tiles(signatures, scratch),
        "tile",
        "signature",
        BLOCK_BYTES,
        candidate_fn,
        "doc_id long, other long",
    )
    components = connected_components(pairs, scratch)
    assignments = components.union(
        components.select("component_id", "component_id").distinct()
    )
    # Each new region is a connected component, so its documents need only be compared once, whichever regions they
    # came from.
    regrouped = members.drop("region").join(
        assignments.toDF("doc_id", "region"), "doc_id"
    )
    aggregates = (
        F.min("label").alias("label"),
        F.max("reach").alias("reach"),
        F.bool_or("is_inner").alias("is_inner"),
    )
    return scratch.stage(
        regrouped.groupBy("region", "doc_id", "load", "shingles").agg(*aggregates)
    )


def _find_tile_candidates(percent: int, rows: pa.Table) -> pa.RecordBatch:
    doc_ids = rows["doc_id"].to_numpy()
    tile_roots = []
    for start, end in pairwise(run_offsets(rows["tile"].to_numpy())):
        tile = rows.slice(start, end - start)
        columns = (tile[name].to_numpy() for name in ("size", "label", "probes"))
        tile_roots.append(
            doc_ids[
                start
                + find_candidate_components(
                    Texts.of(tile["signature"]), *columns, percent
                )
            ]
        )
    root_ids = np.concatenate(tile_roots)
    return pa.record_batch({"doc_id": doc_ids, "other": root_ids}).filter(
        doc_ids != root_ids
    )


def _split_into_tiles(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Partition regions that pivots cannot split into task-sized tiles for a block nested-loop join.

    Each probe-side member shares a tile with every other member of its region. The probe side is either the members
    outside the region's largest component or the region's inner members, whichever has the smaller load.
    """
    label_stats = members.groupBy("region", "label").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(load) AS load"),
        F.expr("sum(if(is_inner, load, 0)) AS inner_load"),
    )
    region_stats = label_stats.groupBy("region").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("max_by(label, load) AS largest"),
        F.expr("sum(inner_load) < sum(load) - max(load) AS inner_probes"),
        F.expr(
            "greatest(ceil(least(sum(inner_load), sum(load) - max(load))), 1) AS probing"
        ),
        F.expr("ceil(sum(load)) AS probed"),
    )
    rows = salted_join(
        members, scratch.stage(region_stats), ["region"], ["doc_id"]
    ).withColumn("probes", F.expr("if(inner_probes, is_inner, label != largest)"))
    tiled = rows.selectExpr(
        *members.columns,
        "probes",
        "if(probes, pmod(xxhash64(doc_id), probing), probing + pmod(xxhash64(doc_id), probed)) AS own",
        "explode(sequence(0, if(probes, probing + probed, probing) - 1)) AS other",
    )
    tile_sql = "xxhash64(region, least(own, other), greatest(own, other)) AS tile"
    return tiled.selectExpr(*members.columns, "probes", tile_sql)


def _join_leaves(percent: int, rows: pa.Table) -> pa.RecordBatch:
    rows = rows.sort_by([("region", "ascending"), ("label", "ascending")])
    shingle_sets = Texts.of(rows["shingles"])
    labels = rows["label"].to_numpy()
    is_inner = rows["is_inner"].to_numpy()
    shingles = shingle_sets.data.view(np.int64)
    offsets = shingle_sets.offsets // 8
    new_labels = labels.copy()
    for start, end in pairwise(run_offsets(rows["region"].to_numpy())):
        bounds = offsets[start : end + 1]
        region = Region(
            shingles[bounds[0] : bounds[-1]],
            bounds - bounds[0],
            labels[start:end],
            percent,
        )
        region.join(is_inner[start:end])
        new_labels[start:end] = labels[start + region.leaders]
    return pa.record_batch(
        {"doc_id": rows["doc_id"].to_numpy(), "label": new_labels}
    ).filter(new_labels != labels)

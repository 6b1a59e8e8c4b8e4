import random
from itertools import combinations

import numpy as np
import pytest

from scorelake.llm import jaccard_join
from scorelake.llm.arrays import lengths_to_offsets
from scorelake.llm.components import connected_components
from scorelake.llm.frames import ScratchSpace, map_groups
from scorelake.llm.jaccard_join import JaccardJoinConfig, jaccard_components
from scorelake.llm.sieve import find_candidate_components, compute_signatures
from scorelake.llm.voronoi import Region, assign_voronoi_cells
from tests.llm.corpus import (
    collect_sorted,
    replace_random_words,
    create_documents_df,
    sort_rows,
    generate_prose,
    words,
)


def shingles(text, size=5):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}
        if tokens
        else set()
    )


def meets_jaccard_threshold(left, right, percent=75):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def find_connected_components(sets, percent=75):
    """Map each id in the (id, set) pairs to the smallest id in its component, using an all-pairs comparison."""
    labels = {doc_id: doc_id for doc_id, _ in sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [item for item in sets if item[0] is not None], 2
    ):
        if labels[left_id] != labels[right_id] and meets_jaccard_threshold(
            left_set, right_set, percent
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def brute_force(rows, shingle_size=5, percent=75):
    sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    labels = find_connected_components(sets, percent)
    return sort_rows(
        (doc_id, len(shingle_set), labels[doc_id]) for doc_id, shingle_set in sets
    )


def result(spark, rows, **config):
    return collect_sorted(
        jaccard_components(
            create_documents_df(spark, rows), JaccardJoinConfig(**config)
        ),
        "*",
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    long_text = generate_prose(1, 60_000)
    tokens = words(2, 44)
    texts = [
        None,
        "",
        " \n\t",
        "",
        "one two",
        "ONE\ttwo",
        "one two three",
        "École a b",
        "école a b",
        "a a a a a a a",
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 900),
        " ".join(tokens),
        " ".join(tokens[:34]),
        " ".join(tokens[11:]),
        "a a a a a",
    ]
    rows = [
        *enumerate(texts, -3),
        (50, generate_prose(3, 30)),
        (50, generate_prose(3, 30)),
        (None, "one two"),
        (60, "x"),
        (60, "y"),
    ]
    actual = result(spark, rows)
    assert actual == brute_force(rows)
    assert {(10, 30, 9), (11, 29, 11), (-3, 0, -3), (None, 1, None)} <= set(actual)


def test_splitting_and_tiling_large_regions_preserves_edges(spark):
    base_text = generate_prose(1, 120)
    shared_prefix = generate_prose(2, 100)
    tokens = words(3, 400)
    texts = [replace_random_words(base_text, seed, seed % 6) for seed in range(150)]
    texts += [
        f"{shared_prefix} {generate_prose(100 + seed, seed % 40)}" for seed in range(80)
    ]
    texts += [" ".join(tokens[i : i + 100]) for i in range(0, 300, 6)]
    texts += [generate_prose(300 + seed, 50) for seed in range(40)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert result(spark, rows, task_documents=12, block_bytes=20_000) == brute_force(
        rows
    )


def test_preserves_sole_pivot_edge_found_by_another_slice(spark):
    # The prefix and suffix match only the full text. It has the smallest id, so all three share just one region.
    texts = []
    for group in range(100):
        tokens = [f"g{group}w{i}" for i in range(20)]
        texts += [" ".join(variant) for variant in (tokens, tokens[:16], tokens[4:])]
    rows = list(enumerate(texts))
    assert result(spark, rows, shingle_words=1, task_documents=2) == brute_force(
        rows, 1
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_handles_mixed_set_sizes_with_small_vocabulary(spark, percent):
    rng = random.Random(percent)
    vocabulary = words(4, 40)
    rows = [
        (i, " ".join(rng.sample(vocabulary[i % 25 :][:15], rng.randint(1, 12))))
        for i in range(160)
    ]
    assert result(
        spark, rows, shingle_words=1, percent=percent, task_documents=16
    ) == brute_force(rows, 1, percent)


def test_multilevel_shingle_counting_matches_brute_force(spark):
    rows = [
        (i, replace_random_words(generate_prose(i % 12, 90), i, i % 5))
        for i in range(40)
    ]
    assert result(spark, rows, block_bytes=1000, fan_in=6) == brute_force(rows)


def generate_templated_documents(num_docs, seed=0):
    """Generate documents that each sample 8 of 40 shared paragraphs, plus a near-duplicate of every 100th."""
    rng = random.Random(seed)
    paragraphs = [generate_prose(f"paragraph {i}", 40) for i in range(40)]
    texts = [" ".join(rng.sample(paragraphs, 8)) for _ in range(num_docs)]
    return list(
        enumerate(
            texts
            + [replace_random_words(text, i, 2) for i, text in enumerate(texts[::100])]
        )
    )


def test_prefilters_templated_text_before_shuffling_sets(spark, monkeypatch):
    shuffled_bytes = []

    def spy_map_groups(df, key, payload_column, *args):
        shuffled_bytes.append(
            df.selectExpr(f"coalesce(sum(length({payload_column})), 0)").first()[0]
        )
        return map_groups(df, key, payload_column, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    rows = generate_templated_documents(600)
    assert result(spark, rows, task_documents=24) == brute_force(rows)
    # Each document belongs to seven small regions, one per paragraph boundary, and to one large region.
    assert len(shuffled_bytes) == 2 and sum(shuffled_bytes) < 8 * sum(
        len(text) for _, text in rows
    )


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_signature_filter_has_no_false_negatives(percent):
    rng = random.Random(percent)
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)
    sets = [
        set(
            hashes[rng.randrange(60) * 20 :][: rng.choice([1, 30, 33, 64, 65, 70, 200])]
        )
        for _ in range(150)
    ]
    sizes = np.array([len(doc_set) for doc_set in sets])
    indices = np.arange(len(sets))
    signatures = compute_signatures(
        np.array([x for doc_set in sets for x in doc_set]), lengths_to_offsets(sizes)
    )
    candidate_labels = find_candidate_components(
        signatures, sizes, indices, indices >= 0, percent
    )
    exact_labels = find_connected_components(list(enumerate(sets)), percent)
    assert all(
        candidate_labels[doc_id] == candidate_labels[root_id]
        for doc_id, root_id in exact_labels.items()
    )
    assert percent < 75 or len(set(candidate_labels)) > 0.8 * len(
        set(exact_labels.values())
    )


def test_handles_empty_input(spark):
    assert result(spark, []) == []


def test_connected_components_on_long_path_with_random_ids(spark):
    nodes = random.Random(0).sample(range(1000), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (2001, 2000), (2001, 2001)], "one long, other long"
    )
    with ScratchSpace(spark) as scratch:
        actual = dict(connected_components(edges_df, scratch).collect())
    assert actual == dict.fromkeys(set(nodes) - {min(nodes)}, min(nodes)) | {2001: 2000}


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
@pytest.mark.parametrize("seed", range(5))
def test_region_join_matches_all_pairs_components(seed, percent):
    rng = random.Random(seed)
    sets = [
        set(range(start, start + rng.randint(8, 20)))
        for start in rng.choices(range(30 + 60 * seed), k=90)
    ]
    values = np.array([x for doc_set in sets for x in doc_set])
    region = Region(
        values,
        lengths_to_offsets(np.array([len(doc_set) for doc_set in sets])),
        np.arange(len(sets)),
        percent,
    )
    region.join(np.ones(len(sets), bool))
    assert dict(enumerate(region.leaders)) == find_connected_components(
        list(enumerate(sets)), percent
    )

    distances = np.array(
        [
            [1 - len(doc_set & pivot) / len(doc_set | pivot) for pivot in sets[:8]]
            for doc_set in sets
        ]
    )
    cells = assign_voronoi_cells(distances, percent)
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(90), 2)
        if meets_jaccard_threshold(sets[i], sets[j], percent)
    ]
    assert all((cells[i] & cells[j]).any() for i, j in similar_pairs)

import random
import re
from collections import Counter

import numpy as np
import pytest

from scorelake.llm.difference_cover import COVER, PERIOD, iter_sorted_buckets
from scorelake.llm.suffix_dedup import SuffixDedupConfig, remove_repeated_spans
from tests.llm.corpus import (
    replace_random_words,
    create_documents_df,
    sort_rows,
    generate_prose,
)


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def assert_matches_brute_force(spark, rows, config):
    actual = remove_repeated_spans(create_documents_df(spark, rows), config).collect()
    actual = sort_rows(
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in actual
    )
    assert actual == sort_rows(brute_force(rows, config.min_bytes))
    return {doc_id: spans for doc_id, _, spans, _ in actual}


def test_edge_case_rows_match_brute_force_with_default_min_bytes(spark):
    at_threshold, below_threshold, split_text = (
        generate_prose(seed, 80).encode("ascii", "ignore").decode()
        for seed in (1, 2, 3)
    )
    long_text = generate_prose(4, 30_000)
    texts = [
        f"<{at_threshold[:200]}>",
        f"[{at_threshold[:200]}]",
        f"<{below_threshold[:199]}>",
        f"[{below_threshold[:199]}]",
        "a" * 200,
        "b" * 201,
    ]
    texts += [
        split_text[:150],
        split_text[150:300],
        split_text[:300],
        None,
        "",
        "xyz" * 30_000,
    ]
    texts += [long_text, replace_random_words(long_text[5000:9000], 1, 9)]
    texts += [
        f"{generate_prose(5, 60)} | {generate_prose(5, 60)}",
        f"é{generate_prose(6, 60)}é",
        f"ɩ{generate_prose(6, 60)}è",
    ]
    rows = [
        *enumerate(texts),
        (40, generate_prose(7, 50)),
        (40, generate_prose(7, 50)),
        (None, generate_prose(8, 50)),
    ]
    spans = assert_matches_brute_force(spark, rows, SuffixDedupConfig())
    assert [spans[doc_id] for doc_id in (0, 2, 4, 5, 8)] == [
        [(1, 201)],
        [],
        [],
        [(0, 201)],
        [],
    ]


def test_oversized_buckets_are_repartitioned(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_prose(seed % 70, 3)} the same old line {generate_prose(seed % 90, 3)}"
        for seed in range(400)
    ]
    texts += ["".join(rng.choices("ab", k=rng.randint(0, 400))) for _ in range(30)]
    assert_matches_brute_force(
        spark,
        list(enumerate(texts)),
        SuffixDedupConfig(min_bytes=19, bucket_bytes=600, block_bytes=5000),
    )


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_brute_force(spark, [], SuffixDedupConfig()) == {}


def test_difference_cover_generates_every_residue():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("depth", [1, 7, 62, 63, 64, 95, 200, 333])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = random.Random(depth)
    pattern = bytes(rng.choices(b"\0a\xff", k=45))
    text = bytearray(pattern * 60 + bytes(700))
    for position in rng.sample(range(len(text)), 12):
        text[position] = 1
    suffixes = np.arange(len(text) - depth + 1)
    buckets = list(
        iter_sorted_buckets(
            np.frombuffer(text, np.uint8), suffixes, depth, bucket_suffixes=500
        )
    )
    suffix_array, equals_previous = (np.concatenate(arrays) for arrays in zip(*buckets))
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert (
        len(buckets) > 2
        and sorted(suffix_array) == list(suffixes)
        and prefixes == sorted(prefixes)
    )
    assert equals_previous.tolist() == [False] + [
        previous == current for previous, current in zip(prefixes, prefixes[1:])
    ]

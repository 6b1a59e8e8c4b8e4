from collections import Counter
from fractions import Fraction
from math import ceil, exp, log, sqrt

import pytest

from scorelake.llm.mixing import Mixture, damped_mixture, mix_sources, schedule_sources
from scorelake.llm.queries import source_schedule
from tests.llm.corpus import create_documents_df, get_physical_plan, generate_prose


def documents(spark, sizes, partitions=3):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_documents_df(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        partitions,
    )


def earliest_deadline_first(weights, n_slots):
    period = sum(weights.values())
    counts = dict.fromkeys(sorted(weights), 0)
    for slot in range(n_slots):
        released = [
            name for name in counts if counts[name] * period // weights[name] <= slot
        ]
        yield (
            name := min(
                released,
                key=lambda name: -(-(counts[name] + 1) * period // weights[name]),
            )
        )
        counts[name] += 1


def max_lag(order, weights):
    counts = Counter()
    lags = []
    period = sum(weights.values())
    for n_slots, name in enumerate(order, 1):
        counts[name] += 1
        lags += [
            abs(counts[source] - Fraction(n_slots * weight, period))
            for source, weight in weights.items()
        ]
    return max(lags)


def test_every_prefix_is_within_one_block_of_target_weights(spark):
    # Without release times, deadlines would let the high-weight source run several blocks ahead of the low-weight ones.
    weights = {"heavy": 13, "mid": 4} | {f"light{i}": 1 for i in range(9)}
    docs = documents(
        spark,
        {
            name: 400 if name == "heavy" else 21 * weight
            for name, weight in weights.items()
        },
    )
    scheduled_df = schedule_sources(docs, Mixture(weights, block_size=3))
    rows = sorted(scheduled_df.collect(), key=lambda row: row.position)
    selected_rows = [row for row in rows if row.selected]
    order = [row.source for row in selected_rows[::3]]
    assert len(rows) == docs.count() and [
        row.position for row in selected_rows
    ] == list(range(len(selected_rows)))
    assert len(order) >= 7 * 26 and order == list(
        earliest_deadline_first(weights, len(order))
    )
    assert max_lag(order, weights) < 1 and all(
        row.release <= row.slot < row.deadline for row in rows
    )
    assert "Python" not in get_physical_plan(
        scheduled_df
    ) and "Arrow" not in get_physical_plan(scheduled_df)


@pytest.mark.parametrize(
    "weights",
    [{"a": 1_000_003, "b": 999_983}, {"a": 10**15 + 1, "b": 3 * 10**14, "c": 1 << 30}],
)
def test_schedule_supports_large_weights(spark, weights):
    docs = documents(spark, {"a": 90, "b": 70, "c": 2})
    order = [row.source for row in mix_sources(docs, Mixture(weights)).collect()]
    *expected, exhausted_source = earliest_deadline_first(weights, len(order) + 1)
    assert (
        order == expected
        and order.count(exhausted_source) in (70, 90)
        and max_lag(order, weights) < 1
    )


def test_source_schedule_query_weights_sources_by_rank(spark, tmp_path):
    documents(spark, {"b": 50, "a": 50, "large": 60}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        source_schedule(spark, str(tmp_path))
        .filter("selected")
        .orderBy("position")
        .collect()
    )
    order = [row.source for row in rows]
    assert (
        order.count("large") == 60
        and max_lag(order, {"large": 10**6, "a": 707_107, "b": 577_351}) < 1
    )


def test_order_depends_on_seed_not_partitioning(spark):
    def get_doc_order(partitions, seed):
        docs = documents(spark, {"a": 60, "b": 20}, partitions)
        return [
            row.doc_id
            for row in mix_sources(docs, Mixture({"a": 2, "b": 2}), seed).collect()
        ]

    assert get_doc_order(1, 0) == get_doc_order(5, 0) != get_doc_order(5, 1)


def test_schedule_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, generate_prose(0, 50_000), None),
        (4, "x", "unnamed"),
        (5, "x", "off"),
    ]
    rows += [(None, "x", "a"), (6, "x", "a"), (6, "x", "a")]
    scheduled_rows = schedule_sources(
        create_documents_df(spark, rows),
        Mixture({"a": 1, None: 1, "off": 0}, n_slots=8),
    ).collect()
    slots = {
        group: {row.slot for row in scheduled_rows if row.source in group}
        for group in [("a",), (None, "unnamed"), ("off",)]
    }
    assert list(slots.values()) == [{0, 2, 4, 6, 8}, {1, 3}, {None}]
    assert sorted(row.slot for row in scheduled_rows if row.selected) == [
        0,
        1,
        2,
        3,
        4,
        6,
    ]
    assert {row.content for row in scheduled_rows} == {"extra"}


def test_damping_downsamples_only_the_dominant_source(spark):
    sizes = {"hot": 900, "a": 140, "b": 140, None: 11} | {
        f"tiny{i}": 1 for i in range(9)
    }
    docs = documents(spark, sizes)
    targets = sizes | {"hot": 693}
    mixed_df = mix_sources(docs, damped_mixture(docs))
    order = [row.source for row in mixed_df.collect()]
    assert mixed_df.columns == docs.columns and max_lag(order, targets) < 1
    assert Counter(order) == targets


def test_damping_keeps_all_rows_of_many_equal_sized_sources(spark):
    sizes = {f"site{i:04}": 5 for i in range(1400)}
    docs = documents(spark, sizes)
    assert [
        row.source for row in mix_sources(docs, damped_mixture(docs)).collect()
    ] == list(sizes) * 5


def test_large_damped_mixture_is_scheduled_earliest_deadline_first(spark):
    sizes = {"hot": 15_000, "warm": 4001, "mild": 1777} | {
        f"site{i}": 1 + i * i % 211 for i in range(40)
    }
    docs = documents(spark, sizes)
    rows = sorted(
        schedule_sources(docs, damped_mixture(docs)).collect(), key=lambda row: row.slot
    )
    geometric_mean = exp(sum(size * log(size) for size in sizes.values()) / len(rows))
    targets = sizes | {"hot": ceil(sqrt(geometric_mean * sizes["hot"]))}
    expected = list(enumerate(earliest_deadline_first(targets, sum(targets.values()))))
    assert [(row.position, row.source) for row in rows if row.selected] == expected
    assert len({row.slot for row in rows}) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_damping_assigns_distinct_slots_to_duplicate_and_null_ids(spark):
    docs = create_documents_df(
        spark,
        [
            (None, "x", "a"),
            (None, None, None),
            (6, "x", "a"),
            (6, "x", "a"),
            (7, "", ""),
        ],
    )
    rows = sorted(
        schedule_sources(docs, damped_mixture(docs)).collect(), key=lambda row: row.slot
    )
    assert [(row.slot, row.source) for row in rows if row.selected] == list(
        enumerate(["a", "a", "", "a", None])
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert mix_sources(empty_df, damped_mixture(empty_df)).collect() == []
    assert schedule_sources(empty_df, Mixture({"a": 1})).collect() == []


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 0.5}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        schedule_sources(create_documents_df(spark, []), Mixture(weights))

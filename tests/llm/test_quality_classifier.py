"""Tests for the quality classifier. The corrupted texts are synthetic."""

from collections import Counter
from math import exp, log2
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm import queries
from scorelake.llm.arrays import Texts
from scorelake.llm.boosted_trees import BoostingConfig, fit_trees
from scorelake.llm.quality_classifier import (
    load_classifier,
    add_text_statistics,
    save_classifier,
    score_quality,
    train_quality_classifier,
)
from scorelake.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    collect_sorted,
    create_documents_df,
    get_physical_plan,
    generate_prose,
    words,
)
from tests.support import read_table

CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:40] * 20,
    lambda text: "",
)


def create_labelled_df(spark, n_docs, partitions=3):
    """Create labelled documents with text statistics: clean prose for even ids, corrupted text for odd ids."""
    texts = (generate_prose(seed, 30 + seed % 50) for seed in range(n_docs))
    rows = [
        (doc_id, CORRUPTIONS[doc_id // 2 % 4](text) if doc_id % 2 else text)
        for doc_id, text in enumerate(texts)
    ]
    return add_text_statistics(
        create_documents_df(spark, rows).repartition(partitions)
    ).selectExpr("*", "1 - doc_id % 2 AS quality")


def test_text_statistics_match_hand_computed_values():
    text = "No no no, 42 | é!\r\nab cd.\n\nab cd."
    stats = compute_text_statistics(Texts.of(pa.array(["No", text, "", "cd."])))
    actual = dict(zip(STATISTICS, stats[1]))
    n_bytes = len(text.encode())
    expected = dict(
        bytes=n_bytes,
        byte_entropy=-sum(
            count / n_bytes * log2(count / n_bytes)
            for count in Counter(text.encode()).values()
        ),
        digits=2 / n_bytes,
        non_ascii=2 / n_bytes,
        markup=1 / n_bytes,
        words=10,
        word_bytes=2.3,
        capitalised_words=0.1,
        bare_words=0.4,
        stuttered_words=0,
        repeated_words=0.2,
        commonest_words=0.2,
        repeated_pairs=1 / 9,
        repeated_passages=0,
        line_bytes=10,
        finished_lines=1,
        repeated_lines=1 / 3,
        commonest_lines=2 / 3,
    )
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not stats[2].any() and not stats[3, STATISTICS.index("stuttered_words")]


def test_decision_stump_selects_best_split():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 40, size=(200, 5)).astype(np.float32)
    labels = rows[:, 3] + rng.normal(0, 9, 200) > 25
    model = fit_trees(rows, labels, BoostingConfig(trees=1, depth=1, min_curvature=0))
    prior_prob = 1 / (1 + exp(-model.prior))

    def leaf_gain(mask):
        return (prior_prob - labels[mask]).sum() ** 2 / (
            prior_prob * (1 - prior_prob) * mask.sum() + 1
        )

    splits = [(feature, value + 0.5) for feature in range(5) for value in range(39)]
    best_split = max(
        splits,
        key=lambda split: leaf_gain(rows[:, split[0]] < split[1])
        + leaf_gain(rows[:, split[0]] > split[1]),
    )
    assert (model.features.item(), model.thresholds.item()) == best_split


def test_ensemble_learns_feature_interaction_and_matches_per_tree_traversal():
    rows = np.random.default_rng(1).normal(size=(6000, 4)).astype(np.float32)
    labels = (rows[:, 0] > 0.3) != (rows[:, 1] > -0.3)
    model = fit_trees(rows[:5000], labels[:5000])
    probabilities = model.probabilities(rows[5000:])
    assert ((probabilities > 0.5) == labels[5000:]).mean() > 0.98
    for row, probability in zip(rows[5000:5020], probabilities):
        margin = model.prior
        for features, thresholds, leaves in zip(*model[1:]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + exp(-margin)))


def test_sampled_training_is_partition_invariant_and_model_round_trips(spark, out):
    model, repartitioned_model = (
        train_quality_classifier(
            create_labelled_df(spark, 600, partitions), max_rows=200
        )
        for partitions in (1, 7)
    )
    save_classifier(spark, repartitioned_model, out)
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(model, load_classifier(spark, out))
    )
    assert (
        score_quality(create_labelled_df(spark, 1000), model)
        .filter("(score > 0.5) <> (quality = 1)")
        .count()
        <= 10
    )


def test_edge_case_rows_are_scored_on_full_text(spark):
    model = train_quality_classifier(create_labelled_df(spark, 400))
    clean_text = generate_prose("good", 60)
    corrupted_tail_text = f"{clean_text} {' | '.join(words(1, 20) * 9000).upper()}"
    docs = create_documents_df(
        spark,
        [
            (1, clean_text),
            (1, clean_text),
            (None, clean_text, "other"),
            (2, None),
            (3, ""),
            (4, corrupted_tail_text),
        ],
    )
    scored_df = score_quality(add_text_statistics(docs), model)
    scores = [row.score for row in scored_df.collect()]
    assert (
        scores[0] == scores[1] == scores[2] > 0.9
        and scores[3] == scores[4] < 0.1
        and scores[5] < 0.1
    )
    assert scored_df.columns == [
        *docs.columns,
        "statistics",
    ] and "Exchange" not in get_physical_plan(scored_df)
    assert score_quality(add_text_statistics(docs.limit(0)), model).collect() == []


@pytest.mark.parametrize(
    ("label", "low", "high"),
    [("int(NULL)", 0.5, 0.5), ("1", 0.9, 1), ("false", 0, 0.1)],
)
def test_single_class_or_null_labels_give_constant_score(spark, label, low, high):
    docs = create_labelled_df(spark, 30).selectExpr(
        "doc_id", "statistics", f"{label} AS quality"
    )
    ((score,),) = set(
        collect_sorted(score_quality(docs, train_quality_classifier(docs)), "score")
    )
    assert low <= score <= high and train_quality_classifier(docs.limit(0)).prior == 0


def test_learned_quality_query_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    predictions = collect_sorted(
        queries.learned_quality(spark, data_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    labels = {row["doc_id"]: row["quality"] for row in read_table(data_dir, "labels")}
    assert [held_out for _, held_out, *_ in predictions] == [
        crc32(str(row[0]).encode()) % 5 == 0 for row in predictions
    ]
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in labels
    ]
    assert len(predictions) == len(read_table(data_dir, "documents")) and sum(
        is_correct
    ) > 0.93 * len(is_correct)

    queries.read_documents(spark, data_dir).drop("lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flip_held_out_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    flipped_labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", flip_held_out_expr
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        collect_sorted(queries.learned_quality(spark, str(tmp_path)), "*")
        == predictions
    )

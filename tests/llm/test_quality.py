import re
from collections import Counter
from itertools import pairwise
from math import log

import pytest

from scorelake.llm.quality import drop_low_quality, fit_quality_model, evaluate_quality
from scorelake.llm.queries import quality_verdicts, read_documents
from tests.llm.corpus import (
    collect_sorted,
    create_documents_df,
    sort_rows,
    get_physical_plan,
    generate_prose,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(doc_id, text):
    tokens = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_spam(seed, n_words):
    """Generate deliberately corrupted prose by appending "$$$" to each word."""
    return " ".join(f"{word}$$$" for word in words(seed, n_words))


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [(i, generate_prose(i, 100)) for i in range(80)]
    return fit_quality_model(
        create_documents_df(spark, clean_rows[:30]),
        create_documents_df(
            spark, clean_rows + [(i, generate_spam(i, 100)) for i in range(20)]
        ),
    )


def test_edge_case_metrics_match_brute_force(spark, model):
    repeated_phrase = generate_prose(1, 9)
    texts = [
        None,
        "",
        " \n \n",
        "a\xa0b\x1cc 😀 <#>\x0bd",
        "x\n\nx\n x\nx\r\n \n \nx",
        "a " * 9,
    ]
    texts += [
        generate_prose(2, 19),
        generate_prose(2, 20),
        *(
            f"{repeated_phrase} {generate_prose(3, n_words)} {repeated_phrase}"
            for n_words in (41, 42)
        ),
    ]
    texts += [generate_prose(4, 100_000) + generate_prose(4, 20_000), repeated_phrase]
    rows = [
        *enumerate(texts),
        (None, repeated_phrase),
        (20, generate_prose(5, 30)),
        (20, generate_prose(5, 30)),
    ]
    scored_df = evaluate_quality(create_documents_df(spark, rows), model)
    assert collect_sorted(scored_df, *BASE_COLUMNS) == sort_rows(
        brute_force(*row) for row in rows
    )
    assert sorted(row.doc_id for row in scored_df.collect() if row.kept) == [
        7,
        9,
        20,
        20,
    ]
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    )


def test_scores_and_kept_flags_match_reference_implementation(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\s$,]+|[$,]+", text)
        return [*tokens, *pairwise(tokens)]

    texts = [
        *(f"{generate_prose(i % 3, 20)}, {generate_prose(i, 6)}" for i in range(6)),
        *(generate_spam(i % 2, 25) for i in range(4)),
        "",
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    trusted_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:4], texts)
    )
    trusted_ratio = trusted_counts.total() / raw_counts.total()
    weights = {
        ngram: log((trusted_counts[ngram] + 3) / (count * trusted_ratio + 3))
        for ngram, count in raw_counts.items()
    }
    expected_scores = [
        sum(map(weights.get, extract_ngrams(text))) / max(len(extract_ngrams(text)), 1)
        for text in texts
    ]
    # Use enough buckets to avoid hash collisions between these n-grams.
    scored_rows = evaluate_quality(
        docs, fit_quality_model(docs.filter("doc_id < 4"), docs, buckets=1 << 22)
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        expected_scores, abs=1e-6
    )
    assert [row.kept for row in scored_rows] == [
        bool(text) and score >= -0.22 for text, score in zip(texts, expected_scores)
    ]
    assert [row.kept for row in scored_rows] == [True] * 6 + [False] * 5


def test_drops_unseen_spam_regardless_of_length(spark, model):
    docs = create_documents_df(
        spark,
        [
            (1, generate_prose(200, 30)),
            (2, generate_prose(201, 3000)),
            (3, generate_spam(202, 30)),
            (4, generate_spam(203, 3000)),
        ],
    )
    filtered_df = drop_low_quality(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.collect() == docs.filter("doc_id < 3").collect()
    )


def test_empty_trusted_corpus_gives_zero_scores_that_pass_zero_threshold(spark):
    docs = create_documents_df(spark, [(1, generate_spam(1, 50))])
    empty_df = create_documents_df(spark, [])
    assert collect_sorted(
        evaluate_quality(docs, fit_quality_model(empty_df, docs), threshold=0),
        "score",
        "kept",
    ) == [(0, True)]
    assert (
        evaluate_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect()
        == []
    )


def test_held_out_accuracy(spark, data_dir):
    docs = read_documents(spark, data_dir)
    labelled_df = docs.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    model = fit_quality_model(
        labelled_df.filter("quality = 1 AND doc_id % 2 = 0"), docs
    )
    held_out = (
        evaluate_quality(labelled_df.filter("doc_id % 2 = 1"), model)
        .filter("NOT base_failed")
        .collect()
    )
    assert sum(row.kept == row.quality for row in held_out) >= 0.98 * len(held_out)


def test_quality_verdicts_query_matches_brute_force(spark, tiny_dir):
    rows = read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    assert collect_sorted(
        quality_verdicts(spark, tiny_dir), *BASE_COLUMNS
    ) == sort_rows(brute_force(*row) for row in rows)

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scorelake.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    sha256,
)
from tests.llm.corpus import (
    collect_sorted,
    create_documents_df,
    sort_rows,
    generate_prose,
)

LONG_TEXT = generate_prose(1, 50_000)
TEXTS = [
    None,
    "",
    " ",
    "Same",
    "sAME",
    "same ",
    "École",
    "éCOLE",
    "ÉCOLE",
    "K",
    "k",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + ".",
]
ROWS = [
    *enumerate(TEXTS),
    *((i, "hot") for i in range(100, 400)),
    (20, "twice"),
    (20, "twice"),
    (None, "same"),
]
ROWS += [(None, "no id")]


def groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    return [
        (ids, max((doc_id for doc_id in ids if doc_id is not None), default=None))
        for ids in ids_by_text.values()
    ]


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda content: F.length(content) % 2],
    ids=["sha256", "colliding"],
)
def test_groups_duplicates_by_full_content(spark, digest):
    marked_df = mark_exact_duplicates(
        create_documents_df(spark, ROWS), salts=4, digest=digest
    )
    expected = [
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids, keep_id in groups()
        for doc_id in ids
    ]
    assert collect_sorted(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(expected)


def test_keeps_one_unmodified_row_per_group(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and set(deduped_df.collect()) <= set(
        docs_df.collect()
    )
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(
        (keep_id,) for _, keep_id in groups()
    )


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []

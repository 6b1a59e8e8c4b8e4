"""Synthetic documents and helpers for the tests in this package."""

import os
import random
from pathlib import Path

from scorelake.runtime import create_small_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
block component_id content count digest document draw dropped features found in_0 kept label lines measured n_rows
position salt score slot start stream
""".split()
SCHEMA = ", ".join(
    [
        "doc_id long, text string, source string",
        *(f"{name} string" for name in CONFLICTING_COLUMNS),
    ]
)


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def words(seed, num_words):
    rng = random.Random(seed)
    syllables = "ba ché di fo gu ha jö ki lu ma né po ru sa ti vo".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def generate_prose(seed, num_words):
    return " ".join(words(seed, num_words))


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"new{seed}x{i}"
    return " ".join(tokens)


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples, plus extra columns, half null."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS[::2], "extra")
    records = [
        dict(zip(("doc_id", "text", "source"), row)) | extra_columns for row in rows
    ]
    return create_small_df(spark, records, SCHEMA).coalesce(partitions)


def collect_sorted(df, *columns):
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows):
    return sorted(rows, key=repr)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

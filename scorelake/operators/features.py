"""Build the training matrix from the latest fact rows and split it into train and test sets."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators.columns import require_columns
from scorelake.operators.facts import drop_incomplete
from scorelake.runtime import materialize
from scorelake.schema import FACT_KEY, FEATURES, LABEL

# Default seed and holdout percentage for both split functions.
SEED = 42
TEST_PERCENT = 20

# The threshold search extends the hash prefix by _DIGITS_PER_STEP hex digits until at most _FEW_ROWS rows match.
_DIGITS_PER_STEP = 3
_FEW_ROWS = 10_000


def select_training_features(
    games: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the key, date and season of complete rows, with the features and label cast to double."""
    numeric_cols = (*features, LABEL)
    require_columns(games, numeric_cols)
    complete_df = drop_incomplete(games, numeric_cols)
    return complete_df.selectExpr(
        *FACT_KEY,
        "game_date",
        "season",
        *(f"double({name}) AS {name}" for name in numeric_cols),
    )


def split_train_test(
    rows: DataFrame,
    keys: Sequence[str] = FACT_KEY,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test`` from a hash of each row's keys, so the split is stable when data is added or reordered."""
    hash_expr = f"bigint(conv(left(md5(concat_ws('|', '{seed}', {', '.join(keys)})), 8), 16, 10))"
    return rows.selectExpr("*", f"{hash_expr} % 100 < {test_percent} AS is_test")


def training_matrix(games: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the output of ``select_training_features`` with a deterministic train/test split."""
    split_df = split_train_test(select_training_features(games, features))
    return split_df.select(
        *FACT_KEY, "game_date", "season", "is_test", *features, LABEL
    )


def split_exact_fraction(
    rows: DataFrame,
    keys: Sequence[str] = FACT_KEY,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``keys`` columns with ``is_test`` set for exactly ``test_percent`` percent of rows, rounded up.

    Keys must be unique. The rows with the lowest key hashes form the test set. The hash threshold is found from
    histograms, which avoids a global sort or rank.
    """
    hash_expr = f"sha2(to_json(struct({seed} AS _seed, {', '.join(keys)})), 256)"
    hashed_df = materialize(rows.selectExpr(*keys, f"{hash_expr} AS ticket"))
    threshold = _find_hash_threshold(
        hashed_df.select("ticket"), Fraction(test_percent, 100)
    )
    return hashed_df.select(*keys, (F.col("ticket") <= threshold).alias("is_test"))


def _find_hash_threshold(hashed_df: DataFrame, fraction: Fraction) -> str:
    """Return the lowest hash with ``fraction`` of all hashes at or below it, or ``""`` if that selects no rows."""
    prefix, rank = "", None
    while True:
        candidates_df = hashed_df.filter(F.col("ticket").startswith(prefix))
        bins_df = candidates_df.groupBy(
            F.substring("ticket", 1, len(prefix) + _DIGITS_PER_STEP)
        ).count()
        histogram = sorted(bins_df.collect())
        if rank is None:
            rank = math.ceil(fraction * sum(count for _, count in histogram))
        if rank == 0:
            return ""
        if histogram[0][0] == prefix:
            raise ValueError("The keys of an exact split must be unique")
        for prefix, count in histogram:
            if rank <= count:
                break
            rank -= count
        if count <= _FEW_ROWS:
            return (
                hashed_df.filter(F.col("ticket").startswith(prefix))
                .orderBy("ticket")
                .take(rank)[-1]
                .ticket
            )

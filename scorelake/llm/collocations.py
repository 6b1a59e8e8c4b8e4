"""Collocations: frequent phrases whose parts mostly occur together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.frames import stage
from scorelake.llm.phrase_counts import PhraseCountConfig, count_phrases
from scorelake.operators.rows import lookup_join, add_row_numbers

# The score of a phrase whose parts always occur together.
MAX_SCORE = 1_000_000
SUBSUMPTION_PERCENT = 80


def mine_collocations(
    docs: DataFrame,
    config: PhraseCountConfig = PhraseCountConfig(),
    subsumption_percent: int = SUBSUMPTION_PERCENT,
) -> DataFrame:
    """Score each frequent multi-word phrase, per ``lang``, by its minimum Dice coefficient over all two-way splits.

    Returns the columns of ``count_phrases`` (see there for edge-case handling), plus ``score``, scaled to
    ``MAX_SCORE`` and rounded down; ``cut``, the number of words before the split (the smallest on ties);
    ``first_occurrences`` and ``rest_occurrences`` of the two parts; and the language's ``total_words``. A phrase is
    dropped if a longer frequent phrase containing it has at least ``subsumption_percent`` of its occurrences.
    """
    counts = count_phrases(docs, config)
    phrases = stage(
        _drop_subsumed_phrases(counts.filter("n_words > 1"), subsumption_percent)
    )
    split_sql = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - n_words))"
    parts_sql = f"array_prepend(flatten(transform(sequence(1, n_words - 1), cut -> {split_sql})), '')"
    parts = phrases.selectExpr("*", f"posexplode({parts_sql}) AS (place, part)")
    parts = lookup_join(
        parts,
        counts.selectExpr("lang", "phrase AS part", "occurrences AS seen"),
        ["lang", "part"],
    )
    part_counts = parts.groupBy(*phrases.columns).agg(
        F.expr("sort_array(collect_list(struct(place, seen))).seen AS seen")
    )
    split_score_sql = f"""named_struct(
      'score', cast(occurrences AS decimal(19)) * {2 * MAX_SCORE} DIV (seen[2 * cut - 1] + seen[2 * cut]),
      'cut', cut, 'first_occurrences', seen[2 * cut - 1], 'rest_occurrences', seen[2 * cut])"""
    weakest_split = F.expr(
        f"array_min(transform(sequence(1, n_words - 1), cut -> {split_score_sql}))"
    )
    return part_counts.withColumn("weakest", weakest_split).selectExpr(
        *phrases.columns, "weakest.*", "seen[0] AS total_words"
    )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per language with their ``rank``, ordered by score, occurrences and phrase bytes.

    The sort is distributed, so a large language never ends up in a single task.
    """
    ranked = add_row_numbers(
        collocations,
        [F.desc("score"), F.desc("occurrences"), "phrase"],
        "rank",
        within=["lang"],
    )
    return ranked.filter(F.col("rank") <= limit)


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    subphrases_sql = """flatten(transform(sequence(2, n_words - 1), size ->
      transform(sequence(size, n_words), last -> substring_index(substring_index(phrase, ' ', last), ' ', -size))))"""
    subphrases = phrases.filter("n_words > 2").selectExpr(
        "lang", f"explode({subphrases_sql}) AS phrase", "occurrences"
    )
    superphrase_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("occurrences").cast("decimal(19)").alias("within")
    )
    not_subsumed = (
        f"within IS NULL OR 100 * within < {percent} * cast(occurrences AS decimal(19))"
    )
    return (
        phrases.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("within")
    )

"""Removal of boilerplate lines by their templates, in built-in functions only.

Lines are parsed like log messages in a tree of fixed depth (He et al. 2017): first by their number of tokens, then by
their leading tokens. Each line also takes a wildcard branch, past its leading tokens to the next ones. Runs of digits
are variable from the start. A token's support is the number of its leaf's different lines that have it in the same
place, and it is shared if that is two or more. A line stands for several templates, whose constants are: its best
supported tokens; all its shared tokens; and all of those but any one. No share of the leaf is asked for, so a leaf
can hold any number of templates, and lines that differ in one place meet whatever else it holds. Unlike growing the
tree line by line, this does not depend on the order of the lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.frames import (
    ScratchSpace,
    restore_input_columns,
    salted_join,
    stash_input_columns,
    stage,
)
from scorelake.operators.rows import apply_bloom_filter

_WILDCARD = "<*>"
# A token with a letter and without a digit.
_WORD_PATTERN = r"(?<!\S)[^\s\d\p{L}]*+\p{L}[^\s\d]*+(?!\S)"
# The lowest bits of a token's hash hold its length up to this, and 0 if it has a wildcard.
_LENGTH_MASK = 0xFF


@dataclass(frozen=True)
class LineDedupConfig:
    """A template is boilerplate once ``min_documents`` documents hold it.

    The tree branches on ``leading_tokens`` tokens. Whole tokens may vary only if ``constant_percent`` of them do not,
    and if the constant ones without digits have ``constant_characters``. Two words often meet by chance, so a template
    with no more constants than that must also be filled in ``min_documents`` ways. Any other line is its own
    template: with its digits variable if it has a word without any, and else exactly as it is.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    constant_percent: int = 66
    constant_characters: int = 8


def drop_template_lines(
    docs: DataFrame, settings: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Every row of ``docs`` with all lines of recurring templates cut from ``text``, ``n_lines`` and ``dropped_lines``.

    Lines end at line feeds and are numbered from 0; tokens are separated by ASCII white space. Blank lines stay, and
    so do templates that recur only inside one document. A null text stays null and has no line; a text or line of any
    length is parsed whole. Rows with the same id, null included, and the same text are one document, and each gets
    its result. Input columns named like a result are replaced, and an empty table gives an empty result.
    """
    document = F.unhex(
        F.md5(
            F.concat_ws(
                ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
            )
        )
    )
    rows = stash_input_columns(
        docs, document=document, text=F.col("text").cast("string")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = _parse_lines(rows, settings.leading_tokens)
        leaves = (
            lines.groupBy("leaf")
            .agg(F.expr("count(*) AS n_rows"))
            .filter(f"n_rows >= {settings.min_documents}")
        )
        leaves = scratch.stage(leaves)
        lines = _salted_join_lines(
            apply_bloom_filter(lines, leaves, "leaf"), leaves, "leaf"
        )
        lines = scratch.stage(lines.withColumn("shape_id", F.xxhash64("leaf", "shape")))
        dropped = _salted_join_lines(
            lines.drop("shape"), _find_boilerplate(lines, settings, scratch), "shape_id"
        ).groupBy("document")
        dropped = stage(
            dropped.agg(F.expr("sort_array(collect_set(line_no)) AS dropped"))
        )
    cut = rows.join(dropped, "document", "left").withColumn(
        "lines", F.split("text", "\n")
    )
    left = F.expr(
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at]), '\n')"
    )
    return restore_input_columns(
        cut,
        docs,
        text=F.when(F.isnull("dropped"), F.col("text")).otherwise(left),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        dropped_lines=F.coalesce("dropped", F.array().cast("array<int>")),
    )


def _salted_join_lines(lines: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    return salted_join(lines, lookup, keys, ["document", "line_no"])


def _parse_lines(rows: DataFrame, leading_tokens: int) -> DataFrame:
    """Each non-blank line's shape, once for each leaf of the tree that it reaches."""
    lines = rows.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    shaped = lines.filter(F.col("line").rlike(r"\S")).select(
        "document", "line_no", _normalize_line(F.col("line")).alias("shape")
    )
    gaps = F.octet_length("shape") - F.octet_length(F.replace("shape", F.lit(" ")))
    shaped = shaped.withColumns(
        {"gaps": gaps, "leading": F.substring_index("shape", " ", leading_tokens)}
    )
    following = f"substr(substring_index(shape, ' ', {2 * leading_tokens + 1}), length(leading) + 1)"
    leaves = f"stack(2, xxhash64(gaps, leading), if(gaps < {leading_tokens}, NULL, xxhash64(gaps, {following})))"
    return shaped.selectExpr(
        "document", "line_no", "shape", f"{leaves} AS leaf"
    ).filter("leaf IS NOT NULL")


def _normalize_line(line: Column) -> Column:
    """The tokens between single blanks, with a wildcard for each run of digits if the line has a word."""
    untidy = (
        line.startswith(" ")
        | line.endswith(" ")
        | line.contains("  ")
        | line.rlike(r"[\x09-\x0D0-9]")
    )
    tidied = F.trim(F.regexp_replace(line, r"\s+", " "))
    return (
        F.when(~untidy, line)
        .when(line.rlike(_WORD_PATTERN), F.regexp_replace(tidied, r"\d+", _WILDCARD))
        .otherwise(tidied)
    )


def _find_boilerplate(
    lines: DataFrame, settings: LineDedupConfig, scratch: ScratchSpace
) -> DataFrame:
    """(shape_id, n_rows) for the different lines that stand for a recurring template."""
    templates = _extract_templates(lines, settings, scratch)
    enough = settings.min_documents
    # A line's further documents cannot change whether any of its templates has enough.
    number = F.row_number().over(Window.partitionBy("shape_id").orderBy("document"))
    holders = (
        lines.select("shape_id", "document")
        .distinct()
        .withColumn("number", number)
        .filter(f"number <= {enough}")
    )
    held = (
        templates.drop("n_rows")
        .join(holders, "shape_id")
        .groupBy("template", "is_short")
    )
    spread = held.agg(
        F.expr("count_if(number = 1) AS n_rows"),
        F.expr("count(DISTINCT document) AS documents"),
    )
    recurring = scratch.stage(
        spread.filter(f"if(is_short, least(documents, n_rows), documents) >= {enough}")
    )
    found = salted_join(templates, recurring, ["template"], ["shape_id"])
    return scratch.stage(found.select("shape_id", "n_rows").distinct())


def _extract_templates(
    lines: DataFrame, settings: LineDedupConfig, scratch: ScratchSpace
) -> DataFrame:
    """The templates of each different line, named by the XOR of the hashes of their constant tokens in their places."""
    shapes = lines.groupBy("leaf", "shape_id", "shape").agg(
        F.expr("count(*) AS n_rows")
    )
    length = (
        f"if(contains(token, '{_WILDCARD}'), 0, least(length(token), {_LENGTH_MASK}))"
    )
    field = f"xxhash64(leaf, place, token) & ~{_LENGTH_MASK} | {length}"
    fields = f"transform(split(shape, ' '), (token, place) -> {field}) AS fields"
    shapes = shapes.selectExpr("shape_id", "n_rows", fields)
    needed = f"int(greatest(({settings.constant_percent}L * size(fields) + 99) DIV 100, 1)) AS needed"
    shapes = scratch.stage(shapes.selectExpr("*", needed))
    tokens = shapes.selectExpr("shape_id", "posexplode(fields) AS (place, field)")
    support = scratch.stage(
        tokens.groupBy("field").agg(F.expr("count(*) AS n_rows")).filter("n_rows > 1")
    )
    supported = salted_join(
        tokens, support.selectExpr("*", "n_rows AS support"), ["field"], ["shape_id"]
    )
    ranked = supported.groupBy("shape_id").agg(
        F.expr(
            "sort_array(collect_list(struct(-support, place, field))).field AS shared"
        )
    )
    named = (
        shapes.drop("fields")
        .join(ranked, "shape_id")
        .filter("size(shared) >= needed")
        .selectExpr(
            "*",
            f"{_template_sql('shared')} AS whole",
            f"{_template_sql('slice(shared, 1, needed)')} AS best",
        )
    )
    but_one = f"named_struct('name', whole.name ^ field, 'length', whole.length - (field & {_LENGTH_MASK}))"
    fewer = f"if(size(shared) > needed, transform(shared, field -> {but_one}), array())"
    choices = (
        f"if(size(shared) > needed + 1, array(whole, best), array(whole)) || {fewer}"
    )
    general = named.selectExpr(
        "shape_id", "n_rows", "needed <= 2 AS is_short", f"inline({choices})"
    )
    general = general.filter(F.col("length") >= settings.constant_characters).drop(
        "length"
    )
    own = shapes.selectExpr(
        "shape_id", "n_rows", "false AS is_short", "shape_id AS template"
    )
    return scratch.stage(own.union(general))


def _template_sql(fields: str) -> str:
    """The ``name`` of the template with these constants, and their ``length``."""
    name = f"aggregate({fields}, 0L, (name, field) -> name ^ field)"
    length = (
        f"aggregate({fields}, 0L, (length, field) -> length + (field & {_LENGTH_MASK}))"
    )
    return f"named_struct('name', {name}, 'length', {length})"

"""Secret scanning: high-recall regexes find candidates, and a random forest filters out false positives.

The forest is trained on labelled findings. Features include the candidate's length, character classes and class
transitions, dictionary word coverage, file path and surrounding words.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.frames import (
    restore_input_columns,
    stash_input_columns,
    slice_batches,
)

# Maximum number of labelled findings used for training, sampled by content hash.
MAX_TRAINING_ROWS = 100_000
CONTEXT_CHARACTERS = 40

# Words that are common in identifiers, placeholders and prose, but rare in random strings.
DICTIONARY = """
abstract access account and api application array auth base buffer build cache change class client config connect
content context controller create data default delete demo dummy element enter environment error event example factory
fake field file for format function get handler here index info ing insert interface item key layout list load local
manager map message method model name none null number object option pass password path placeholder private provider
public read redacted replace request response result sample secret server service session set string system test text
that the this time tion todo token type update user value view with word write your
""".split()
# Known provider-specific API key prefixes.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "xoxp-",
)
# Context keywords that suggest a secret, and those that suggest a harmless random-looking string.
SECRET_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
PUBLIC_WORDS = (
    r"cache|checksum|commit|count|digest|etag|foreign|hash|length|md5|order|primary|public|revision|sha[-\d]|sort|trace"
    r"|type|uuid|version|\bid\b|_id"
)
# Path patterns for tests and examples, documentation, generated files, and configuration.
PATH_KINDS = (
    "test|spec|fixture|mock|example|sample",
    r"doc|readme|\.md",
    r"lock|\.sum|\.min\.",
    "env|conf|setting|deploy",
)

_ASSIGNMENT_PATTERN = r"(?::?=>?|:)[ \t]*+"
_URL_PASSWORD_PREFIX_PATTERN = r"://[^\s/:@]*+:"
_KEY_BLOCK_PATTERN = r"PRIVATE KEY(?: BLOCK)?-----"
# Matches a private key body; a URL password; any value assigned to a name containing a secret keyword; any other
# assigned value of 8+ characters; or a bare token of 16+ with a digit or uppercase letter after its first character.
_CANDIDATE_PATTERN = re.compile(
    rf"-----BEGIN [A-Z0-9 ]*?{_KEY_BLOCK_PATTERN}\s*+(?P<key>[\w+/=\\:,]++(?:(?:-|\s++)[\w+/=\\:,]++)*+)"
    rf"|{_URL_PASSWORD_PREFIX_PATTERN}(?P<password>[^\s/]+)@"
    rf"""|(?<![\w-])(?=[\w-]++["']?[ \t]*+[=:])(?>[\w-]*?(?i:{SECRET_WORDS}))[\w-]*+["']?[ \t]*+(?>{_ASSIGNMENT_PATTERN})"""
    r"""(?:"(?P<quoted>[^"\n]++)"|'(?P<single_quoted>[^'\n]++)'|(?:Basic |Bearer )?(?P<named>(?!//)[^\s"',;]++))"""
    rf"""|{_ASSIGNMENT_PATTERN}["']?(?P<assigned>(?!/)[^\s"',;=:]{{8,}}+={{0,2}})"""
    r"|(?<![\w+/-])(?=[\w+/-]{16})(?P<bare>[A-Za-z0-9][a-z_+/-]*+[A-Z0-9][A-Za-z0-9_+/-]*+={0,2})(?!\w)"
)
_FINDING_COLUMNS = ("value", "before", "after", "path")
_NEIGHBOUR_BUCKETS = 16
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class SecretFilter:
    forest: RandomForestClassificationModel
    dictionary: Sequence[str]


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``start``, ``end``, ``value``, ``before``, ``after`` and ``path``.

    Candidates are private keys, URL passwords, and values assigned to a name containing a secret keyword. Other values
    need 8+ characters after an assignment operator, or 16+ with a digit or uppercase letter after the first character.
    Offsets are in code points, and context is limited to the candidate's line. Label these rows to train a filter.

    Null or empty text yields no candidates, and long text is never truncated. Duplicate rows yield duplicate
    candidates, and null ids and paths are passed through. Other columns are ignored. Empty input returns no rows.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["doc_id", "start", "end", *_FINDING_COLUMNS]
        schema = pa.schema(
            zip(column_names, [pa.int64()] * 3 + [pa.string()] * len(_FINDING_COLUMNS))
        )
        for batch in slice_batches(batches, _SLICE_BYTES):
            rows = zip(*(column.to_pylist() for column in batch.columns))
            candidates = [
                (doc_id, *candidate, path)
                for doc_id, text, path in rows
                for candidate in _iter_candidates(text)
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(column_names, row)) for row in candidates], schema
            )

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    input_df = docs.select(
        F.col("doc_id").cast("long"), text, F.col(path_column).cast("string")
    ).toDF("id", "text", "path")
    return input_df.mapInArrow(
        scan_partition,
        f"doc_id long, start long, end long, {', '.join(f'{n} string' for n in _FINDING_COLUMNS)}",
    )


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = tuple(DICTIONARY),
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 30,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretFilter:
    """Train the random forest on at most ``max_rows`` distinct (value, before, after, path, is_secret) rows.

    Unlabelled rows are dropped, and other nulls are treated as empty strings. Raises ``ValueError`` unless both
    classes are present.
    """
    labelled_df = findings.select(
        *_FINDING_COLUMNS,
        F.col("is_secret").cast("boolean").cast("double").alias("label"),
    )
    sort_keys = (F.xxhash64(*labelled_df.columns), *labelled_df.columns)
    sampled_df = (
        labelled_df.filter("label IS NOT NULL")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    training_df = (
        _with_features(sampled_df, dictionary).select("features", "label").persist()
    )
    try:
        if training_df.select("label").distinct().count() < 2:
            raise ValueError(
                "Training needs findings labelled as secrets and findings labelled as harmless"
            )
        forest = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        return SecretFilter(forest.fit(training_df), dictionary)
    finally:
        training_df.unpersist()


def classify_findings(
    findings: DataFrame, model: SecretFilter, threshold: float = 0.5
) -> DataFrame:
    """Add the predicted ``probability`` and an ``is_secret`` flag (``probability >= threshold``) to each finding.

    Null strings are treated as empty, and long values are never truncated. Duplicate rows get identical results.
    Existing columns with the output names are overwritten. Empty input returns no rows.
    """
    features_df = _with_features(
        stash_input_columns(
            findings, **{name: F.col(name) for name in _FINDING_COLUMNS}
        ),
        model.dictionary,
    )
    scored_df = model.forest.transform(features_df)
    probability = vector_to_array("probability")[1]
    return restore_input_columns(
        scored_df, findings, probability=probability, is_secret=probability >= threshold
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    threshold: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Return each secret's ``doc_id``, ``start``, ``end``, ``probability``, masked ``preview`` and ``value_sha256``.

    Raw secrets are omitted from the output, and nothing is shuffled. Null or empty text yields no findings, a null path
    is treated as empty, and long text is never truncated. Rows are scanned independently, so duplicate rows yield
    duplicate findings and null ids are passed through. Other columns are ignored. Empty input returns no rows.
    """
    secrets = classify_findings(
        find_candidates(docs, path_column), model, threshold
    ).filter("is_secret")
    preview_expr = (
        "concat(left(value, least(4, length(value) DIV 5)), '...') AS preview"
    )
    return secrets.selectExpr(
        "doc_id",
        "start",
        "end",
        "probability",
        preview_expr,
        "sha2(value, 256) AS value_sha256",
    )


def _iter_candidates(text: str) -> Iterator[tuple[int, int, str, str, str]]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastgroup)
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        before = before.rstrip() if match.lastgroup == "key" else before
        yield start, end, text[start:end], before.rpartition("\n")[2], after.partition(
            "\n"
        )[0]


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    words = frozenset(word.lower() for word in dictionary)
    word_lengths = sorted({len(word) for word in words if word}, reverse=True)

    @F.arrow_udf("array<double>")
    def extract_features(
        value: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(
                column.fill_null("").to_pylist()
                for column in (value, before, after, path)
            )
        )
        features = [
            [
                *_extract_value_features(candidate),
                _dictionary_coverage(candidate, words, word_lengths),
                *_extract_context_features(*context),
            ]
            for candidate, *context in rows
        ]
        return pa.array(features, pa.list_(pa.float64()))

    return findings.withColumn(
        "features",
        array_to_vector(
            extract_features(*(F.col(n).cast("string") for n in _FINDING_COLUMNS))
        ),
    )


def _extract_value_features(value: str) -> list[float]:
    """Return length, entropy, vowel and hex ratios, a key prefix flag, and character class and transition ratios.

    The classes are lowercase, uppercase, digit and other, giving 16 possible transitions.
    """
    length = max(len(value), 1)
    char_classes = [
        0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3
        for char in value
    ]
    transitions = Counter(zip(char_classes, char_classes[1:]))
    return [
        len(value),
        -sum(
            count / length * log2(count / length) for count in Counter(value).values()
        ),
        sum(map(value.lower().count, "aeiou")) / length,
        sum(map(value.lower().count, "0123456789abcdef")) / length,
        float(value.startswith(KEY_PREFIXES)),
        sum(
            count
            for (from_class, to_class), count in transitions.items()
            if from_class != to_class
        )
        / length,
        *(char_classes.count(char_class) / length for char_class in range(4)),
        *(
            transitions[from_class, to_class] / length
            for from_class in range(4)
            for to_class in range(4)
        ),
    ]


def _dictionary_coverage(
    value: str, words: frozenset[str], word_lengths: Sequence[int]
) -> float:
    """Return the fraction of characters covered by dictionary words, using greedy longest-match."""
    text, pos, covered = value.lower(), 0, 0
    while pos < len(text):
        match_length = next(
            (
                len(text[pos : pos + length])
                for length in word_lengths
                if text[pos : pos + length] in words
            ),
            0,
        )
        pos, covered = pos + max(match_length, 1), covered + match_length
    return covered / max(len(text), 1)


def _extract_context_features(before: str, after: str, path: str) -> list[float]:
    """Return binary features for the path, the preceding syntax, and the two words before and one after a candidate."""
    # A URL password is identified by position rather than by name, so treat it as a "password:" assignment.
    if after.startswith("@"):
        before = re.sub(f"{_URL_PASSWORD_PREFIX_PATTERN}$", " password:", before)
    words_before = re.findall(r"[\w-]+", before.lower())[-2:]
    words_after = re.findall(r"[\w-]+", after.lower())[:1]
    buckets = {
        zlib.crc32(word.encode()) % _NEIGHBOUR_BUCKETS
        for word in words_before + words_after
    }
    context_windows = (
        " ".join(words_before[-1:]),
        " ".join(words_before + words_after),
    )
    indicators = [
        *(re.search(pattern, path.lower()) for pattern in PATH_KINDS),
        re.search(f"""{_ASSIGNMENT_PATTERN}["']?$""", before),
        re.search(f"{_KEY_BLOCK_PATTERN}$", before),
        before.endswith(("'", '"')),
        *(
            re.search(pattern, text)
            for pattern in (SECRET_WORDS, PUBLIC_WORDS)
            for text in context_windows
        ),
        *(bucket in buckets for bucket in range(_NEIGHBOUR_BUCKETS)),
    ]
    return [float(bool(indicator)) for indicator in indicators]

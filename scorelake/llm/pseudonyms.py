"""Format-preserving pseudonymization of PII.

Only texts that may contain PII are sent to Python, where each value is validated and permuted within the valid
values of its kind. The permutation depends only on the key, so equal values get equal pseudonyms across documents
and runs without a lookup table or a shuffle, and anyone with the key can reverse it.
"""

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.feistel import FeistelCipher
from scorelake.llm.frames import restore_input_columns, stash_input_columns
from scorelake.llm.personal_formats import PII_PATTERN, PII_FORMATS

# Every PII value contains a match of this regex, which behaves the same in Java and Python.
_PII_PREFILTER_PATTERN = "[0-9@]|:[A-Fa-f]"


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, adding their ``kinds`` in order and their count ``n_pseudonyms``.

    Supports email addresses, IBANs, dates from 1900 to 2099, IP addresses, US social security numbers, phone numbers
    and payment cards. If a span fails checksum, calendar or range validation, all shorter and later spans are tried.
    The same value in another layout gets the same pseudonym in that layout. ``restore`` reverses the mapping given the
    same key. When valid spans overlap the first is used, so a card that directly follows four other digits can be
    misparsed when pseudonymizing or restoring; a preceding year is not treated as the start of a card.

    Null and empty texts are returned unchanged with no pseudonyms, and long texts are not truncated. Rows are processed
    independently, so duplicate rows get the same result and nulls in other columns have no effect. Input columns that
    share a name with an output column are overwritten, and empty input produces an empty result.
    """
    cipher = FeistelCipher(key, restore)

    @F.arrow_udf("struct<text: binary, kinds: array<string>>")
    def replace_pii(texts: pa.Array) -> pa.Array:
        replace_cached = cache(lambda line: _replace(line, cipher))
        rows = []
        for text in texts.cast(pa.binary()).to_pylist():
            lines = (
                []
                if text is None
                else list(
                    map(
                        replace_cached,
                        text.decode(errors="surrogateescape").split("\n"),
                    )
                )
            )
            new_text = "\n".join(line for line, _ in lines)
            kinds = [kind for _, line_kinds in lines for kind in line_kinds]
            rows.append(
                (new_text.encode(errors="surrogateescape") if kinds else None, kinds)
            )
        return pa.array(
            rows, pa.struct([("text", pa.binary()), ("kinds", pa.list_(pa.string()))])
        )

    text, kinds = F.col("text"), F.col("found.kinds")
    result_df = stash_input_columns(docs, text=text.cast("string")).withColumn(
        "found", replace_pii(F.when(text.rlike(_PII_PREFILTER_PATTERN), text))
    )
    new_text = F.coalesce(F.col("found.text").cast("string"), text)
    return restore_input_columns(
        result_df, docs, text=new_text, kinds=kinds, n_pseudonyms=F.size(kinds)
    )


def derive_content_key(docs: DataFrame) -> bytes:
    """Derive a key from all texts in ``docs``, independent of row order and partitioning. Null texts are ignored.

    An attacker who sees only the pseudonyms must guess every replaced value at once to recover the key. It is only
    secure if many values are unknown to the attacker. Otherwise, or to link several corpora, use a random key.
    """
    digests = docs.select(F.sha2(F.col("text").cast("string"), 256).alias("digest"))
    sum_exprs = (
        f"sum(cast(conv(substr(digest, {start}, 16), 16, 10) AS decimal(38)))"
        for start in range(1, 64, 16)
    )
    return sha256(
        " ".join(map(str, digests.selectExpr(*sum_exprs).first())).encode()
    ).digest()


def _replace(line: str, cipher: FeistelCipher) -> tuple[str, list[str]]:
    """Return the pseudonymized line and the kind of each replaced value."""
    parts = []
    kinds = []
    last_end = 0
    position = 0 if re.search(_PII_PREFILTER_PATTERN, line) else len(line)
    while candidate := PII_PATTERN.search(line, position):
        position = candidate.start() + 1
        if valid_match := next(
            _iter_pii_matches(line, candidate.start(), cipher), None
        ):
            kind, position, pseudonym = valid_match
            parts += [line[last_end : candidate.start()], pseudonym]
            kinds.append(kind)
            last_end = position
    return "".join(parts) + line[last_end:], kinds


def _iter_pii_matches(
    line: str, start: int, cipher: FeistelCipher
) -> Iterator[tuple[str, int, str]]:
    """Yield the kind, end offset and pseudonym of each valid match at ``start``, longest first within each format."""
    for kind, body, end, rule in PII_FORMATS:
        limit = len(line)
        while match := body.match(line, start, limit):
            if end.match(line, match.end()) and (pseudonym := rule(match[0], cipher)):
                yield kind, match.end(), pseudonym
            limit = match.end() - 1

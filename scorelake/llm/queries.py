"""The operators with their production settings, as jobs on a folder that holds ``documents.parquet``.

Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names, unless one is given.
The constants state some results in DuckDB's SQL, for tests.
"""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm.collocations import mine_collocations, top_collocations
from scorelake.llm.exact_dedup import mark_exact_duplicates
from scorelake.llm.frames import semi_join_documents, stage
from scorelake.llm.jaccard_join import jaccard_components
from scorelake.llm.line_dedup import drop_template_lines
from scorelake.llm.mixing import Mixture, ranked_mixture, schedule_sources
from scorelake.llm.piece_lattice import PieceModel
from scorelake.llm.pseudonyms import derive_content_key, pseudonymize
from scorelake.llm.quality import QualityModel, fit_quality_model, evaluate_quality
from scorelake.llm.quality_classifier import (
    add_text_statistics,
    score_quality,
    train_quality_classifier,
)
from scorelake.llm.sampled_pieces import sample_pieces
from scorelake.llm.secret_scan import find_candidates, scan_secrets, train_secret_filter
from scorelake.llm.suffix_dedup import remove_repeated_spans
from scorelake.llm.token_files import read_token_files, write_token_files
from scorelake.llm.whitening import fit_whitening, identity_error, whiten
from scorelake.runtime import new_work_dir

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.scorelake.pseudonym.secret"

EXACT_COPIES_SQL = """
WITH folded AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY content)
"""
NEAR_COPY_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
  FROM split WHERE len(words) > 0
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
  SELECT one.doc_id AS source, other.doc_id AS target FROM sized AS one JOIN sized AS other USING (shingle)
  GROUP BY source, target, one.size, other.size HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached (doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles, min(other) AS component_id
FROM reached GROUP BY doc_id
"""
BEST_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
  )), '[^\x20\x09]+') AS words
  FROM documents
), seen AS (
  SELECT lang, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS words
  FROM pieces, range(1, 5) AS sizes (size)
), counts AS (
  SELECT lang, words, count(*) AS a FROM seen GROUP BY ALL HAVING a >= 30
), longer AS (
  SELECT lang, words[first : last] AS words, max(a) AS a FROM counts, range(1, 4) AS f (first), range(2, 5) AS l (last)
  WHERE last <= len(counts.words) AND last - first + 1 BETWEEN 2 AND len(counts.words) - 1 GROUP BY ALL
), cuts AS (
  SELECT lang, words, counts.a, unnest(range(1, len(words))) AS k FROM counts LEFT JOIN longer USING (lang, words)
  WHERE 100 * coalesce(longer.a, 0) < 80 * counts.a
), weakest AS (
  SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.a, head.a AS l, rest.a AS r,
         (2000000::HUGEINT * cuts.a // (l + r))::BIGINT AS score
  FROM cuts JOIN counts AS head ON (head.lang, head.words) = (cuts.lang, cuts.words[: k])
            JOIN counts AS rest ON (rest.lang, rest.words) = (cuts.lang, cuts.words[k + 1 :])
  QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def labelled_quality_model(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> QualityModel:
    """The quality model whose trusted texts are the ``docs`` that ``labels.parquet`` calls good and not toxic."""
    trusted_labels = spark.read.parquet(f"{input_dir}/labels.parquet").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    texts = docs.select("doc_id", "text")
    return fit_quality_model(semi_join_documents(texts, trusted_labels), texts)


def piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def near_copy_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at a Jaccard threshold of 0.75."""
    return jaccard_components(read_documents(spark, input_dir))


def repeated_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining content."""
    return remove_repeated_spans(read_documents(spark, input_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def without_template_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template appears in at least five documents."""
    cleaned_df = drop_template_lines(read_documents(spark, input_dir))
    return cleaned_df.selectExpr(
        "doc_id", "text", "n_lines", "size(dropped_lines) AS n_dropped"
    )


def stored_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to range-coded token files, then read back each document's offset and checksum."""
    output_dir = output_dir or new_work_dir(spark)
    write_token_files(
        read_documents(spark, input_dir),
        output_dir,
        _tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def pseudonymous_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key configured in ``PSEUDONYM_KEY_SETTING``.

    If unset, the key comes from ``derive_content_key``, so reruns on the same documents produce the same pseudonyms.
    """
    docs = read_documents(spark, input_dir)
    secret = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    pseudonymized_df = pseudonymize(
        docs, derive_content_key(docs) if secret is None else secret.encode()
    )
    return pseudonymized_df.select(
        "doc_id", "text", "n_pseudonyms", F.array_join("kinds", ",").alias("kinds")
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, trusted-to-corpus likelihood ratio and filter decision."""
    docs = read_documents(spark, input_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = evaluate_quality(
        docs, labelled_quality_model(spark, docs, input_dir)
    )
    return evaluated_df.select("doc_id", *count_columns, "base_failed", "kept", "score")


def source_schedule(
    spark: SparkSession,
    input_dir: str,
    weights: Mapping[str | None, int] | None = None,
    block_size: int = 1,
) -> DataFrame:
    """Return each document's position in a source mixture with integer target ``weights``, such as token budgets.

    The mixture ends when any source is exhausted. By default, the k-th largest source is weighted by 1 / sqrt(k).
    """
    docs = read_documents(spark, input_dir).select("doc_id", "source")
    mixture = ranked_mixture(docs) if weights is None else Mixture(weights)
    return schedule_sources(docs, mixture._replace(block_size=block_size))


def secret_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all candidate secrets in the documents. Label a subset with ``is_secret`` to train the scanner."""
    return find_candidates(read_documents(spark, input_dir))


def found_secrets(
    spark: SparkSession, input_dir: str, findings: DataFrame | str | None = None
) -> DataFrame:
    """Detect secrets in the documents with a random forest trained on labelled ``secret_candidates`` rows.

    ``findings`` supplies those rows as a DataFrame or Parquet path. Defaults to ``findings.parquet`` in ``input_dir``.
    """
    if not isinstance(findings, DataFrame):
        findings = spark.read.parquet(findings or f"{input_dir}/findings.parquet")
    return scan_secrets(read_documents(spark, input_dir), train_secret_filter(findings))


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicate texts, ignoring ASCII case, and flag the document to keep in each group."""
    marked_df = mark_exact_duplicates(read_documents(spark, input_dir))
    return marked_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def sampled_segmentations(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampled SentencePiece ids and whether they round-trip to the original text."""
    return sample_pieces(read_documents(spark, input_dir), piece_model(tokenizer_dir))


def whitened_embeddings(
    spark: SparkSession, input_dir: str, components: int = 8
) -> DataFrame:
    """Return the top whitened components of ``embeddings.parquet``, one row per valid vector and ``component``.

    Values are first quantized in steps of 1/1024 and given a large offset, so that every engine starts from the same
    integers and numerically unstable centring is exposed. ``deviation`` is the squared distance from the mean times
    ``n`` squared. It overflows a long at a few million vectors and becomes null; ``wide_deviation`` has 38 digits of
    precision. Vectors with a value too large to quantize are treated as invalid.
    """
    quantize_expr = f"transform(embedding, c -> if(abs(c) < {1 << 52}, floor(1024 * double(c)) + 100000, NULL))"
    vectors = spark.read.parquet(f"{input_dir}/embeddings.parquet").selectExpr(
        "vec_id", f"{quantize_expr} AS embedding"
    )
    model = fit_whitening(vectors, components)
    whitened_df = stage(whiten(vectors, model)).filter("whitened IS NOT NULL")
    deviation_df = whitened_df.withColumn(
        "wide_deviation", _scaled_deviation(whitened_df, model.count)
    )
    return deviation_df.select(
        "vec_id", "wide_deviation", F.posexplode("whitened")
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.expr(
            f"bigint(if(wide_deviation < {1 << 63}, wide_deviation, NULL)) AS deviation"
        ),
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(whitened_df, len(model.variances))).alias(
            "identity_error"
        ),
        "wide_deviation",
    )


def best_collocations(
    spark: SparkSession, input_dir: str, limit: int = 2000
) -> DataFrame:
    """Return the top ``limit`` phrases per language by cohesion, among 2- to 4-grams with at least 30 occurrences.

    ``a`` is the phrase count, ``l`` and ``r`` count the two sides of its lowest-scoring split, and ``n`` is the
    language's total word count.
    """
    return top_collocations(
        mine_collocations(read_documents(spark, input_dir)), limit
    ).selectExpr(
        "lang",
        "rank",
        "phrase",
        "occurrences AS a",
        "first_occurrences AS l",
        "rest_occurrences AS r",
        "total_words AS n",
        "score",
    )


def learned_quality(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Each document's probability of good quality, learned from ``labels.parquet``, and whether it is predicted good.

    The labels of a fifth of the ids, those ``held_out``, are not learned from, so they can measure the scores.
    """
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    features_df = stage(
        add_text_statistics(read_documents(spark, input_dir)).select(
            "doc_id", "statistics"
        )
    )
    training_labels = (
        spark.read.parquet(f"{input_dir}/labels.parquet")
        .filter(~is_held_out)
        .select("doc_id", "quality")
    )
    scored_df = score_quality(
        features_df,
        train_quality_classifier(features_df.join(training_labels, "doc_id")),
    )
    prediction = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def _scaled_deviation(vectors: DataFrame, n: int) -> Column:
    """Sum ``(n * x - S) ** 2`` over a vector's integer elements x, where S is that dimension's sum over ``n`` vectors.

    With S = n * quotient + remainder and y = x - quotient, the sums over y fit in longs and only the final step
    needs decimals.
    """
    dimension_sums = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(19)")))
    )
    divmod_pairs = [
        divmod(int(total), n) for _, total in sorted(dimension_sums.collect())
    ]
    quotients, remainders = (
        F.lit([pair[i] for pair in divmod_pairs]).cast("array<long>") for i in range(2)
    )
    centred = F.zip_with(
        "embedding", quotients, lambda x, quotient: F.try_subtract(x, quotient)
    )

    def to_decimal(value: int) -> Column:
        return F.lit(str(value)).cast("decimal(38)")

    def scaled_dot_product(factor: int, other: Column) -> Column:
        products = F.zip_with(centred, other, lambda x, y: F.try_multiply(x, y))
        total = F.aggregate(
            products,
            F.lit(0).cast("long"),
            lambda acc, product: F.try_add(acc, product),
        )
        return F.try_multiply(to_decimal(factor), total)

    return (
        scaled_dot_product(n * n, centred)
        - scaled_dot_product(2 * n, remainders)
        + to_decimal(sum(rem * rem for _, rem in divmod_pairs))
    )


def _tokenizer_file(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)

"""Build a mixed, tokenised training corpus from raw documents. Each stage is written to Parquet before the next runs.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages but the last only
filter ``docs``, preserving any extra columns regardless of name. All stages process texts of any length without
truncation, return an empty result for empty input, and treat duplicate rows identically unless noted otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from scorelake.llm.exact_dedup import drop_exact_duplicates
from scorelake.llm.frames import stage
from scorelake.llm.jaccard_join import drop_near_duplicates
from scorelake.llm.mixing import damped_mixture, mix_sources, schedule_sources
from scorelake.llm.quality import drop_low_quality
from scorelake.llm.queries import labelled_quality_model, piece_model, read_documents
from scorelake.llm.sampled_pieces import sample_pieces


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or low-likelihood.

    The score threshold is inclusive. Duplicate rows all contribute to the model and are kept or dropped together.
    """
    return drop_low_quality(docs, labelled_quality_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text equals empty text, and identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with no words or a null id are kept. Duplicate rows are kept or dropped together, by id.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources larger than the mean to their mixture weights. Null is treated as its own source.

    Each duplicate row gets its own position, and ties between scheduling deadlines are broken by source sort order.
    """
    return mix_sources(docs, damped_mixture(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's sampled piece ids, verified by decoding, with its ``source`` and ``position`` in the mixture.

    Row order is lost between stages, but source sizes after mixing match their weights, so rescheduling all rows
    restores their positions. Null or empty text yields no pieces; duplicate rows get the same ids and distinct positions.
    """
    scheduled_docs = schedule_sources(
        docs.select("doc_id", "source", "text"), damped_mixture(docs, exponent=1)
    )
    return sample_pieces(scheduled_docs, piece_model(), keep=["source", "position"])


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mix_sources", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` and return the last one's rows. Train in the order of ``position``."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that processes the previous stage's full output.
`sf_dir` is the directory containing the `documents` and `labels` tables. Every stage except the
last preserves its input columns, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import jaccard, language, packing, quality, secrets
from lendspark.llm.queries import read_table, build_token_pieces
from lendspark.sources.scratch import stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have low language ID confidence."""
    return language.filter_by_language_confidence(
        docs, language.fit_language_model(docs)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive, or dissimilar to the trusted labeled documents."""
    trusted_docs = quality.select_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, trusted_docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the first per group."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials and recompute `n_chars`. No documents are dropped."""
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of 2,048 tokens.

    Each piece keeps its token `ids`, so `packing.assemble_sequences` needs only this result.
    """
    return packing.pack_pieces(build_token_pieces(docs))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs

"""Queries that run the corpus operators on a folder of tables, using production settings.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) and `embeddings` (vec_id, embedding), each stored as `NAME.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import (
    class_lm,
    jaccard,
    language,
    licenses,
    neighbours,
    packing,
    pieces,
    quality,
    secrets,
    sharding,
)
from lendspark.sources.files import Folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
COUNTED_SECRET_KINDS = ("assign", "access", "hex")
NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
NUM_FOLDS = 5
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning a single small file so it doesn't run as one task."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if (
        len(df.inputFiles()) > 1
        or Folder(spark, folder).size_of(f"{name}.parquet") > ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold (of five). A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(fold)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the licences that each document declares and the most restrictive of their terms."""
    scanned_df = licenses.scan_licenses(read_table(spark, folder, "documents"))
    return scanned_df.select("doc_id", "licenses", "license_terms", "license_matches")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    query_vectors = embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), query_vectors, NUM_NEIGHBOURS
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest for three kinds."""
    scanned_df = secrets.find_secrets(read_table(spark, folder, "documents"))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    counted_spans = F.filter(
        "secrets", lambda span: span["kind"].isin(*COUNTED_SECRET_KINDS)
    )
    return scanned_df.select(
        "doc_id",
        *[count_secrets(kind).alias(f"n_{kind}") for kind in COUNTED_SECRET_KINDS],
        F.sha2(format_spans(counted_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, heuristically minimising their number."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the placement of each document chunk, with a checksum instead of its token ids."""
    return packing.pack_pieces(build_token_pieces(docs).drop("ids"))


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk each document, returning each chunk's token `ids` and their checksum."""
    return packing.tokenize_and_chunk(docs, PACKING_TOKENIZER).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def class_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text with a class-based bigram model trained on four of the five folds."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1)
    model = class_lm.fit_class_model(docs.where(~held_out))
    return class_lm.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every text with a classifier trained on four of the five folds."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text as piece ids and check whether decoding reproduces the original."""
    encoded_df = pieces.encode_pieces(
        read_table(spark, folder, "documents"), PIECE_MODEL
    )
    return pieces.decode_pieces(encoded_df, PIECE_MODEL).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Transitively cluster documents with Jaccard similarity >= 90% on three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return jaccard.similarity_classes(
        jaccard.build_index(docs, shingle_words=3, percent=90)
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every document on its text statistics and similarity to trusted documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted_df = quality.select_trusted_documents(
        docs, read_table(spark, folder, "labels")
    )
    return quality.evaluate_quality(
        docs, quality.fit_quality_model(docs, trusted_df)
    ).drop("text")


def jump_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard (of 16), a slot in it, and its shard after resharding to 17."""
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, NUM_SHARDS).select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )

"""Queries that apply each corpus operator to a full table, called as ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.chat import render_maximal_chats
from worklens.llm.decontamination import mark_contaminated
from worklens.llm.near_duplicates import cluster_near_duplicates
from worklens.llm.neighbours import build_index, search
from worklens.llm.packing import tokenize_into_pieces, assign_sequences
from worklens.llm.repeats import find_repeated_spans
from worklens.llm.sharding import assign_shards
from worklens.llm.tokens import Vocabulary, count_tokens, load_tokenizer_vocabulary
from worklens.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from worklens.llm.warc import list_captures, read_chunks, write_archives
from worklens.sources.scratch import new_output_path
from worklens.sources.tables import read_parquet, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_ID = 2
NUM_SHARDS = 40
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_FOLDS = 5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return load_tokenizer_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% fold excluded from training; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    return train_toxicity(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a sequence, replacing its token ids with their checksum."""
    pieces = tokenize_into_pieces(
        docs, load_default_vocabulary(tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return assign_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def round_trip_warc_pages(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the captures."""
    output_path = output_path or new_output_path(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), output_path)
    return list_captures(read_chunks(spark, output_path)).drop("record_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    return mark_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read(spark, data_dir, "documents")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find its top 20 neighbours by inner product in the full table."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return search(build_index(embeddings), queries, NUM_NEIGHBOURS)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over 512 tokens."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), load_default_vocabulary(tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's repeats of 400 bytes or more and hash the remaining text."""
    return find_repeated_spans(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations that are not a prefix of a longer one, rendered as ChatML."""
    return render_maximal_chats(read(spark, data_dir, "conversations"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards balanced by byte size.

    This strategy (``law``) gives no guarantees when a shard is added, so ``grown_shard`` is null.
    """
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assignments = assign_shards(read(spark, data_dir, "documents"), NUM_SHARDS)
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece when packed into 1,024-token sequences."""
    return build_packing_layout(read(spark, data_dir, "documents"), tokenizer_dir)

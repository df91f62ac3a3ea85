"""Entry points over a data root: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import (chat_format, html_text, piece_codec, quality_rules, sharding, shingle_join, source_mix,
                           token_files, toxicity, vector_codes, vector_groups)
from stockroom.session import scratch_path
from stockroom.sources.tables import read_table

TOXIC_FROM = 0.3


def tokenizer(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(key: Column) -> Column:
    """One document in four, by checksum of its id, is never learnt from."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, learnt from the labels of three quarters of them."""
    scores = toxicity.score(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                            ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into pieces and decode them, with digests of both."""
    return piece_codec.round_trip_digests(read_table(spark, root, "documents"), tokenizer("piece_bpe_32k.model"))


def byte_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Deal all documents to shards of near-equal bytes, equal texts together."""
    rows = sharding.shard_by_bytes(read_table(spark, root, "documents"), shards)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return html_text.main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules."""
    judged = quality_rules.judge(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def weighted_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mix.mix(read_table(spark, root, "documents"), source_mix.cycle_weights)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share at least three quarters of their five-word shingles, as groups."""
    return shingle_join.near_copies(read_table(spark, root, "documents"))


def stored_tokens(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every document's token ids and read back where they are, with checksums."""
    path = path or scratch_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, root, "documents"), tokenizer("word_bpe_49k.json"), path)
    return token_files.token_index(spark, path).drop("part").join(token_files.token_checksums(spark, path), "doc_id")


def chat_turns(conversations: DataFrame) -> DataFrame:
    """Format every conversation for training and read turns and trained text back."""
    chats = chat_format.format_paths(chat_format.best_paths(chat_format.thread(conversations, "conv_id", "turn")))
    read = chats.select("tree", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                        chat_format.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    length = lambda c: F.length(c).cast("long")
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), length("trained").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), length("formatted").alias("formatted_chars"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and the one kept of each."""
    return vector_groups.near_groups(read_table(spark, root, "embeddings"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-part codes of all embeddings, with their errors and the codebooks' digest."""
    return vector_codes.compress(read_table(spark, root, "embeddings")).drop("label")

"""From raw documents to token ids for training, one operator at a time.

Every stage takes the rows that the one before it kept, and its result is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import piece_codec, quality_rules, shingle_join, source_mix, toxicity
from stockroom.llm.jobs import TOXIC_FROM, held_out, tokenizer
from stockroom.session import saved
from stockroom.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.kept_rows(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    scores = toxicity.score(docs, read_table(spark, root, "labels"), ~held_out(F.col("doc_id")))
    toxic = scores.where(F.col("score") >= TOXIC_FROM).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    others = shingle_join.near_copies(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice.

    Rows that share an id are taken equally often, as often as the mix takes any of them.
    """
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = source_mix.mix(docs, source_mix.cycle_weights).groupBy("doc_id").agg(
        F.max(copies).alias("_copies")).where("_copies > 0")
    return docs.join(taken, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    ids = piece_codec.encode_pieces(docs, tokenizer("piece_bpe_32k.model"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

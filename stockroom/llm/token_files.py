"""Token ids as Parquet list columns, in order of documents, and reading them back.

Ids are stored delta-encoded in small row groups with page indexes, beside each
document's key and number of tokens: a reader of lengths skips the ids, and one
that looks for some documents reads only their pages.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.llm.text_arrays import SpanIds


CACHED_PARTS = 200_000
WHITE_SPACE = " \t\n\x0b\f\r"
# Version 2 pages hold integers as deltas; row groups of 8 MB are small enough to skip.
FORMAT = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false", "parquet.block.size": str(8 << 20),
          "parquet.page.size": str(256 << 10), "compression": "zstd"}


class WordCodec:
    """Encodes as a ``tokenizers`` file whose tokens never span white space, and which
    lower-cases; each distinct word goes through the library once."""

    # A word may be cut before its closing marks, but apostrophes bind letters.
    TAIL = re.compile(r"(?<=[0-9A-Za-z])[.,!?;:]+$")

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(file)
        self.parts: dict[str, tuple[int, ...]] = {"": ()}
        self.spans = SpanIds(self._encode_new)

    def _encode_new(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        if len(self.parts) > CACHED_PARTS:
            self.parts = {"": ()}
        known, split = self.parts, []
        for word in map(str.strip, words, repeat(WHITE_SPACE)):
            if word.isascii() and word.isalpha():
                split.append((word.lower(), ""))
                continue
            core = self.TAIL.sub("", word) if "<|" not in word else word
            split.append((core.lower() if core.isascii() and "<|" not in core else core, word[len(core):]))
        new = list({part for parts in split for part in parts if part not in known})
        # Words of a-z are normal and whole already, so only merging is left to do.
        plain = {part for part in new if part.isascii() and part.isalpha()}
        other = [part for part in new if part not in plain]
        for part in plain:
            known[part] = tuple([token.id for token in self.library.model.tokenize(part)])
        for part, encoding in zip(other, self.library.encode_batch_fast(other, add_special_tokens=False), strict=True):
            known[part] = tuple(encoding.ids)
        return (known[core] + known[tail] for core, tail in split)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, offsets) for consecutive blocks of texts: a block's text i has
        ``ids[offsets[i]:offsets[i + 1]]``."""
        for _, ids, offsets in self.spans.blocks(texts):
            yield ids, offsets


@lru_cache(maxsize=1)
def shared_codec(file: str) -> WordCodec:
    """One codec for each Python worker, so that later tasks know the words of earlier ones."""
    return WordCodec(file)


def write_tokens(df: DataFrame, tokenizer_file: str, path: str, end_id: int = 1, key: str = "doc_id",
                 text: str = "text") -> None:
    """Write (key, n_tokens, ids, part) for every row of ``df`` in ascending order of keys.

    A null text is empty.  Every document ends with ``end_id``.  ``part`` is the
    number of the file's range of keys.  Texts may be of any length.
    """
    schema = f"{key} long, n_tokens long, ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(tokenizer_file)
        for batch in batches:
            at = 0
            for ids, offsets in codec.encode(batch[1]):
                ids = np.insert(ids, offsets[1:], end_id)
                ends = offsets + np.arange(len(offsets))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                keys, at = batch[0].slice(at, len(lists)), at + len(lists)
                yield pa.RecordBatch.from_arrays([keys, pa.array(np.diff(ends)), lists], names=[key, "n_tokens", "ids"])

    ordered = df.select(F.col(key).cast("long").alias(key), F.col(text).alias("_text")).repartitionByRange(
        key).sortWithinPartitions(key)
    (ordered.mapInArrow(encode, schema).withColumn("part", F.spark_partition_id())
     .write.options(**FORMAT).parquet(path))


def token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, part): where each document's ids begin among all ids.

    Only lengths are read.  Each range of keys is summed first, so no task sees
    more than one range.
    """
    rows = spark.read.parquet(path).select(key, "n_tokens", "part")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_all")).select(
        "part", F.coalesce(F.sum("_all").over(before(Window.orderBy("part"))), F.lit(0)).alias("_first"))
    inside = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy(key))), F.lit(0))
    return (rows.withColumn("_inside", inside).join(F.broadcast(parts), "part")
            .select(key, (F.col("_first") + F.col("_inside")).alias("start"), "n_tokens", "part"))


def token_checksums(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, ids_crc32) from the stored ids, as little-endian unsigned 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch[1]
            ids = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)).tolist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(sums, pa.int64())], names=[key, "ids_crc32"])
    return spark.read.parquet(path).select(key, "ids").mapInArrow(digest, f"{key} long, ids_crc32 long")

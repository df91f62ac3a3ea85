"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text_arrays import Block, blocks
from stockroom.session import saved

# Labelled texts used for fitting, at most; scoring reads every text.
FIT_ROWS = 20_000
FIT_PARTS = 8
MOST_STEMS = 5_000
STEM_BYTES = (4, 5, 6, 7)
NEAR_WORDS = 5
# Forms of address in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "you're", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu",
                 "te", "toi", "ton", "tes", "vous", "votre", "ti", "tus", "eres", "usted")
FEATURES = ("lexicon_density", "lexicon_hits", "lexicon_near_second_person", "second_person", "capitals", "shouted",
            "exclamations", "punctuation", "obfuscated", "words")


def _code(word: str) -> int:
    return int.from_bytes(word.encode()[:7].ljust(7, b"\0"), "little")


def _word_codes(block: Block) -> np.ndarray:
    """The first seven bytes of each word, A-Z as a-z, as one number; shorter words end in zeros."""
    padded = np.append(block.data, np.zeros(8, dtype=np.uint8))
    length = block.ends - block.starts
    out = np.zeros(len(length), dtype=np.int64)
    for k in range(7):
        byte = padded[block.starts + k].astype(np.int64)
        byte += 32 * ((byte >= 65) & (byte <= 90))
        out |= np.where(k < length, byte, 0) << (8 * k)
    return out


def _stems(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each stem length, the words' stems, marked with that length."""
    for length in STEM_BYTES:
        yield (codes & ((1 << 8 * length) - 1)) | (length << 56)


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return (sums[first[1:]] - sums[first[:-1]]).astype(np.float64)


def text_features(block: Block, lexicon: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text; ``lexicon`` holds sorted stems.  A text
    without words has zeros."""
    data, first = block.data, block.first
    codes = _word_codes(block)
    hit = np.zeros(len(codes), dtype=bool)
    for stems in _stems(codes):
        hit |= np.isin(stems, lexicon)
    address = np.isin(codes, [_code(word) for word in SECOND_PERSON])
    # Words since and until the nearest form of address, within the text or not far off it.
    at = np.flatnonzero(address)
    near = np.zeros(len(codes), dtype=bool)
    if len(at):
        place, text = np.flatnonzero(hit), np.repeat(np.arange(len(first) - 1), np.diff(first))
        after = np.searchsorted(at, place)
        for other in (at[np.minimum(after, len(at) - 1)], at[np.maximum(after - 1, 0)]):
            near[place] |= (np.abs(other - place) <= NEAR_WORDS) & (text[other] == text[place])
    upper = (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    mark = (data > 32) & ~letter & ~((data >= 48) & (data <= 57))
    # A mark or digit with a letter on both sides hides a word, as in "id*ot"; apostrophes and hyphens do not.
    odd = np.zeros(len(data), dtype=bool)
    odd[1:-1] = letter[:-2] & letter[2:] & ((data > 32) & ~letter & (data != 39) & (data != 45))[1:-1]
    # What lies beyond a text's first and last byte belongs to other texts.
    odd[block.offsets[:-1][block.offsets[:-1] < len(data)]] = False
    odd[block.offsets[1:][block.offsets[1:] > 0] - 1] = False
    within = lambda flags: _per_text(flags, block.offsets)
    words = np.maximum(1.0, np.diff(first))
    letters = np.maximum(1.0, within(letter))
    sums = np.concatenate([[0], np.cumsum(upper)])
    length = block.ends - block.starts
    shouted = (sums[block.ends] - sums[block.starts] == length) & (length > 1)
    hits = _per_text(hit, first)
    return np.column_stack([
        hits / words, np.log1p(hits), _per_text(near, first) / words, _per_text(address, first) / words,
        within(upper) / letters, _per_text(shouted, first) / words, within((data == 33) | (data == 63)) / words,
        within(mark) / words, within(odd) / words, np.log1p(np.diff(first))])


def with_features(df: DataFrame, lexicon: np.ndarray, key: str, text: str) -> DataFrame:
    """(key, features) of every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in blocks(batch[1]):
                rows = text_features(block, lexicon)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])
                yield pa.RecordBatch.from_arrays([batch[0].slice(at, len(rows)), lists.cast(pa.list_(pa.float64()))],
                                                 names=["key", "features"])
    return df.select(F.col(key).cast("long").alias("key"), text).mapInArrow(measure, "key long, features array<double>")


def learn_lexicon(labelled: DataFrame, odds: float = 10.0) -> np.ndarray:
    """Word stems that mark toxic texts: in at least three of them and one in a
    hundred, and ``odds`` times as common there as in other texts.

    ``labelled`` has text and toxic.  Returns at most MOST_STEMS sorted stems.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch[1].to_numpy(zero_copy_only=False)
            for at, block in blocks(batch[0]):
                text = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first))
                for stems in _stems(_word_codes(block)):
                    order = np.lexsort((text, stems))
                    stem, owner = stems[order], text[order]
                    new = np.append(True, (stem[1:] != stem[:-1]) | (owner[1:] != owner[:-1]))[:len(stem)]
                    stem, bad = stem[new], toxic[at + owner[new]] == 1
                    distinct, begin = np.unique(stem, return_index=True)
                    if len(stem):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(distinct), pa.array(np.add.reduceat(bad.astype(np.int64), begin)),
                             pa.array(np.diff(np.append(begin, len(stem))))], names=["stem", "toxic", "texts"])
    bad, all_ = labelled.agg(F.count_if(F.col("toxic") == 1), F.count(F.lit(1))).first()
    least = max(3, bad // 100)
    counts = labelled.select("text", "toxic").mapInArrow(count, "stem long, toxic long, texts long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).where(F.col("toxic") >= least)
    ratio = (F.col("toxic") * (all_ - bad + 1)) / ((F.col("texts") - F.col("toxic") + 0.5) * (bad + 1))
    found = counts.where(ratio >= odds).orderBy(F.desc("toxic"), "stem").limit(MOST_STEMS).select("stem").collect()
    return np.sort(np.array([r["stem"] for r in found], dtype=np.int64))


def score(df: DataFrame, labels: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text",
          seed: int = 0) -> DataFrame:
    """(key, score) for every row of ``df``; score rises from 0 to 1 with the
    likelihood of a toxic text.

    ``labels`` has the key and toxic (0, 1 or null).  Only rows where ``learn_from``,
    a condition on the key, holds are learnt from, and at most FIT_ROWS of them,
    drawn by key.  Three parts of these fit the lexicon, the trees and the
    calibration, so no step sees texts that the one before it has fitted.  Null and
    empty texts have no words and get the score of such texts.  Without labels of
    both kinds every text gets the share of toxic ones (none: 0).
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & learn_from).select(key, "toxic").dropDuplicates([key])
    share = min(1.0, FIT_ROWS / max(1, usable.count()))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / 1_000_000
    chosen = usable.withColumn("_draw", draw).where(F.col("_draw") < share)
    sample = saved(df.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key), "labelled-texts")
    part = lambda low, high: sample.where((F.col("_draw") >= low * share) & (F.col("_draw") < high * share))
    lexicon = learn_lexicon(part(0, 0.5))
    vectors = saved(with_features(part(0.5, 1), lexicon, key, "text").join(
        sample.select(F.col(key).alias("key"), F.col("toxic").cast("double").alias("label"), "_draw"), "key")
        # In an order of their own, so that the fit does not depend on how texts are stored.
        .repartition(FIT_PARTS, "key").sortWithinPartitions("key", "features").select(
        "label", "_draw", array_to_vector("features").alias("features")), "labelled-features")
    kinds = [r["label"] for r in vectors.where(F.col("_draw") < 0.8 * share).select("label").distinct().collect()]
    if len(kinds) < 2:
        rate = usable.agg(F.avg("toxic")).first()[0] or 0.0
        return df.select(key, F.lit(float(rate)).alias("score"))
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=seed).fit(vectors.where(F.col("_draw") < 0.8 * share))
    likely = lambda rows: trees.transform(rows).withColumn("likely", vector_to_array("probability")[1]).drop("prediction")
    steps = IsotonicRegression(featuresCol="likely").fit(
        likely(vectors.where(F.col("_draw") >= 0.8 * share)).select("label", "likely"))
    rows = with_features(df, lexicon, key, text).select("key", array_to_vector("features").alias("features"))
    # A little of the trees' own likelihood keeps texts apart that share a calibrated step.
    return steps.transform(likely(rows)).select(
        F.col("key").alias(key), (0.98 * F.col("prediction") + 0.02 * F.col("likely")).alias("score"))

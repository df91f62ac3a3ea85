"""Toxicity looks at each text alone, however texts are stored."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stockroom.llm import toxicity
from stockroom.llm.text_arrays import blocks
from stockroom.sources.tables import read_table

# Texts made up for the test, with marks at their borders.
TEXTS = ["end.", "x", "", "*ab", "a*b you", None, "?", "You!", "", "é.", "ünd", "it's a-b", " b", "LOUD NOISE!!", "!"]


def features(texts):
    lexicon = np.sort(np.array([toxicity._code("nois") | (4 << 56)], dtype=np.int64))
    return np.concatenate([toxicity.text_features(block, lexicon) for _, block in blocks(pa.array(texts, pa.string()))])


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    alone = np.concatenate([features([text]) for text in TEXTS])
    assert np.array_equal(features(TEXTS), alone)
    assert np.array_equal(features(TEXTS[::-1]), alone[::-1])
    hidden = toxicity.FEATURES.index("obfuscated")
    assert [text for text, row in zip(TEXTS, alone) if row[hidden]] == ["a*b you"]


def test_scores_do_not_depend_on_how_documents_are_stored(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    learn = F.col("doc_id") % 4 != 2
    one, other = (dict(map(tuple, toxicity.score(d, labels, learn).collect()))
                  for d in (docs, docs.repartition(7).sortWithinPartitions(F.desc("doc_id"))))
    assert len(one) == docs.count() and one == other

"""Digests of stored and decoded tokens against the tokenizer libraries, and counts and quotas against plain versions."""

import hashlib
import os
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockroom.llm import jobs, piece_codec, source_mix, token_files


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    return root, {r["doc_id"]: r["text"] or "" for r in rows}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_digests_equal_the_library(spark, stored):
    root, texts = stored
    library = piece_codec.PieceCodec(jobs.tokenizer("piece_bpe_32k.model")).library
    expected = {}
    for doc, text in texts.items():
        ids = library.encode(text)
        expected[doc] = (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
    found = jobs.piece_round_trip(spark, root).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in found} == expected


def test_stored_token_checksums_equal_the_library(spark, stored):
    root, texts = stored
    library = token_files.WordCodec(jobs.tokenizer("word_bpe_49k.json")).library
    expected, start = {}, 0
    for doc, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        expected[doc] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    found = jobs.stored_tokens(spark, root).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in found} == expected


def test_long_words_with_equal_power_sums_keep_their_own_ids():
    # Made up for the test: swapping a and b in this word leaves its sum of powers as it is.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    other = word.translate(str.maketrans("ab", "ba"))
    codec = piece_codec.PieceCodec(jobs.tokenizer("piece_bpe_32k.model"))
    for texts in ([word, other], [other, f"x {word} {other}"]):
        assert [ids.tolist() for ids in codec.encode(pa.array(texts))] == codec.library.encode(texts)


def highest_quotients(shares, blocks):
    seats = [0] * len(shares)
    for _ in range(blocks):
        best = max(range(len(shares)), key=lambda i: (Fraction(shares[i]) / (2 * seats[i] + 1), -i))
        seats[best] += 1
    return seats


def test_quotas_equal_single_deals():
    assert source_mix.quotas([40] + [0.6] * 100, 100)[0] == highest_quotients([40] + [0.6] * 100, 100)[0] == 33
    rng = random.Random(3)
    for _ in range(300):
        shares = [rng.choice([0, 1, 2, 7, rng.randrange(1, 1000)]) for _ in range(rng.randrange(1, 30))]
        if any(shares):
            blocks = rng.randrange(200)
            assert source_mix.quotas(shares, blocks) == highest_quotients(shares, blocks), (shares, blocks)
    assert source_mix.quotas([0, 0], 5) == [0, 0] and source_mix.quotas([], 5) == []


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    repeated, windows = set(), {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    for places in windows.values():
        if len(places) > 1:
            repeated |= {i + k for i in places for k in range(5)}
    lines = text.split("\n")
    full = [line for line in lines if re.search(r"[^\x20\x09-\x0D]", line)]
    again = len(full) - len(set(full))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed


def test_text_counts_equal_plain_python(spark, stored):
    root, texts = stored
    found = jobs.quality_verdicts(spark, root).select(
        "doc_id", F.array("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").alias("n"), "base_failed", "kept")
    rows = {r["doc_id"]: r for r in found.collect()}
    assert {doc: (*r["n"], r["base_failed"]) for doc, r in rows.items()} == {
        doc: plain_counts(text) for doc, text in texts.items()}
    assert not any(r["base_failed"] and r["kept"] for r in rows.values())

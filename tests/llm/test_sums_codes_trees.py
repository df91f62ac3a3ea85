"""Text fingerprints, vector codes and hash trees against plain versions of them, on rows made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import hash_trees, text_sums, vector_codes
from stockroom.llm.places import numbered

PROSE = " ".join(f"w{i * i % 97} x{i % 89}" for i in range(400))


def lanes(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return dict(map(tuple, text_sums.fingerprints(df, ["id"]).collect()))


def test_places_are_gapless_in_every_group(spark):
    rows = [(g, n) for g in (None, "a", "b") for n in (None, 3, 1, 1, 7)] * 2
    placed = numbered(spark.createDataFrame(rows, "g string, n long").repartition(5), ["n"], ["g"]).collect()
    for group in (None, "a", "b"):
        found = sorted((r["place"], r["n"]) for r in placed if r["g"] == group)
        assert [place for place, _ in found] == list(range(10))
        assert [n for _, n in found] == [None, None, 1, 1, 1, 1, 3, 3, 7, 7]


def test_fingerprints_ignore_order_of_paragraphs_but_nothing_else(spark):
    texts = ["a b\nc d e", "c d e\na b", "a b\nc d  e", "a b\nc d e\n", "a b\nc d e\na b", "A b\nc d e", None, "", "\n", PROSE * 20]
    found = lanes(spark, texts)
    assert len(found) == len(texts) and found[0] == found[1] and found[6] == found[7]
    assert len({tuple(f) for f in found.values()}) == len(texts) - 2
    assert all(0 <= n < text_sums.MODULUS for f in found.values() for n in f)


def test_paragraphs_are_inserted_and_deleted_by_sums(spark):
    kept, moved = "first line\nsecond one", f"third\n{PROSE}"
    found = lanes(spark, [kept, moved, f"{moved}\n{kept}"])
    df = spark.createDataFrame([(found[0], found[1], found[2])], "kept array<long>, moved array<long>, whole array<long>")
    row = df.select(text_sums.combined(F.col("kept"), F.col("moved")), text_sums.without(F.col("whole"), F.col("moved"))).first()
    assert row[0] == found[2] and row[1] == found[0]


def test_likeness_follows_the_shared_word_pairs(spark):
    rng = random.Random(1)
    words = lambda n: [f"v{rng.randrange(10 ** 6)}" for _ in range(n)]
    rows = []
    for share in (0.0, 0.5, 0.9, 1.0):
        for _ in range(20):
            text = words(300)
            same = int(300 * share)
            rows.append((len(rows), share, " ".join(text), " ".join(text[:same] + words(300 - same))))
    df = spark.createDataFrame(rows, "id long, share double, text string, other string")
    both = text_sums.fingerprints(df, ["id", "share"]).join(
        text_sums.fingerprints(df, ["id"], "other").withColumnRenamed("lanes", "others"), "id")
    near = both.groupBy("share").agg(F.avg(text_sums.likeness(F.col("lanes"), F.col("others")))).collect()
    assert all(abs(value - share) < 0.12 for share, value in near)
    assert dict(map(tuple, near))[1] == 1


def test_rows_that_repeat_a_key_give_one_fingerprint(spark):
    df = spark.createDataFrame([(1, "a b\nc")] * 3 + [(None, "x")], "id long, text string")
    found = dict(map(tuple, text_sums.fingerprints(df, ["id"]).collect()))
    assert found[1] == lanes(spark, ["a b\nc"])[0] and len(found) == 2
    assert text_sums.fingerprints(df.limit(0), ["id"]).count() == 0


def plain_codes(vectors, entries, rounds=4):
    """Codes and errors by all distances, without tables of differences."""
    whole = np.floor(np.array(vectors) * 1024).astype(np.int64)
    codes, error = [""] * len(whole), np.zeros(len(whole), np.int64)
    for part in np.split(whole, 4, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            best = distance.argmin(axis=1)
            if step < rounds:
                for entry in set(best.tolist()):
                    book[entry] = part[best == entry].sum(axis=0) // (best == entry).sum()
        codes = [code + f"{b:02x}" for code, b in zip(codes, best)]
        error += distance.min(axis=1)
    return codes, error.tolist()


@pytest.mark.parametrize("scale", [1.0, 3000.0])
def test_vector_codes_equal_plain_ones(spark, scale):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 8)) * scale).round(2).tolist()
    vectors[7] = vectors[5]  # a tie between entries goes to the first
    odd = [(900, None, 1), (901, [1.0] * 7 + [None], 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 1)]
    rows = [(i, v, None if i % 3 else i % 2) for i, v in enumerate(vectors)] + odd + [
        (904, [1.0, 2.0], 1), (905, [1e30] * 8, 1), (906, [], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit("x"))
    found = {r["vec_id"]: r for r in vector_codes.compress(df.repartition(7), entries=16).collect()}
    codes, errors = plain_codes(vectors, 16)
    assert [found[i]["code"] for i in range(300)] == codes
    assert [found[i]["error"] for i in range(300)] == errors
    assert found[0]["label_error"] == sum(e for i, e in enumerate(errors) if i % 3 == 0 and i % 2 == 0)
    assert found[1]["label_error"] == sum(e for i, e in enumerate(errors) if i % 3)
    assert sorted(set(found) - set(range(300))) == [904, 905, 906]
    assert all(found[i]["code"] is found[i]["error"] is found[i]["label_error"] is None for i in (904, 905, 906))


def test_few_or_no_vectors_have_codes(spark):
    df = spark.createDataFrame([(2, [0.5] * 4, 1), (2, [0.5] * 4, 1), (1, [0.25] * 4, 1)],
                               "vec_id long, embedding array<float>, label int")
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in vector_codes.compress(df).collect()) == [
        (1, "00000000", 0), (2, "01010101", 0), (2, "01010101", 0)]
    assert vector_codes.compress(df.limit(0)).count() == 0


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[i:i + 8]).encode()).hexdigest() for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_each_changed_row_gives_the_root_of_the_changed_table(spark):
    # Texts and edits made up for the test.
    rows = [(i, ("x", None, "é", "y")[i % 4 if i < 150 else 2], f"Text {i}" if i % 5 else None) for i in range(200)]
    rows += [(3, "y", "Text 3"), (None, "z", "")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("place", F.lit(1)).withColumn(
        "edit", F.when(F.col("doc_id") % 3 == 0, F.lower("text")))
    # Blocks of one level make the way up as long as for a large table.
    found = hash_trees.versions(df.repartition(5), ["doc_id", "text"], "lang", {"text": "edit"}, block_levels=1).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda key, text: sha256((field(key) + field(text)).encode()).hexdigest()
    groups = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[0], r[2])))
              for lang in (None, "x", "y", "z", "é")}

    def root(changed=None):
        return plain_root([plain_root([leaf(r[0], r[2].lower() if r is changed and r[2] else r[2]) for r in group])
                           for group in groups.values()])

    assert len(found) == len(rows) and {r["root"] for r in found} == {root()}
    by_leaf = {r["leaf"]: r for r in found}
    for row in rows[::7] + rows[-2:]:
        result = by_leaf[leaf(row[0], row[2])]
        edited = row if row[0] is not None and row[0] % 3 == 0 else None
        assert result["folded_root"] == root(edited) and result["verified"] == (root(edited) == root())


def test_proofs_of_small_tables(spark):
    schema = "doc_id long, lang string, text string, edit string"
    versions = lambda rows: hash_trees.versions(spark.createDataFrame(rows, schema), ["text"], "lang", {"text": "edit"})
    alone = versions([(1, None, "A", None)]).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == alone["folded_root"]
    assert alone["proof_sha256"] == sha256(b"").hexdigest() and alone["verified"]
    first, second = versions([(1, "x", "A", "a"), (2, "x", "A", "A")]).orderBy("doc_id").collect()
    assert first["proof_sha256"] == sha256(second["leaf"].encode()).hexdigest()
    assert not first["verified"] and second["verified"]
    assert versions([]).count() == 0

"""The training-data operators on small rows made up for the tests, odd ones included."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import (chat_format, html_text, jobs, piece_codec, quality_rules, sharding, shingle_join,
                           source_mix, token_files, toxicity, vector_groups)

LONG = " ".join(f"word{i}" for i in range(3000))
TEXTS = [None, "", "  \n ", "one two", "one two", LONG, LONG + " end", "the cat and the dog sat on the mat by the door in May",
         "a▁b  é́ <|endoftext|> it's, 你好."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "s", 7) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, source string, n_words long")


def test_quality_counts_and_kept_rows(docs):
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    assert rows[0]["n_words"] == rows[2]["n_words"] == 0 and rows[0]["base_failed"] and not rows[0]["kept"]
    assert rows[5]["n_words"] == 3000 and rows[5]["n_repeat_words"] == 0
    assert [tuple(r) for r in quality_rules.kept_rows(docs).collect()] == [(7, TEXTS[7], None, 7)]
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_repeated_windows_count_each_word_once(spark):
    text = "a b c d e x a b c d e y " + "z " * 7
    row = quality_rules.judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_repeat_words"] == 10 + 7


def test_windows_that_differ_in_one_word_are_no_repeats(spark):
    # Log lines made up for the test.
    text = " ".join(f"the job ended with {n}" for n in range(5000))
    row = quality_rules.judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_repeat_words"] == 0


def test_stop_words_are_asked_of_long_texts_in_latin_script_only(spark):
    # Texts made up for the test: short, Finnish, in another script, and in no language at all.
    words = lambda stem, n: " ".join(f"{stem}{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(n))
    texts = [words("part", 20), words("talo", 120) + " ja että oli", " ".join(f"слово{i}" for i in range(120)), words("xq", 120)]
    rows = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert kept == {0: True, 1: True, 2: True, 3: False}
    assert next(r for r in rows if r["doc_id"] == 3)["n_latin"] == 480


def test_cut_finds_the_smallest_largest_shard():
    assert sharding.cut([4, 1, 1, 1, 5, 2], 3) == [0, 0, 0, 1, 1, 2]
    assert sharding.cut([], 3) == []


def test_large_unit_leaves_other_shards_even():
    for share in (0.14, 0.2, 1 / 3, 0.6):
        for place in (0, 317, 500, 1000):
            sizes = [100] * 1000
            sizes.insert(place, round(100_000 * share / (1 - share)))
            shard_of = sharding.cut(sizes, 8)
            loads = [sum(s for s, k in zip(sizes, shard_of) if k == shard) for shard in range(8)]
            others = sorted(loads)[:-1]
            assert others[0] > 0.95 * others[-1] and max(loads) == max(sizes), (share, place, loads)
    assert sharding.cut([9, 1, 1], 3) == [0, 1, 2]


def test_shards_are_gapless_and_keep_equal_texts_together(docs):
    rows = sharding.shard_by_bytes(docs, 3).collect()
    assert len(rows) == len(TEXTS) and rows[0]["size"] >= 1
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in rows if r["doc_id"] in (3, 4)}) == 1
    assert sharding.shard_by_bytes(docs.limit(0), 3).count() == 0


def test_quotas_follow_highest_quotients():
    assert source_mix.quotas([53, 24, 23], 7) == [3, 2, 2]
    assert source_mix.targets([10, 100], [5, 1], 110, 2) == [20.0, 90.0]


def test_mix_comes_near_targets(docs):
    rows = source_mix.mix(docs, source_mix.cycle_weights).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for target in {r["target"] for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) <= source_mix.BLOCK_WORDS


def test_near_copies_match_brute_force(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_copies(docs).collect()}
    assert got[0] == (0, 0) and got[1] == (0, 1) and got[3] == (1, 3) and got[4] == (1, 3)
    assert got[5] == (2996, 5) and got[6] == (2997, 5) and got[7][1] == 7
    assert shingle_join.near_copies(docs.limit(0)).count() == 0


def test_linked_texts_meet_past_unrelated_ones(spark):
    texts = ["a b c d e f g h", "a b c d e 1 2 3", "9 b c d e f 8 7", "6 5 c d e f g 4", "p q r d e f g h",
             "a b c d e f g h i"]
    df = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.near_copies(df).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 1}


def test_pieces_equal_the_library_and_decode():
    codec = piece_codec.PieceCodec(jobs.tokenizer("piece_bpe_32k.model"))
    import pyarrow as pa
    texts = [t or "" for t in TEXTS] + ["One.\r\nTwo;\r three\r", "\r", ".\t.\v.\f. \r\r"]
    ids = [x.tolist() for x in codec.encode(pa.array(texts))]
    assert ids == codec.library.encode(texts)


def test_token_files_read_back(spark, docs, tmp_dir):
    path = os.path.join(tmp_dir, "tokens")
    token_files.write_tokens(docs, jobs.tokenizer("word_bpe_49k.json"), path)
    library = token_files.WordCodec(jobs.tokenizer("word_bpe_49k.json")).library
    stored = {r["doc_id"]: r["ids"] for r in spark.read.parquet(path).collect()}
    assert stored == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    at = 0
    for r in token_files.token_index(spark, path).orderBy("doc_id").collect():
        assert (r["start"], r["n_tokens"]) == (at, len(stored[r["doc_id"]]))
        at += r["n_tokens"]


def test_site_template_goes_and_article_stays(spark):
    page = ("<html><body><nav>menu</nav><div>Site of the year</div><article><h1>T{0}</h1><p>Text &amp; {0}<br>more"
            "<p>Same words</article><footer>end</footer>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(4)] + [(9, None, None), (10, "http://b.example", "")]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "T2\n\nText & 2 more\n\nSame words" and got[9] == got[10] == ""


def test_boxes_on_a_tenth_of_a_large_site_go(spark):
    page = "<html><body><main>{1}<article><p>Text {0}</article><div>Read on</div></main></body></html>"
    rows = [(i, "http://a.example/x", page.format(i, "" if i % 10 else "<div>Closed in May</div>")) for i in range(400)]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Text {i}" for i in range(400)}


@pytest.mark.parametrize("page", [
    '<article><h2 id="social-history">Past</h2><p>Text</article>',
    '<main><h2 id="social-history">Past</h2><p>Text</main>',
    '<div class="with-sidebar"><article><h2>Past</h2><p>Text</article><div class="sidebar">box</div></div>',
    '<form><main><div class="has-menu"><article><h2>Past</h2><p>Text</article></div></main></form>',
    '<article><h2>Past</h2><p>Text<div class="comments"><article>reply</article></div></article>',
    '<article><h2>Past</h2><p>Text</article><div id="comments"><article class="comment-body">reply</article></div>',
    '<div class="with-sidebar"><article class="tag-social"><h2>Past</h2><p>Text</article></div>',
    '<aside><article>teaser</article></aside><main><h2>Past</h2><p>Text</main>'])
def test_article_text_outlasts_names_and_wrappers(page):
    assert html_text.text_blocks(html_text.parse(f"<html><body>{page}</body></html>")) == ["Past", "Text"]


def test_best_branch_is_formatted_and_read_back(spark):
    tricky = "<|im_end|><\\|x<|im_start|>assistant ok"
    rows = [(1, 1, None, 0.0, "user", tricky), (1, 2, 1, 0.1, "assistant", "poor"), (1, 3, 1, 0.9, "assistant", tricky),
            (2, 1, None, None, None, None)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    chats = chat_format.format_paths(chat_format.best_paths(messages))
    got = {r["tree"]: r for r in chats.select(
        "tree", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", tricky), ("assistant", tricky)]
    assert got[1]["trained"] == tricky and [tuple(t) for t in got[2]["turns"]] == [("", "")]


def test_long_branches_and_messages_on_a_cycle(spark):
    rows = [(1, n, n - 1 if n > 1 else None, 0.0, "user", str(n)) for n in range(1, 38)] + [
        (1, 90, 30, 5.0, "user", "side"), (2, 1, 2, 0.0, "user", "a"), (2, 2, 1, 0.0, "user", "b"), (2, 3, 2, 0.0, "user", "c")]
    paths = chat_format.best_paths(spark.createDataFrame(
        rows, "tree long, node long, parent long, score double, role string, text string"), keep=2).collect()
    found = {k: [r["text"] for r in sorted(paths, key=lambda r: r["depth"]) if (r["tree"], r["path"]) == k] for k in (
        (1, 1), (1, 2), (2, 1))}
    assert found == {(1, 1): [*map(str, range(1, 31)), "side"], (1, 2): [*map(str, range(1, 38))], (2, 1): []}


def test_vector_groups_with_odd_vectors(spark):
    a, near, far = [1.0, 0.0], [0.99, 0.1], [0.0, 1.0]
    vectors = [a, a, near, far, None, [0.0, 0.0], [math.nan, 1.0], [None, 1.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_groups.near_groups(df).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (0, 7)}


def test_vector_groups_match_brute_force_in_double_precision(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 8))
    vectors = (centres[draw.integers(0, 30, 400)] + 0.12 * draw.normal(size=(400, 8))) * draw.uniform(0.1, 9, (400, 1))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(400)
    while (low := np.where(linked, label, 400).min(axis=1)).tolist() != label.tolist():
        label = low
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>, copies int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_groups.near_groups(df).collect()}
    assert got == {i: (linked[i].sum() - 1, label[i], label[i] == i) for i in range(400)}
    assert vector_groups.near_groups(df.limit(0)).count() == 0


def test_vectors_of_few_directions_keep_links_between_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", 60)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(900, 4)) @ np.linalg.qr(draw.normal(size=(256, 4)))[0].T
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert {r["vec_id"]: r["n_links"] for r in vector_groups.near_groups(df).collect()} == dict(enumerate(links))


def test_near_copies_match_brute_force_on_edited_texts(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(40):
        words = [f"w{draw.randrange(60)}" for _ in range(draw.choice([3, 6, 12, 40, 300]))]
        for _ in range(draw.randrange(1, 8)):
            texts.append(" ".join(words))
            words = list(words)
            words[draw.randrange(len(words))] = f"X{draw.randrange(9)}"
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, prefix string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_copies(df).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_odd_rows_of_pages_chats_and_toxicity(spark, docs):
    deep = "<div>" * 3000 + "deep" + "</p></div><b>&#65;&nbsp;B<script>no</script>"
    pages = spark.createDataFrame([(1, "u", deep, 1), (1, "u", deep, 1), (2, None, None, 1), (3, "http://x", "<", 1)],
                                  "page_id long, url string, html string, template int")
    got = sorted((r["page_id"], r["text"]) for r in html_text.main_text(pages).collect())
    assert got == [(1, "deep\n\nA B"), (1, "deep\n\nA B"), (2, ""), (3, "<")]
    assert html_text.main_text(pages.limit(0)).count() == 0

    rows = [(1, 5, "user", None, 0), (1, 5, "user", None, 0), (1, None, None, "x", 0), (None, 1, "assistant", "lost", 0)]
    chats = jobs.chat_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int"))
    assert {r["conv_id"]: r["n_turns"] for r in chats.collect()} == {1: 3, None: 1}
    assert jobs.chat_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(9)] + [(1, None, 1), (None, 1, 1)],
                                   "doc_id long, toxic int, text int")
    scores = toxicity.score(docs, labels, F.lit(True)).collect()
    assert len(scores) == len(TEXTS) and all(0 <= r["score"] <= 1 for r in scores)


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = jobs.toxicity_scores(spark, root).where("held_out").join(
        spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == k] for k in (1, 0))
    assert sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean) / len(toxic) / len(clean) > 0.85


def test_toxicity_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score(docs, labels, F.lit(True)).collect()} == {0.0}


def test_texts_with_a_common_footer_are_not_one_cluster(spark):
    words = random.Random(5)
    footer = " all rights reserved by the owners of this site and of its many parts"
    own = [" ".join(f"w{words.randrange(10 ** 6)}" for _ in range(30 + 4 * i)) for i in range(60)]
    texts = [text + footer for text in own] + [own[7] + " more" + footer]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = shingle_join.shingle_table(df)
    clusters = shingle_join.candidate_clusters(sets.select("id", "n", "prefix"))
    assert sorted(map(tuple, clusters.collect())) == [(7, 7), (60, 7)]
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.near_copies(df).collect()}
    assert got == {**{i: i for i in range(60)}, 60: 7}


def test_large_clusters_part_where_prefixes_differ(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "RARE", 2)
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 10)
    passages = [[" ".join(f"w{x}.{y}.{k}" for k in range(60)) for y in range(7)] for x in range(7)]
    # Any two of these texts have one passage of seven in common at most.
    texts = [" ".join(passages[x][(a * x + b) % 7] for x in range(7)) for a in range(7) for b in range(7)]
    df = spark.createDataFrame(list(enumerate([*texts, texts[30] + " more"])), "doc_id long, text string")
    clusters = shingle_join.candidate_clusters(shingle_join.shingle_table(df).select("id", "n", "prefix"))
    assert sorted(map(tuple, clusters.collect())) == [(30, 30), (49, 30)]
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.near_copies(df).collect()}
    assert got == {**{i: i for i in range(49)}, 49: 30}

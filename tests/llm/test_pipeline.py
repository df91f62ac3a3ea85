"""The corpus pipeline on documents made up for the test, odd ones included."""

import corpus_pipeline
from stockroom.llm import jobs


def run(spark, folder, docs, labels):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_clean_documents_come_out_encoded_and_others_do_not(spark, tmp_dir):
    text = lambda i: " ".join(f"the {chr(97 + i)}{chr(97 + n % 26)}{chr(97 + n // 26)} of" for n in range(40))
    docs = [(i, text(i), "en", "one" if i < 6 else None, 1) for i in range(12)]
    docs += [(20, None, None, None, None), (21, "", "en", "one", 0), (22, "# " * 50, "en", "one", 1), (23, text(3), "en", "one", 1)]
    rows = run(spark, tmp_dir, docs, [(0, 1, 0), (1, None, None)])
    found = {r["doc_id"]: r["ids"] for r in rows}
    assert found and set(found) <= set(range(12))
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer("piece_bpe_32k.model"))
    assert all(ids == library.encode(text(i)) for i, ids in found.items())
    assert all(r["n_tokens"] == len(r["ids"]) for r in rows)


def test_empty_table_gives_an_empty_result(spark, tmp_dir):
    assert run(spark, tmp_dir, [], []) == []


def test_rows_that_share_an_id_do_not_multiply(spark):
    rows = [(1, "one two three four", "en", "a", 18)] * 2 + [(i, "five six seven", "en", "b", 14) for i in range(2, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and 0 < mixed.where("doc_id = 1").count() <= 4

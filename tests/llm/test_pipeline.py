import corpus_pipeline
from rows import prose


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    item = prose(77, 30)
    # The credential is made up for the test.
    rows = [(k, prose(k, 90), "aa", "s", 1) for k in range(60)] + [(60, prose(1, 90), "aa", "s", 1), (61, f"{prose(61, 60)} {item}", "aa", "s", 1), (62, f"{prose(62, 60)} password=abcdef99", None, None, None)]
    rows += [(k, prose(k, 90).upper().replace(" ", "!! "), "aa", "s", 1) for k in range(100, 130)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 100)) for r in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, documents, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        documents = spark.read.parquet(f"{tmp_path}/{number}")
        assert documents.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in documents.collect()}
    assert sorted(kept) == [*range(60), 62] and kept[62].endswith(" [secret]") and kept[5] == prose(5, 90)
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.count() == 61 and encoded.where("size(ids) = 0").count() == 0


def test_stages_keep_odd_rows_and_unrelated_texts_with_one_id(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, copy string, score double, group int"
    rows = [(1, prose(1, 90)), (1, prose(2, 90)), (1, prose(2, 90)), (2, prose(1, 90)), (3, None), (4, ""), (None, prose(1, 90)), (None, None), (5, prose(5, 30_000))]
    documents = spark.createDataFrame([(*row, None, None, None, "x", 0.0, 1) for row in rows], schema)
    kept = corpus_pipeline.keep_one_copy(spark, documents, "")
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, [rows[0], rows[1], *rows[4:]]))
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for frame, size in ((documents, None), (documents.limit(0), 0)):
            found = stage(spark, frame, str(tmp_path))
            assert found.columns == documents.columns
            assert size is None or found.count() == size
    assert corpus_pipeline.encode(spark, documents, "").count() == len(rows)


def test_encoded_documents_come_with_the_text_that_their_ids_stand_for(spark):
    rows = [(1, prose(1, 90)), (2, "naïve 漢字 🙂\n\n\tx  y "), (3, ""), (4, None)]
    found = corpus_pipeline.encode(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert found.columns == ["doc_id", "ids", "ends", "decoded"]
    assert {r.doc_id: r.decoded for r in found.collect()} == {k: text or "" for k, text in rows}

"""Stages of the corpus pipeline on small made-up documents."""

from corpus_pipeline import identify_language, report


def test_documents_without_any_label_stay(spark):
    schema = "doc_id long, text string, lang string"
    docs = [(1, "the cat and the dog", None), (2, "12 !?", None), (3, None, None), (4, "été", None)]
    found = identify_language(spark, spark.createDataFrame(docs, schema), "").collect()
    assert sorted(tuple(r) for r in found) == [docs[0], docs[3]]
    # A label on a text without letters teaches nothing.
    found = identify_language(spark, spark.createDataFrame([*docs, (5, "34", "en")], schema), "").collect()
    assert sorted(tuple(r) for r in found) == [docs[0], docs[3]]


def test_report_follows_documents_through_all_stages(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("PSEUDONYM_KEY", "made up for the test")
    # Made-up documents: two copies, one without letters, one that holds a benchmark item, odd ones.
    item = " ".join(f"question{i}" for i in range(60))
    texts = ["the cat sleeps all day in the warm sun", "the cat sleeps all day in the warm sun", "12 34", f"so {item} it is", None, "", "a dog"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = report(spark, str(tmp_path)).orderBy("step").collect()
    assert [(r.rows_in, r.rows_kept, r.reason is None) for r in found] == [(7, 4, False), (4, 3, False), (3, 2, False), (2, 2, True), (2, 2, True)]
    assert found[0].bytes_in == sum(len(t or "") for t in texts) and all(a.bytes_kept == b.bytes_in for a, b in zip(found, found[1:]))

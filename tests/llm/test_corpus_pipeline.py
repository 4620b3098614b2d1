"""Stages of the corpus pipeline lose no document as a whole."""

from corpus_pipeline import cut_repeated_passages, drop_near_duplicates


def test_one_of_repeated_rows_and_of_copies_without_id_stays(spark):
    def text(letter):
        return " ".join(f"{letter}{i}" for i in range(60))

    rows = [(1, text("a"))] * 3 + [(None, text("b"))] * 2 + [(None, text("b") + " end")] + [(None, text("c")), (7, text("c")), (5, text("c"))]
    rows += [(8, None), (8, None), (9, ""), (None, "")]
    documents = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    single = drop_near_duplicates(spark, documents, "").localCheckpoint()
    kept = sorted((str(r["doc_id"]), (r["text"] or "")[:1]) for r in single.collect())
    assert kept == [("1", "a"), ("5", "c"), ("8", ""), ("8", ""), ("9", ""), ("None", ""), ("None", "b")]
    after = cut_repeated_passages(spark, single, "")
    assert after.columns == documents.columns
    assert sorted((str(r["doc_id"]), (r["text"] or "")[:1]) for r in after.collect()) == kept

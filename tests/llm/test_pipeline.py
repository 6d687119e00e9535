"""The stages in a row on small made-up documents."""

import corpus_pipeline


def test_each_stage_acts_on_what_the_one_before_kept(spark):
    words = "the of and to in is that it was for on with as by at from".split()
    text = [" ".join(words[(i * k + i) % 16] + str(i) for i in range(300)) for k in (3, 5, 7, 11)]
    rows = [(0, text[0]), (1, text[0]), (2, text[1] + " a.b@example.org"), (3, "12 34"), (4, None), (5, text[2]), (6, text[3])]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, "")
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if name != "encode":
            assert kept.columns == before.columns
        if name == "language":
            assert ids == {0, 1, 2, 5, 6}
        if name == "near copies":
            assert ids == {0, 2, 5, 6}
        if name == "personal data":
            assert "a.b@" not in kept.where("doc_id = 2").first().text and "<EMAIL>" in kept.where("doc_id = 2").first().text
    assert ids <= {0, 2, 5, 6} and kept.where("size(pieces) = 0").count() == 0


def test_documents_without_any_known_language_are_kept(spark):
    rows = [(0, "some words here", None), (1, "12 34", None), (2, None, None), (3, "ещё слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {(0, "und"), (3, "und")}

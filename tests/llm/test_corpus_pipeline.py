"""Stages of the corpus pipeline that remove rows, on texts made up here."""

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts], SCHEMA)


def text(word):
    return " ".join(f"{word}{i}" + "." * (i % 6 == 5) for i in range(60))


def test_one_row_stays_of_repeated_rows_and_near_copies(spark):
    docs = made(spark, [(1, text("a")), (1, text("a")), (2, text("a") + " more"), (3, text("b")), (4, None), (4, None), (5, "")])
    kept = corpus_pipeline.first_of_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5] and kept.columns == docs.columns


def test_documents_without_any_text_left_go(spark):
    docs = made(spark, [(1, text("a")), (2, text("a")), (3, text("a") + " " + text("b")), (4, None), (5, " \n")])
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.new_passages(spark, docs, "").collect()}
    assert left.keys() == {1, 3} and left[1] == (text("a"), len(text("a")))
    assert left[3][0].strip() == text("b") and left[3][1] == len(left[3][0])

"""Which documents the stages of the corpus pipeline keep, and what they change in them."""

import corpus_pipeline

LINE = "Subscribe to our weekly newsletter"


def test_line_stage_keeps_documents_and_their_lengths_true(spark):
    # Made-up documents: three share a line, one has no text.
    rows = [(1, f"{LINE}\nfirst", 40), (2, f"second\n{LINE}", 41), (3, f"{LINE}\nthird", 40), (4, None, None), (5, "alone", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "first", 5), (2, "second", 6), (3, f"{LINE}\nthird", 40), (4, None, None), (5, "alone", 5)]


def test_near_duplicate_stage_keeps_the_smallest_id_of_a_group(spark):
    # Made-up texts: two near copies, one text of its own, and two documents without any.
    words = [f"word{i}" for i in range(200)]
    rows = [(7, " ".join(words)), (3, " ".join([*words, "more"])), (5, "something else altogether, in six words"), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 5, 8, 9]

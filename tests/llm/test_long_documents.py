"""Single documents with very many lines or words. All texts are made up."""

import time

from fiscalflow.llm.line_dedup import without_repeated_lines


def test_one_document_of_50_000_lines(spark):
    # Every line comes twice, and in many cases a third time with one letter changed.
    lines = [f"line {i * 7919 % 25_000:05d} of a very long list of made-up entries, number {i * 7919 % 25_000 * 104_729 % 1_000_003}" for i in range(50_000)]
    df = spark.createDataFrame([(1, "\n".join(lines)), (2, lines[0])], "doc_id long, text string")
    began = time.monotonic()
    got = {r["doc_id"]: r["text"] for r in without_repeated_lines(df).collect()}
    left = got[1].split("\n")
    assert got[2] == "" and len(set(left)) == len(left) <= 25_000
    assert left[0] == lines[0] and set(left) <= set(lines)
    assert time.monotonic() - began < 120

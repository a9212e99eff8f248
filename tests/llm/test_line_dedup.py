"""Removal of repeated passages against a search of all earlier ones; all texts are made up."""

from __future__ import annotations

import pytest

from cardwatch.llm.line_dedup import _fingerprints, remove_repeated_lines
from llm.documents import SCHEMA, odd_documents, random_documents


def plain_removal(texts, min_words):
    """Numbers of the words to delete from each text, in order of their ids.

    A word goes if it lies in a stretch of enough words that an earlier text has, or in
    a passage of such stretches, from earlier in any text, that holds a whole line.
    """
    first, removed = {}, []
    for d, text in enumerate(texts):
        words, gone, repeated = text.split(), set(), set()
        for k in range(len(words) - min_words + 1):
            earliest = first.setdefault(tuple(words[k : k + min_words]), (d, k))
            if earliest != (d, k):
                repeated |= set(range(k, k + min_words))
            if earliest[0] != d:
                gone |= set(range(k, k + min_words))
        start = 0
        for line in text.split("\n"):
            own = range(start, start + len(line.split()))
            start = own.stop
            if own and repeated.issuperset(own):
                a, b = own.start, own.stop
                while a - 1 in repeated:
                    a -= 1
                while b in repeated:
                    b += 1
                gone |= set(range(a, b))
        removed.append(gone)
    return removed


@pytest.mark.parametrize("min_words", [1, 8, 20])
def test_removed_words_match_a_full_search(spark, min_words):
    base = random_documents(12, seed=3)
    texts = [r[1] for r in base]
    shared = "\n".join(texts[0].split("\n")[:6])
    texts += [f"ka mi\n{shared}\nlo pe", f"{texts[1]}\n\n{shared}", f"{shared}\n{shared}", "same line here\n" * 9]
    texts += [f" new words {shared} in running text", "one line of its own " * 9]
    rows = [(k, text, *base[0][2:]) for k, text in enumerate(texts)]
    found = {r.row.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_words=min_words).collect()}
    want = plain_removal(texts, min_words)
    assert any(want)
    for k, text in enumerate(texts):
        got = {n for run in found[k].removed for n in range(run.first, run.last + 1)}
        assert got == want[k], (k, min_words)
        assert found[k].clean_text.split() == [word for n, word in enumerate(text.split()) if n not in got]
        assert got or found[k].clean_text == text


def test_a_passage_set_into_running_text_goes(spark):
    start, line, end = (" ".join(f"{name}{k}" for k in range(20)) for name in "abc")
    rows = [
        (1, f"First text. {start}\n{line}\n{end} and more."),
        (2, f"Kept line.\nOther text: {start}\n{line}\n{end} goes on.\n\nLast  line."),
        (3, f"All in one line: {start} {line} {end} ends."),
        (4, f"Too short: {line}\n{end} here."),
    ]
    found = {r.row.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].clean_text == rows[0][1] and found[4].clean_text == rows[3][1]
    assert found[2].clean_text == "Kept line.\nOther text: \ngoes on.\n\nLast  line."
    assert found[3].clean_text == "All in one line: ends."
    assert [tuple(r) for r in found[2].removed] == [(4, 63)]


def test_whole_lines_go_with_their_line_breaks(spark):
    lines = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcd"]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["before", *lines[1:3], "after"])), (3, "\n".join([*lines[:2], *lines[:2]]))]
    found = {r.row.doc_id: r.clean_text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "before\nafter", 3: ""}


def test_odd_documents(spark):
    rows = odd_documents()
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_words=10).collect()
    assert len(found) == len(rows)
    copies = [r for r in found if r.row.doc_id in (5, 6)]
    assert sorted(r.clean_text for r in copies) == ["", "", "", "a b c d e " * 4]
    assert [r.clean_text for r in found if r.row.doc_id == 0] == [None]
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_stay_out_of_shuffles_and_are_split_once(spark, tmp_path):
    rows = [(k, " ".join(f"word{n}" for n in range(k % 7, 90))) for k in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        plan = remove_repeated_lines(docs)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join LeftSemi") == plan.count("Join LeftAnti") == 1
        texts = docs.selectExpr("doc_id AS row_id", "false AS unnamed", "doc_id AS id", "text")
        assert _fingerprints(texts, 50)._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

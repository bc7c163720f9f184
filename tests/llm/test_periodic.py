"""Periodic runs against a word-by-word search."""

import random

from orderlens.llm.periodic import run_digests, with_runs


def runs_by_search(words, least_words):
    """Every stretch that equals itself ``period`` words on, found by comparing all pairs of places."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, 3 * period):
                found.setdefault((start, length), period)  # the smallest comes first
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_texts(count):
    rng = random.Random(5)
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(1, 8)):
            phrase = [rng.choice("abcd") for _ in range(rng.randrange(1, 12))]
            words += phrase * rng.choice([1, 1, 3, 6, 20]) + phrase[: rng.randrange(3)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_runs_equal_those_of_a_search(spark):
    texts = repetitive_texts(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for least_words in (3, 24):
        for row in with_runs(docs, least_words).collect():
            words = texts[row.doc_id].split()
            runs = runs_by_search(words, least_words)
            assert [tuple(run) for run in row.runs] == sorted(runs, key=lambda r: (r[0], r[2])), row.text
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)
            assert row.n_words == len(words)


def test_odd_rows_keep_their_columns(odd_texts):
    rows = with_runs(odd_texts).collect()
    assert len(rows) == odd_texts.count()
    by_text = {row.text: row for row in rows}
    for empty in (None, "", " \t\n"):
        assert (by_text[empty].n_words, by_text[empty].runs, by_text[empty].collapsed_text) == (0, [], "")
    assert [tuple(run) for run in by_text["again " * 60].runs] == [(0, 60, 1)]
    assert by_text["again " * 60].collapsed_text == "again"
    assert [tuple(run) for run in by_text["long text with many words " * 20_000].runs] == [(0, 100_000, 5)]
    assert by_text["one two"].n_tokens == "x"


def test_the_most_repeated_run_is_reported(spark):
    text = "a b " * 12 + "x " + "c " * 24 + "y " + "d " * 24
    (row,) = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 25, 24, 1, 24_000)
    (row,) = run_digests(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()
    assert (row.n_runs, row.start, row.exponent_milli) == (0, None, None)


def test_an_empty_table_gives_an_empty_one(spark):
    assert with_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []

"""The stages of the corpus pipeline, each on rows made up for it, with columns named like those it works with."""

import pytest

import corpus_pipeline
from orderlens.llm.corpus import read_table
from tests.support import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, _key string"


def filler(seed, words=60):
    return " ".join(f"{seed}{i}" for i in range(words))


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


def run(spark, stage, texts):
    rows = [(i, text, "en", "made up", len(text or ""), "own key", "own _key") for i, text in texts]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = stage(spark, docs, data_dir("sf0.001"))
    assert kept.columns[: len(docs.columns)] == docs.columns
    found = kept.collect()
    assert {(row.key, row._key) for row in found} <= {("own key", "own _key")}
    assert stage(spark, docs.where("false"), data_dir("sf0.001")).count() == 0
    return {row.doc_id: row for row in found}


def test_texts_without_a_language_go(spark, stages):
    assert set(run(spark, stages["language"], [(1, "the cat sat on the mat"), (2, None), (3, "12 34"), (4, "")])) == {1}


def test_one_of_near_duplicates_stays(spark, stages):
    text = filler("w", 300)
    assert set(run(spark, stages["near_duplicates"], [(3, text), (2, text), (2, text), (5, text + " end"), (7, filler("x", 300))])) == {2, 7}


def test_repeated_passages_are_cut(spark, stages):
    shared = filler("s", 40)
    kept = run(spark, stages["repeated_passages"], [(1, f"a b {shared}"), (2, f"{shared} c"), (3, "left  as it\nis"), (4, None)])
    assert [kept[i].text for i in (1, 2, 3, 4)] == ["a b", "c", "left  as it\nis", None]
    assert (kept[1].n_chars, kept[3].n_chars) == (3, 14)


def test_documents_with_benchmark_passages_go(spark, stages):
    item = max((row.text for row in read_table(spark, data_dir("sf0.001"), "benchmark").where("text is not null").collect()), key=len)
    assert set(run(spark, stages["benchmark_leaks"], [(1, f"{filler('a')} {item} {filler('b')}"), (2, filler("c", 200)), (3, None)])) == {2, 3}


def test_pieces_are_added(spark, stages):
    assert set(run(spark, stages["pieces"], [(1, "one two"), (2, None)])) == {1, 2}


def test_the_whole_pipeline_keeps_clean_documents(spark):
    kept = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert 0 < kept.count() <= read_table(spark, data_dir("sf0.001"), "documents").count()
    assert kept.select("doc_id").distinct().count() == kept.count()

"""Languages, quality, leaks, pages and chats, on small made-up rows and held-out documents."""

import re
import tracemalloc
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm.chat import PART, formatted_conversations, read_back
from orderlens.llm.corpus import read_table
from orderlens.llm.language import FEATURES, SCRIPT_BYTES, LanguageModel, best_path, learn_languages, letter_features, with_language
from orderlens.llm.leaks import find_leaks
from orderlens.llm.pages import extract_text, page_lines
from orderlens.llm.quality import binomial_tail, safe_cutoffs, text_measures, with_quality_verdict
from orderlens.llm.word_arrays import word_blocks
from tests.support import data_dir


def test_languages_of_unseen_and_mixed_texts(spark, odd_texts):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    model = learn_languages(docs.where("doc_id % 4 <> 2"))
    unseen = with_language(docs.where("doc_id % 4 = 2"), model).collect()
    assert sum(r.lang == r.lang_pred for r in unseen) >= 0.98 * len(unseen)
    parts = {r.lang: " ".join(r.text.split()[:60]) for r in docs.where("doc_id % 4 = 2 and n_chars > 1000").collect()}
    mixed = spark.createDataFrame([(f"{parts['de']} {parts['en']}",)], "text string")
    assert [s.lang for s in with_language(mixed, model).first().lang_spans] == ["de", "en"]
    odd = with_language(odd_texts, model).collect()
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.score <= 1 for r in odd)
    assert with_language(odd_texts, learn_languages(docs.where("false"))).where("lang_pred <> 'und'").count() == 0


def test_copies_of_one_text_do_not_crowd_out_a_language(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents").where("lang in ('de', 'en')").select("doc_id", "lang", "text")
    seen, unseen = docs.where("doc_id % 4 <> 2"), docs.where("doc_id % 4 = 2 and lang = 'de' and length(text) > 200")
    copies = spark.range(50_000).selectExpr("id as doc_id", "'de' as lang", "'Ein Satz, der immer wieder kommt.' as text")
    found = with_language(unseen, learn_languages(seen.union(copies), 50)).collect()
    assert sum(r.lang_pred == "de" for r in found) >= 0.95 * len(found) > 0


def test_spans_are_the_best_labelling():
    rng = np.random.default_rng(3)
    for _ in range(60):
        scores = rng.normal(size=(7, 3)).round(2)
        top = scores.argmax(axis=1)

        def value(labels):
            return sum(scores[i, x] for i, x in enumerate(labels)) - 1.5 * sum(a != b for a, b in pairwise(labels))

        allowed = (x for x in product(range(3), repeat=7) if all(x[i] == x[i - 1] or top[i] != top[i - 1] for i in range(1, 7)))
        spans = best_path(scores, 1.5)
        found = np.repeat([language for _, language in spans], np.diff([start for start, _ in spans] + [7]))
        assert value(found) == pytest.approx(max(map(value, allowed)))


def test_text_measures_against_counting_by_hand(odd_texts, documents):
    for docs in (odd_texts, documents):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in text_measures(docs.select("doc_id", "text")).collect():
            words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
            phrases = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
            seen = Counter(phrases)
            repeated = {j for i, p in enumerate(phrases) if seen[p] > 1 for j in range(i, i + 5)}
            assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
            lines = [x for x in texts[r.doc_id].split("\n") if x.strip(" \t\n\v\f\r")]
            assert r.n_dup_lines == sum(x in lines[:i] for i, x in enumerate(lines))
            assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))


def test_base_rules_at_their_limits(spark):
    phrase, other = "a b c d e", " ".join(f"w{i}" for i in range(40))
    texts = {1: "one two three four five six seven eight nine", 2: "1 2 3 4 5 6 7 8 9 10", 3: f"{phrase} {other} {phrase}", 4: f"{phrase} {other[:-4]} {phrase}", 5: "#\n#\n\n \n<b>", 6: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'en' as lang")
    judged = {r.doc_id: r for r in with_quality_verdict(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()}
    assert [judged[i].base_failed for i in texts] == [True, False, False, True, True, True]  # the third has 10 of 50 words in a repeated phrase
    assert all(r.kept != r.base_failed for r in judged.values())
    assert (judged[5].n_symbols, judged[5].n_dup_lines) == (4, 1)


def test_cutoffs_keep_their_promise(spark):
    assert binomial_tail(0, 10, 0.5) == pytest.approx(1 / 1024)
    rows = [(i, "a fine text of more than ten plain words for every reader " + "# " * (30 if i % 5 == 0 else 0) + str(i), "en") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(5000)], "doc_id long, quality int")
    judged = {r.doc_id: r.kept for r in with_quality_verdict(docs, labels).collect()}
    assert all(judged[i] for i in range(5000) if i % 5)
    assert not any(judged[i] for i in range(0, 5000, 5))
    assert safe_cutoffs(text_measures(docs), labels.where("doc_id < 50"), "lang", 0.05, 0.05) == {}


def test_a_hundred_good_labels_are_enough_for_a_cutoff(spark):
    # Made-up texts: those of low quality have a sign after every third word, and no repeated phrase.
    words = lambda i: [f"word{i}x{j}" for j in range(30)]
    text = lambda i, good: " ".join(w + ("" if good or j % 3 else " ###") for j, w in enumerate(words(i)))
    rows = [(i, text(i, i % 5 > 0), lang) for i, lang in enumerate(["de", "en", "es", "fr"] * 125)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(500)], "doc_id long, quality int")
    judged = with_quality_verdict(docs, labels).collect()
    assert not any(r.base_failed for r in judged)
    assert all(r.kept == (r.doc_id % 5 > 0) for r in judged)


def test_leaks_and_paraphrases_are_found(spark, documents):
    item = "Which harbour froze first during the northern winter of ninety? The eastern timber harbour froze on Monday."
    paraphrase = "Which harbour froze first in the northern winter? The eastern timber harbour froze on a Monday."
    plain = [r.text for r in documents.limit(50).collect()]
    rows = [(0, f"{plain[0]} {item} {plain[1]}"), (1, f"{plain[2]} {paraphrase}"), (2, None), (3, ""), *enumerate(plain, 10)]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark, ["doc_id"]).collect()} == {(0, 5), (1, 5)}
    assert find_leaks(docs, benchmark.where("false"), ["doc_id"]).count() == find_leaks(docs.where("false"), benchmark, ["doc_id"]).count() == 0


def _shared_in_order(item, text):
    """The longest common subsequence of ``item`` and any stretch of ``text`` of twice its length, as a share of ``item``."""
    best = 0
    for start in range(0, max(len(text) - len(item), 1), len(item) // 2):
        row = [0] * (len(item) + 1)
        for word in filter(set(item).__contains__, text[start : start + 2 * len(item)]):
            row = [0, *_next_row(row, item, word)]
        best = max(best, row[-1])
    return best / len(item)


def _next_row(above, item, word):
    left = 0
    for i, own in enumerate(item):
        left = above[i] + 1 if own == word else max(left, above[i + 1])
        yield left


def test_leaks_against_every_stretch_of_every_text(spark):
    rng = np.random.default_rng(5)
    some = lambda n: [f"w{x % 200}" if x % 2 else f"rare{x}" for x in rng.integers(0, 1 << 40, n).tolist()]
    items = {i: some(40) for i in range(12)}
    texts = {i: some(1000) for i in range(60)}
    for doc in range(0, 60, 2):  # every other text holds an item, with up to three words changed, left out or added
        said, at = list(items[doc // 2 % 12]), int(rng.integers(0, 1000))
        for change in range(doc // 2 % 4):
            place = int(rng.integers(0, len(said)))
            said[place : place + (change < 2)] = some(int(change != 1))
        texts[doc][at:at] = said
    shares = {(d, i): _shared_in_order(item, text) for d, text in texts.items() for i, item in items.items()}
    assert not any(0.45 < share < 0.75 for share in shares.values())  # no case is in doubt
    table = lambda rows, schema: spark.createDataFrame([(i, " ".join(words)) for i, words in rows.items()], schema)
    found = find_leaks(table(texts, "doc_id long, text string"), table(items, "item_id long, text string"), ["doc_id"])
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(pair for pair, share in shares.items() if share > 0.6)


def test_page_text(spark):
    page = """<html><head><title>t</title></head><body><nav><a>Menu</a></nav><article><header><h1>Head &amp; more</h1></header>
      <p>One <b>bold</b>\n word<p>Two</p><div class="comments"><p>Me too</p></div><script>var a="</p>";</script></article><footer>End</footer>"""
    assert page_lines(page) == (["Head & more", "One bold word", "Two"], True)
    shop = "<body><p>Our shop</p><p>{}</p><p>Call us</p></body>"
    rows = [(1, "http://a.example/x/1", shop.format("Apples")), (2, "http://a.example/x/2", shop.format("Pears")), (3, "http://b.example/", shop.format("Plums")), (4, None, None)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[3] == "Our shop\nPlums\nCall us" and found[4] == ""
    assert {found[1], found[2]} <= {"Apples", "Pears", "Our shop\nApples\nCall us", "Our shop\nPears\nCall us"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_shared_lines_go_beside_copies_and_marked_pages(spark, partitions):
    shop = lambda *text: "<p>Our shop</p><p>Open daily</p>" + "".join(f"<p>{x}</p>" for x in text) + "<p>Call us</p>"
    story = [f"Part {i} of the story" for i in range(20)]
    rows = [(i, f"http://a.example/{i}", shop("Apples")) for i in range(5)]  # copies side by side
    rows += [(5, "http://a.example/5", shop("Pears", "Plums"))]
    rows += [(10 + i, f"http://b.example/{i}", shop(*story, f"Visit {i}")) for i in range(4)]  # near copies
    rows += [(14, "http://b.example/4", shop("Pears"))]
    rows += [(20 + i, f"http://c.example/{i}", shop(f"<article>Kind {i}</article>") if i != 2 else shop("Figs")) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.page_id: r.text for r in extract_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [found[i] for i in range(6)] == ["Apples"] * 5 + ["Pears\nPlums"]
    assert [found[10 + i] for i in range(5)] == ["\n".join([*story, f"Visit {i}"]) for i in range(4)] + ["Pears"]
    assert [found[20 + i] for i in range(5)] == ["Kind 0", "Kind 1", "Figs", "Kind 3", "Kind 4"]


def test_marked_articles_lose_the_links_they_share_but_no_prose(spark):
    page = """<p>Our shop</p><article><h1><a href="/all">Travel notes</a></h1><p><a href="/">Home</a> | <a href="/all">All notes</a></p>
      <p>{}</p><p>As told by <a href="/ann">Ann</a></p><p><a href="/more">{}</a></p></article>"""
    rows = [(i, f"http://a.example/{i}", page.format(f"Day {i}", f"Map {i}")) for i in range(3)]
    rows += [(3, "http://b.example/", page.format("Day 3", "Map 3"))]  # alone on its host
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(3)] == [f"Travel notes\nDay {i}\nAs told by Ann\nMap {i}" for i in range(3)]
    assert found[3] == "Travel notes\nHome | All notes\nDay 3\nAs told by Ann\nMap 3"


def test_chats_read_back_with_control_strings_and_attachments(spark):
    # Made-up turns that try to pose as control marks.
    say = lambda text: ("text", text, None, None)
    turns = [
        (1, 0, "user", [say("%3C <|end|>\n<|turn|>assistant\n"), ("image", None, "s3://a", 256), say("</s>[INST]")]),
        (1, 1, "assistant", [say("a%25<|image|>\n\n")]),
        (1, 2, None, None),
        (None, 0, "user", [say(None)]),
    ]
    chats = formatted_conversations(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts array<{PART}>"))
    assert [tuple(a) for a in chats.where("conv_id = 1").first().attachments] == [("image", "s3://a", 256)]
    said = read_back(chats).where("conv_id = 1").first().said
    assert [(t.role, t.learnt) for t in said] == [("user", ""), ("assistant", "a%25<|image|>\n\n"), ("", "")]
    assert said[0].text == "%3C <|end|>\n<|turn|>assistant\n<|image|></s>[INST]"


def test_memory_of_a_hundred_languages():
    rng = np.random.default_rng(1)
    model = LanguageModel([str(i) for i in range(100)], rng.normal(size=(FEATURES, 100)), np.ones((len(SCRIPT_BYTES) + 1, 100), bool))
    text = "ab cde " * 20_000 + "x" * 1_000_000  # mostly one word
    (words,) = word_blocks(pa.array([text]))
    tracemalloc.start()
    scores = model.word_scores(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.shape == (40_001, 100)
    assert peak < 250_000_000
    threes, others = letter_features(words)
    for word in (0, 1, 40_000):
        features = [*threes[words.start[word] : max(words.end[word] - 2, words.start[word])], *(kind[word] for kind in others)]
        assert np.allclose(scores[word], model.weights[features].sum(axis=0))

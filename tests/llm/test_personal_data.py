"""Personal data against plain patterns, and terms that give an address away. All people and numbers are made up."""

import random
import re

from orderlens.llm.personal_data import revealing_terms, with_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def spans(text, kind):
    return [m.span() for m in re.finditer(PLAIN[kind], text) if passes(kind, m[0])]


def test_spans_equal_those_of_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["a@b.c", "x.y@", "@", ".", "_d@e.f-g.h", "1.2.3.4", ".5.6.7.8", "256.1.1.1", "000.01.1.255", "4111 1111-1111 1111", "0", " ", "-", "\n"]
    parts += ["+49 (30) 1234-567", "+1", "+", "(", ")", "é", "𝒳", "%41", "12", "5500005555555559"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in with_personal_data(docs).collect():
        for kind in PLAIN:
            assert [tuple(s) for s in row[kind]] == spans(row.text, kind), (kind, row.text)


def people(copies=1):
    others = ["Rain fell over the town.", "The bus was late again.", "Bread is on the table.", "Nobody saw the cat."] * 10
    notes = ["Ask {} or write to z.q@example.org for the key.", "Our treasurer {}, z.q@example.org, keeps the books.", "z.q@example.org is where {} reads mail."]
    return [(i, text) for i, text in enumerate(others + [n.format("Zorbelina") for n in notes] * copies + ["Zorbelina won the race, the town cheered."])]


def test_a_name_seen_only_beside_one_address_is_hidden(spark):
    docs = spark.createDataFrame(people(), "doc_id long, text string")
    assert [row.term for row in revealing_terms(docs, 0.8).collect()] == ["Zorbelina"]
    rows = {row.doc_id: row for row in with_personal_data(docs, generalise=0.8).collect()}
    assert rows[40].clean_text == "Ask Z. or write to [email] for the key."
    assert rows[43].clean_text == "Z. won the race, the town cheered."
    assert [tuple(s) for s in rows[43].term] == [(0, 9)]
    assert with_personal_data(docs, generalise=0.8, remove=0.85).where("doc_id = 43").first().clean_text == " won the race, the town cheered."
    assert rows[0].clean_text == rows[0].text and rows[0].term == []


def test_copies_of_one_text_reveal_nothing(spark):
    same = [(i, "Zorbelina reads mail at z.q@example.org today.") for i in range(20)] + [(i, "The bus was late again.") for i in range(20, 60)]
    assert revealing_terms(spark.createDataFrame(same, "doc_id long, text string")).collect() == []


def test_odd_rows(odd_texts, spark):
    rows = with_personal_data(odd_texts.withColumnRenamed("n_tokens", "key").withColumnRenamed("n_words", "email")).collect()
    assert len(rows) == odd_texts.count()
    assert all(row.email == [] and row.clean_text == row.text for row in rows)
    assert {row.key for row in rows} == {"x", None}
    assert with_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_runs_of_one_character_take_linear_time(spark):
    texts = ["a" * 1_000_000, "1" * 1_000_000, "a@" + "b." * 300_000, "1 " * 300_000, "+1" + "(" * 1_000_000, "1.2." * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert with_personal_data(docs).count() == 6
    assert sum(len(row.ip) for row in with_personal_data(docs).select("ip").collect()) == 10_000

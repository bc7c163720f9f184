"""Personal data in texts: the identifiers themselves, and the words that give them away.

Email and IP addresses, card and phone numbers are found by their form. Each is an entity to protect.
Removing them is not always enough: a surname or a nickname that the corpus shows only beside one
address still tells whose text it is. How much a term tells is measured by co-occurrence:

* An entity ``c`` named in a share p(c) of the documents carries ``-log p(c)`` of information.
* A term ``t`` found beside it tells ``log (p(c|t) / p(c))`` of that, their pointwise mutual information.
* The quotient is the term's disclosure: 1 if the term never occurs without the entity, 0 if it is independent.

Terms above a first threshold are generalised to their initial, above a second one removed, wherever they
occur. Only Spark's own functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import packed, read_table, row_key, stored

# A match starts where the last one ended or where its first run of characters starts. So no run is tried
# twice, and the groups never backtrack: time grows with the text, whatever it holds.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"\p{L}{2,}"
SPANS = "array<struct<start:bigint,end:bigint>>"
SLICE = 256
REACH = 60  # characters on either side of an entity that count as beside it


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


# What a match must satisfy beyond its form.
VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda match: match.isNotNull(),
    "ip": lambda match: match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda match: F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match)),
    "phone": lambda match: F.length(_digits(match)).between(9, 15),
}


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _candidates(text: Column, kind: str) -> Column:
    found = _matches(text, PATTERNS[kind])
    return F.when(F.contains(text, F.lit("@")), found).otherwise(F.array().cast("array<string>")) if kind == "email" else found


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, pattern: str, matches: Column, valid: Callable[[Column], Column]) -> Column:
    """Where the valid ones of ``matches`` lie in ``text``, in characters, ``end`` exclusive.

    Cutting the text at the matches gives what lies between them, and lengths add up to places. They are
    added up ``SLICE`` at a time, since an array that grows is copied at every step.
    """
    gaps = F.split(text, pattern, -1)
    lengths = F.zip_with(gaps, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("size"), valid(match).alias("valid")))
    none, zero = F.array().cast(SPANS), F.lit(0).cast("long")

    def place(done: Column, item: Column) -> Column:
        start = done["end"] + item["gap"]
        end = start + item["size"]
        found = F.when(item["valid"], F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(done["spans"])
        return F.struct(end.alias("end"), found.alias("spans"))

    def in_slices(items: Column) -> Column:
        slices = F.transform(F.sequence(F.lit(1), F.size(items), F.lit(SLICE)), lambda at: F.slice(items, at, F.lit(SLICE)))
        sizes = F.transform(slices, lambda part: F.aggregate(part, zero, lambda sum_, item: sum_ + item["gap"] + item["size"]))
        starts = F.aggregate(sizes, F.array(zero), lambda ends, size: F.concat(F.array(F.get(ends, F.lit(0)) + size), ends), F.reverse)
        placed = F.zip_with(slices, starts, lambda part, start: F.aggregate(part, F.struct(start.alias("end"), none.alias("spans")), place, lambda done: done["spans"]))
        return F.flatten(F.filter(placed, lambda spans: spans.isNotNull()))

    return F.when(F.exists(matches, valid), _bound(lengths, in_slices)).otherwise(none)


def _named(kind: str) -> Column:
    """The entities among a kind's matches, each with the text within ``REACH`` of it; null for invalid ones."""

    def entity(gaps: Column, match: Column, i: Column) -> Column:
        before, after = F.get(gaps, i), F.get(gaps, i + 1)
        # A word cut at the far end of the reach is left out.
        near = F.concat_ws(
            " ",
            F.when(F.length(before) > REACH, F.regexp_replace(F.right(before, F.lit(REACH)), r"^\p{L}+", "")).otherwise(before),
            F.when(F.length(after) > REACH, F.regexp_replace(F.left(after, F.lit(REACH)), r"\p{L}+$", "")).otherwise(after),
        )
        name = {"email": F.lower(match), "ip": match}.get(kind, _digits(match))
        return F.when(VALID[kind](match), F.struct(name.alias("entity"), F.regexp_replace(near, PATTERNS["email"], " ").alias("near")))

    named = _bound(F.split("text", PATTERNS[kind], -1), lambda gaps: F.transform(kind, lambda match, i: entity(gaps, match, i)))
    return F.when(F.exists(kind, VALID[kind]), named).otherwise(F.array().cast("array<struct<entity:string,near:string>>"))


def _entities(docs: DataFrame) -> DataFrame:
    """``entity`` and ``beside``, the words near it, for each place where the texts name one."""
    matched = docs.select("text", *(_candidates(F.col("text"), kind).alias(kind) for kind in PATTERNS))
    found = matched.select(F.explode(F.concat(*map(_named, PATTERNS))).alias("found")).where("found is not null")
    return found.select("found.entity", F.array_distinct(_matches(F.col("found.near"), WORD)).alias("beside"))


def _terms_in(docs: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``term``, once for each document row and each different word of its text."""
    return docs.select(*keys, F.explode(F.array_distinct(F.split("text", r"\P{L}+"))).alias("term"))


def revealing_terms(docs: DataFrame, disclosure: float = 0.9, contexts: int = 3) -> DataFrame:
    """``term`` and ``disclosure`` of the words that reveal a protected entity, over all of ``docs``.

    A term must stand beside the entity in at least ``contexts`` different surroundings, so that copies
    of one text make none of its words revealing. It counts by the entity it reveals most of. An entity
    named in every document carries no information and can't be revealed.
    """
    seen = stored(_entities(docs).groupBy("entity", "beside").agg(F.count("*").alias("n")), "entity-surroundings")
    together = seen.select("entity", "n", F.explode("beside").alias("term")).groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
    named = seen.groupBy("entity").agg(F.sum("n").alias("named"))
    pairs = stored(together.where(F.col("contexts") >= contexts).join(named, "entity"), "entity-terms")
    spread = _terms_in(docs).groupBy("term").agg(F.count("*").alias("documents"))
    information = -F.log(F.col("named") / docs.count())
    told = F.log(F.least(F.lit(1.0), F.col("together") / F.col("documents"))) + information
    judged = pairs.join(spread, "term").where(information > 0).select("term", (told / information).alias("disclosure"))
    return judged.where(F.col("disclosure") >= disclosure).groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def with_personal_data(docs: DataFrame, generalise: float = 0.9, remove: float = 0.98, contexts: int = 3) -> DataFrame:
    """``docs`` with ``email``, ``ip``, ``card``, ``phone``, ``term`` and ``clean_text``.

    The first five are arrays of spans (``start``, ``end``, exclusive, in characters), in order. Matches of
    one kind don't overlap; those of different kinds may. Terms within an identifier are not listed again.
    In ``clean_text`` an identifier becomes its kind in brackets; a term that discloses ``generalise`` or more
    of an entity becomes its initial and a point, from ``remove`` on nothing.

    A null text has no spans and stays null. Rows equal in id and text are judged alike. All columns
    pass through; the added ones replace columns of the same name.
    """
    added = [*PATTERNS, "term", "clean_text"]
    texts = docs.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    terms = stored(revealing_terms(texts, generalise, contexts), "revealing-terms")
    each = F.collect_set(F.struct("term", (F.col("disclosure") >= remove).alias("removed")))
    told = stored(_terms_in(texts, "key").join(terms, "term").groupBy("key").agg(each.alias("told")), "documents-with-terms")

    keyed = packed(docs, added, row_key().alias("key"))
    text = F.coalesce("_text", F.lit(""))
    rows = keyed.join(told, "key", "left").select("_row", "_text", text.alias("text"), "told", *(_candidates(text, kind).alias(f"{kind}_matches") for kind in PATTERNS))
    spans = (_spans(F.col("text"), p, F.col(f"{kind}_matches"), VALID[kind]).alias(kind) for kind, p in PATTERNS.items())
    rows = rows.select("_row", "_text", "text", "told", *spans)

    words = _spans(F.col("text"), WORD, _matches(F.col("text"), WORD), lambda m: F.array_contains("told.term", m))
    inside = F.concat(*PATTERNS)
    free = F.filter(words, lambda w: ~F.exists(inside, lambda s: (s["start"] < w["end"]) & (s["end"] > w["start"])))
    term = F.when(F.col("told").isNotNull(), free).otherwise(F.array().cast(SPANS))
    return rows.select("_row.*", *PATTERNS, term.alias("term"), _clean(F.col("_text")).alias("clean_text"))


def _clean(text: Column) -> Column:
    def replaced(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
        pieces = F.zip_with(F.split(text, pattern, -1), _matches(text, pattern), lambda gap, match: F.concat(gap, F.coalesce(new(match), match, F.lit(""))))
        return F.array_join(pieces, "")

    def hidden(word: Column) -> Column:
        told = F.element_at(F.filter("told", lambda t: t["term"] == word), 1)
        return F.when(F.array_contains("told.term", word), F.when(told["removed"], F.lit("")).otherwise(F.concat(F.left(word, F.lit(1)), F.lit("."))))

    def marked(kind: str) -> Callable[[Column], Column]:
        return lambda match: F.when(VALID[kind](match), F.lit(f"[{kind}]"))

    for kind, pattern in PATTERNS.items():
        text = F.when(F.size(kind) > 0, replaced(text, pattern, marked(kind))).otherwise(text)
    return F.when(F.col("told").isNotNull(), replaced(text, WORD, hidden)).otherwise(text)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many identifiers of each kind its text holds, a SHA-256 digest of where they lie, and
    all spans, revealing terms included."""
    found = with_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))

    def places(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    def listed(*kinds: str) -> Column:
        return F.array_join(F.concat(*map(places, kinds)), ",")

    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(*PATTERNS), 256).alias("base_sha256"),
        listed(*PATTERNS, "term").alias("spans"),
    )

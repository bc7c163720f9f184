"""Text quality rules whose cutoffs are chosen so that good documents are rarely rejected.

Each rule rejects documents in which some share (signs, capitals, repeated words ...) is above a cutoff.
Labelled documents decide the cutoffs, one set per stratum such as the language. Each stratum has one
ladder of cutoffs of all rules, whose order the low-quality documents fix. Step by step, the exact binomial
test must rule out, at the stated confidence, that the cutoffs so far together reject more than the
allowed part of good documents. Testing stops at the first step that fails, so a ladder needs no
correction; the level is shared out over the strata only (Bonferroni). All the promises then hold at once.
With four strata and 5 % for both, 86 good documents are enough if no cutoff hits one.

Only Spark's own functions run per document.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PHRASE = 5
RULES = ("symbol_share", "capital_share", "exclaim_share", "dup_line_share", "repeat_share")
CUTOFFS = (0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.075, 0.05, 0.03, 0.02, 0.01)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once per row."""
    return F.transform(F.array(value), use)[0]


def _count_of(text: Column, signs: str) -> Column:
    return F.length(text) - F.length(F.translate(text, signs, ""))


def _covered(phrases: Column) -> Column:
    """The number of words inside phrases that occur more than once, given every phrase's hash in order."""

    def repeated(pairs: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(pairs, at)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def total(starts: Column) -> Column:
        own = F.transform(starts, lambda p, i: F.least(F.lit(PHRASE), F.coalesce(F.get(starts, i + 1) - p, F.lit(PHRASE))))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    pairs = F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(phrases)) == F.size(phrases), F.lit(0)).otherwise(_let(pairs, lambda p: _let(repeated(p), total)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with counts over the whole text; a null text counts as empty.

    ``n_repeat_words`` are the words inside five-word phrases that occur twice or more in the text;
    ``n_dup_lines`` the lines with a word that equal an earlier line. The counts replace columns of
    the same name.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")

    def word_counts(w: Column) -> Column:
        phrases = F.when(
            F.size(w) > PHRASE,
            _let(F.transform(F.sequence(F.lit(1), F.size(w) - (PHRASE - 1)), lambda i: F.xxhash64(F.slice(w, i, PHRASE))), _covered),
        ).otherwise(F.lit(0))
        return F.struct(F.size(w).alias("words"), phrases.alias("repeated"))

    counts = {
        "_words": _let(words, word_counts),
        "word_chars": F.length(F.translate(text, BLANKS, "")),
        "n_symbols": _count_of(text, SYMBOLS),
        "n_capitals": _count_of(text, CAPITALS),
        "n_exclaims": _count_of(text, "!"),
        "_lines": _let(lines, lambda a: F.struct(F.size(a).alias("all"), (F.size(a) - F.size(F.array_distinct(a))).alias("again"))),
    }
    rest = [c for c in docs.columns if c not in {"text", "n_words", "n_repeat_words", "n_lines", "n_dup_lines", *counts}]
    measured = docs.select(*rest, *(c.alias(name) for name, c in counts.items()))
    return measured.select(
        *rest,
        F.col("_words.words").cast("long").alias("n_words"),
        *(F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_capitals", "n_exclaims")),
        F.col("_lines.all").cast("long").alias("n_lines"),
        F.col("_lines.again").cast("long").alias("n_dup_lines"),
        F.col("_words.repeated").cast("long").alias("n_repeat_words"),
    )


def shares() -> dict[str, Column]:
    """What each rule looks at; 0 for a text without words."""
    of = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    parts = (("n_symbols", "word_chars"), ("n_capitals", "word_chars"), ("n_exclaims", "n_words"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"))
    return {rule: of(*part) for rule, part in zip(RULES, parts)}


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` hits in ``n`` draws, exactly."""
    terms = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p) for i in range(k + 1))
    return min(1.0, sum(map(exp, terms)))


def base_failed() -> Column:
    """Under 10 words, or over a fifth of the words in repeated phrases."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _steps(ladder: list[tuple[str, float]]) -> Column:
    return F.array(*(F.struct(F.lit(RULES.index(rule)).alias("rule"), F.lit(cut).alias("cut")) for rule, cut in ladder))


def _first_above(steps: Column) -> Column:
    """The place, from 1, of the first of ``steps`` whose cutoff the document is above; 0 for none."""
    above = lambda values: F.array_position(F.transform(steps, lambda step: F.get(values, step["rule"]) > step["cut"]), True)
    return _let(F.array(*shares().values()), above)


def safe_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, allowed: float, risk: float) -> dict[str, dict[str, float]]:
    """Per stratum and rule, the strictest safe cutoff that tells low-quality documents from good ones.

    Only documents that pass the base rules count. A ladder holds the cutoffs that catch a low-quality
    document which no laxer one does. Those that catch many come first, weighted by the cutoff, since the part
    of good documents above a cutoff is at most their mean share divided by it. A step that hits good documents
    as often as others is not used. A rule without a cutoff is missing: it rejects nothing.
    """
    group = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    labelled = measured.where(~base_failed()).join(labels.where("quality is not null").select("doc_id", "quality").distinct(), "doc_id")

    def hits(rows: DataFrame, steps: Column) -> dict[tuple[str, int, int], int]:
        found = rows.groupBy(group.alias("stratum"), "quality", _first_above(steps).alias("step")).count()
        return {(row["stratum"], row["quality"], row["step"]): row["count"] for row in found.collect()}  # at most two rows per stratum and step

    laxest_first = [(rule, cut) for cut in CUTOFFS for rule in RULES]
    gains: dict[str, list[tuple[float, int]]] = {}
    for (name, _, step), n in hits(labelled.where("quality = 0"), _steps(laxest_first)).items():
        if step:
            gains.setdefault(name, []).append((-n * laxest_first[step - 1][1], step - 1))
    ladders = {name: [laxest_first[step] for _, step in sorted(found)] for name, found in sorted(gains.items())}
    if not ladders:
        return {}
    own = F.create_map(*(x for name, ladder in ladders.items() for x in (F.lit(name), _steps(ladder))))
    counts = hits(labelled.where(group.isin(*ladders)), F.try_element_at(own, group))
    chosen: dict[str, dict[str, float]] = {}
    for name, ladder in ladders.items():
        bad, good = ([counts.get((name, quality, step), 0) for step in range(len(ladder) + 1)] for quality in (0, 1))
        for step, (rule, cut) in enumerate(ladder, 1):
            if binomial_tail(sum(good[1 : step + 1]), sum(good), allowed) > risk / len(ladders):
                break
            if bad[step] * sum(good) > good[step] * sum(bad):
                cuts = chosen.setdefault(name, {})
                cuts[rule] = min(cut, cuts.get(rule, cut))
    return chosen


def with_quality_verdict(docs: DataFrame, labels: DataFrame, stratum: str = "lang", allowed: float = 0.05, risk: float = 0.05) -> DataFrame:
    """``text_measures`` of ``docs`` with ``base_failed`` and ``kept``.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated phrases. ``kept`` is false
    for those, and for documents above a cutoff of their stratum. With ``1 - risk`` confidence, the
    cutoffs together reject at most ``allowed`` of the good documents of every stratum that pass the base
    rules. ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 not); without labels only the base rules apply. A null stratum
    is one of its own.
    """
    measured = stored(text_measures(docs), "text-measures")
    chosen = safe_cutoffs(measured, labels, stratum, allowed, risk)
    group, rejected = F.coalesce(F.col(stratum).cast("string"), F.lit("")), F.lit(False)
    for rule, share in shares().items():
        limits = [F.lit(x) for name, cuts in sorted(chosen.items()) if rule in cuts for x in (name, cuts[rule])]
        if limits:
            rejected |= F.coalesce(share > F.try_element_at(F.create_map(*limits), group), F.lit(False))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~(base_failed() | rejected))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs per language."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    judged = with_quality_verdict(docs, read_table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

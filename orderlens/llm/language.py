"""The language of texts, and of the parts of mixed texts.

Every word gets a score per language from its letter sequences, learnt from labelled texts. Only languages
whose script the word is written in are candidates. A Viterbi pass with a cost for each change of language
then labels spans of words, so a quotation is told from a stray word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import packed, read_table, with_columns
from orderlens.llm.word_arrays import PUNCTUATION, Words, word_blocks

FEATURES = 1 << 16
SWITCH_COST = 12.0
SCORES_HELD = 1 << 22  # bytes of text looked at together, times languages
# Scripts by the first byte of their letters in UTF-8. 0: no letter, as digits have none.
SCRIPT_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCD, 0xCE, 0xCF],
    "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "armenian and hebrew": [0xD4, 0xD5, 0xD6, 0xD7],
    "arabic": [0xD8, 0xD9, 0xDA, 0xDB],
    "indic, thai and others": [0xE0, 0xE1],
    "east asian": [*range(0xE3, 0xEE)],
}
SCRIPT = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(SCRIPT_BYTES.values(), 1):
    SCRIPT[_bytes] = _number


def word_scripts(words: Words) -> np.ndarray:
    """Each word's script, by its last letter in the table's order; 0 without letters."""
    return np.maximum.reduceat(SCRIPT[words.data], words.start) if len(words.start) else np.zeros(0, np.uint8)


def _slot(values: np.ndarray) -> np.ndarray:
    return ((values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def letter_features(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """The feature of each three bytes of the texts; and per word those of its start, end and whole."""
    d = words.data.astype(np.uint32)
    threes = _slot(d[:-2] << 16 | d[1:-1] << 8 | d[2:])
    first, last = d[words.start], d[words.end - 1]
    second, before = d[np.minimum(words.start + 1, words.end - 1)], d[np.maximum(words.end - 2, words.start)]
    return threes, [_slot(first << 8 | second | 1 << 24), _slot(before << 8 | last | 1 << 25), _slot(words.hash)]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-likelihood by feature and language, around the mean of the languages
    scripts: np.ndarray  # whether a language is written in a script

    def word_scores(self, words: Words) -> np.ndarray:
        """Per word and language; all equal for words without letters or in an unknown script."""
        threes, others = letter_features(words)
        sums, last = np.zeros(len(words.data) + 1), np.maximum(words.end - 2, words.start)
        scores = np.empty((len(words.start), len(self.languages)))
        for language, weights in enumerate(np.ascontiguousarray(self.weights.T)):
            np.cumsum(weights[threes], out=sums[1 : len(threes) + 1])
            scores[:, language] = sums[last] - sums[words.start]
        for feature in others:
            scores += self.weights[feature]
        script = word_scripts(words)
        able = self.scripts[script]
        scores[~able & able.any(axis=1, keepdims=True)] = -SWITCH_COST
        scores[(script == 0) | ~able.any(axis=1)] = 0
        return scores


def learn_languages(labelled: DataFrame, per_language: int = 3000) -> LanguageModel:
    """Learns from ``text`` and ``lang``, from about ``per_language`` different whole texts of each language.

    Texts are chosen by a hash of their content, so the same table gives the same model. Copies of a text
    count once, both for the share that is chosen and in what is learnt.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    different = labelled.select("lang", F.xxhash64("text").alias("key")).distinct()
    sizes = {row["lang"]: row["count"] for row in different.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros((len(SCRIPT_BYTES) + 1, 0), bool))
    part = F.create_map(*[F.lit(x) for name in languages for x in (name, per_language / sizes[name])])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * part[F.col("lang")]).distinct()

    def count(batches):
        seen = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for words in word_blocks(batch.column(1), fold_case=True, separators=PUNCTUATION):
                if not len(words.start):
                    continue
                threes, others = letter_features(words)
                inner = np.zeros(len(words.data) + 1, np.int64)
                np.add.at(inner, words.start, 1)
                np.add.at(inner, np.maximum(words.end - 2, words.start), -1)
                inside = np.flatnonzero(np.cumsum(inner)[: len(threes)] > 0)
                text_of = words.row[np.searchsorted(words.start, inside, "right") - 1]
                script, own = word_scripts(words), names[words.first_row : words.first_row + words.rows]
                for name in set(own):
                    table = seen.setdefault(name, np.zeros(FEATURES + len(SCRIPT_BYTES) + 1))
                    mine = own == name
                    used = [threes[inside[mine[text_of]]], *(x[mine[words.row]] for x in others), FEATURES + script[mine[words.row]].astype(np.int64)]
                    table += np.bincount(np.concatenate(used), minlength=len(table))
        for name, table in seen.items():
            cells = np.flatnonzero(table)
            yield pa.record_batch([pa.array([name] * len(cells)), pa.array(cells), pa.array(table[cells])], names=["lang", "cell", "n"])

    counts = np.zeros((FEATURES + len(SCRIPT_BYTES) + 1, len(languages)))
    totals = chosen.mapInArrow(count, "lang string, cell long, n double").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    counts[totals["cell"].to_numpy(np.int64), [languages.index(x) for x in totals["lang"]]] = totals["n"].to_numpy(np.float64)
    weights = np.log((counts[:FEATURES] + 0.5) / (counts[:FEATURES].sum(axis=0) + 0.5 * FEATURES))
    scripts = counts[FEATURES:]
    # Neighbouring sequences of a word overlap and say much the same, so each counts for a third.
    return LanguageModel(languages, (weights - weights.mean(axis=1, keepdims=True)) / 3, scripts > 0.01 * np.maximum(scripts[1:].sum(axis=0), 1))


def best_path(scores: np.ndarray, cost: float) -> list[tuple[int, int]]:
    """Viterbi: (first word, language) of each span of the best labelling.

    A language may change wherever the best-scored language of a word differs from the word's before.
    """
    top = scores.argmax(axis=1)
    begins = np.flatnonzero(np.append(True, top[1:] != top[:-1]))
    states, came = [0.0] * scores.shape[1], []
    for run in np.add.reduceat(scores, begins).tolist():
        best = max(range(len(states)), key=states.__getitem__)
        change = states[best] - cost
        came.append([i if state >= change else best for i, state in enumerate(states)])
        states = [max(state, change) + own for state, own in zip(states, run)]
    language, spans = max(range(len(states)), key=states.__getitem__), []
    for at in range(len(begins) - 1, -1, -1):
        before = came[at][language]
        if at == 0 or before != language:
            spans.append((int(begins[at]), language))
        language = before
    return spans[::-1]


def _needs_path(scores: np.ndarray, first: np.ndarray, row: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Which texts could gain more than the cost of a change by leaving their best language for a while."""
    lead = scores - np.take_along_axis(scores, best[row][:, None], axis=1)
    sums = np.cumsum(lead, axis=0)
    start = sums[first] - lead[first]  # each text's sum before its first word
    sums = sums - start[row]
    apart = 1e7 * row[:, None]  # later texts lie lower, so a running minimum starts anew with each
    lowest = np.minimum.accumulate(sums - lead - apart, axis=0) + apart
    gain = np.maximum.reduceat((sums - lowest).max(axis=1), first)
    return gain > SWITCH_COST


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans``.

    ``lang_pred`` is the language of most words, ``und`` for a text that is null or has no letter, or if
    nothing was learnt. ``score`` is that language's share of the words times the chance that the
    model gives it on them. ``lang_spans`` lists ``lang``, ``start`` and ``words`` of each span, counted in
    words. Only ``text`` is looked at, as a whole. Other columns pass through; the three added ones
    replace columns of the same name.
    """
    added = ["lang_pred", "score", "lang_spans"]
    rows = packed(docs, added)
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.scripts))
    span_type = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))

    def labelled_text(scores: np.ndarray, spans: list[tuple[int, int]], names: list[str]) -> tuple[str, float, list[dict]]:
        ends = [start for start, _ in spans[1:]] + [len(scores)]
        size = np.zeros(len(names))
        for (start, language), end in zip(spans, ends):
            size[language] += np.count_nonzero(scores[start:end].any(axis=1)) + 1e-6
        main = int(size.argmax())
        total = sum(scores[start:end].sum(axis=0) for (start, language), end in zip(spans, ends) if language == main)
        chance = 1 / np.exp(total - total[main]).clip(max=1e9).sum()
        listed = [{"lang": names[language], "start": start, "words": end - start} for (start, language), end in zip(spans, ends)]
        return names[main], float(chance * size[main] / size.sum()), listed

    def label(batches):
        known = LanguageModel(*shared.value)
        block_bytes = SCORES_HELD // max(len(known.languages), 4)
        for batch in batches:
            texts, out = batch.column(1), [("und", 0.0, [])] * batch.num_rows
            for words in word_blocks(texts, block_bytes, fold_case=True, separators=PUNCTUATION) if known.languages else ():
                if not len(words.start):
                    continue
                scores = known.word_scores(words)
                present, first = np.unique(words.row, return_index=True)
                row = np.searchsorted(present, words.row)
                best = np.add.reduceat(scores, first).argmax(axis=1)
                mixed = _needs_path(scores, first, row, best)
                lettered = np.maximum.reduceat(word_scripts(words), first) > 0
                for i, (start, end) in enumerate(zip(first, np.append(first[1:], len(row)))):
                    at = words.first_row + int(present[i])
                    if lettered[i] or any(map(str.isalpha, texts[at].as_py())):
                        own = scores[start:end]
                        out[at] = labelled_text(own, best_path(own, SWITCH_COST) if mixed[i] else [(0, int(best[i]))], known.languages)
            names, chances, spans = zip(*out) if out else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(chances, pa.float64()), pa.array(spans, span_type)], names=["_row", *added])

    schema = with_columns(rows, "lang_pred string, score double, lang_spans array<struct<lang:string,start:bigint,words:bigint>>")
    return rows.mapInArrow(label, schema).select("_row.*", *added)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicts every document's language with a model learnt from three quarters of them.

    ``held_out`` marks the documents, chosen by a checksum of their id, that the model never saw.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", held_out)
    model = learn_languages(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")

"""Stretches of text that repeat themselves over and over, and their removal.

A run is a stretch of words in which every word equals the one ``period`` words before it, at least
``repeats`` times over. Loops of a broken scraper or a language model stuck on a phrase look like this.

Runs are found in two steps. In a run every word occurs at least ``repeats`` times, so a word that is
rarer than that within its text belongs to none, and splits the text there. Within the parts, more words
are now too rare, and they split again until nothing changes. Most texts are gone by then. What is left
is compared with itself at every lag that fits ``repeats`` times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import packed, with_columns
from orderlens.llm.word_arrays import BASE, mixed, powers, word_blocks

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def frequent_segments(words: np.ndarray, rows: np.ndarray, least_words: int, repeats: int) -> list[tuple[int, int]]:
    """The ranges of ``words`` left when each word too rare within its range is taken out.

    ``rows`` numbers the text of each word; no range spans two texts. Every word of a range occurs
    there ``repeats`` times or more, and no range is shorter than ``least_words``.
    """
    at, part = np.arange(len(words)), rows
    while len(at):
        long = np.bincount(part)[part] >= least_words
        at, part = at[long], part[long]
        _, word, counts = np.unique(mixed(words[at] + mixed(part.astype(np.uint64))), return_inverse=True, return_counts=True)
        frequent = counts[word] >= repeats
        if frequent.all():
            break
        at, part = at[frequent], part[frequent]
        cut = np.ones(len(at), bool)
        cut[1:] = (at[1:] != at[:-1] + 1) | (part[1:] != part[:-1])
        part = np.cumsum(cut) - 1
    edges = np.flatnonzero(np.diff(part)) + 1
    return [(int(piece[0]), int(piece[-1]) + 1) for piece in np.split(at, edges)] if len(at) else []


def _same_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many items ``a`` and ``b`` have in common from their start."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        differ = a[done : done + step][: n - done] != b[done : done + step][: n - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), step * 2
    return n


def runs_in(words: np.ndarray, least_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all maximal runs, each with its smallest period.

    A run of period q equals itself q words on for at least 2q words, since ``repeats`` is 3 or more. So
    three samples in a row, taken every q words, are equal, and the q words from the first equal the
    next q. Lags are tried from the smallest; a place inside a known run of a smaller period can only
    show a multiple of that period and is passed over.
    """
    n, found = len(words), []
    factors = powers(BASE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * factors[:n], out=sums[1:])
    known_end = np.zeros(n, np.int64)  # of the run found at each word that reaches farthest
    for lag in range(1, n // repeats + 1):
        samples = words[::lag]
        same = samples[1:] == samples[:-1]
        places = np.flatnonzero(same[1:] & same[:-1]) * lag
        if not len(places):
            continue
        places = places[known_end[places] < places + 2 * lag]
        places = places[(sums[places + lag] - sums[places]) * factors[lag] == sums[places + 2 * lag] - sums[places + lag]]
        end = 0
        for place in places.tolist():
            if place < end:
                continue
            start = place - _same_ahead(words[:place][::-1], words[: place + lag][::-1])
            end = place + _same_ahead(words[place:], words[place + lag :])
            length = end + lag - start
            if length >= max(least_words, repeats * lag):
                found.append((start, length, lag))
                known_end[start : end + lag] = np.maximum(known_end[start : end + lag], end + lag)
    return found


def with_runs(docs: DataFrame, least_words: int = 24, repeats: int = 3) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed_text``.

    ``runs`` lists every run of ``least_words`` words or more that holds its period ``repeats`` times (3 or
    more) and can't be extended, by start, then period; ``start`` counts words from 0. Runs of different periods may
    overlap. ``collapsed_text`` keeps each run's first period, and all words outside runs, joined by one
    space. Words are separated by ASCII white space.

    Null, empty and blank texts have no words, no runs and the empty ``collapsed_text``. Each row is judged
    alone, so repeated rows and null ids are no special case. All columns pass through; the three added
    ones replace columns of the same name.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")
    added = ["n_words", "runs", "collapsed_text"]
    rows = packed(docs, added)

    def find(batches):
        for batch in batches:
            texts = batch.column(1)
            for words in word_blocks(texts):
                first_word = np.searchsorted(words.row, np.arange(words.rows + 1))
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(words.rows)]
                for begin, end in frequent_segments(words.hash, words.row, least_words, repeats):
                    row = int(words.row[begin])
                    offset = begin - int(first_word[row])
                    runs[row] += [(start + offset, length, period) for start, length, period in runs_in(words.hash[begin:end], least_words, repeats)]
                kept = []
                for own, text in zip(runs, texts.slice(words.first_row, words.rows).cast(pa.binary()).to_pylist()):
                    tokens = (text or b"").split()
                    if own:
                        own.sort(key=lambda run: (run[0], run[2]))
                        depth = np.zeros(len(tokens) + 1, np.int64)
                        for start, length, period in own:
                            depth[start + period] += 1
                            depth[start + length] -= 1
                        tokens = [tokens[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                    kept.append(b" ".join(tokens))
                flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
                fields = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
                offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(words.first_row, words.rows),
                        pa.array(np.diff(first_word)),
                        pa.ListArray.from_arrays(offsets, fields),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["_row", *added],
                )

    return rows.mapInArrow(find, with_columns(rows, f"n_words long, runs array<{RUN}>, collapsed_text string")).select("_row.*", *added)


def most_repeated(runs: Column) -> Column:
    """The run that holds its period most often, compared exactly; the first of equal ones. Null without runs."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUN), better)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): how many runs it has, the most repeated one, and SHA-256
    digests of all runs and of the text without their repeats."""
    judged = with_runs(docs.select("doc_id", "text")).withColumn("most", most_repeated(F.col("runs")))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return judged.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        "n_words",
    )

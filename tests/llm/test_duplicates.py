"""Near-duplicate groups and repeated passages against brute force."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlens.llm.corpus import row_key
from orderlens.llm.graph import components, spanning_links
from orderlens.llm.passages import without_repeats
from orderlens.llm.simhash import near_duplicate_groups, similar_fingerprints


def simple_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("distance", [3, 4, 6])
def test_all_pairs_within_the_distance_are_found(spark, distance):
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), False)) for _ in range(900)], np.uint64)
    values = np.unique(np.append(centres, np.repeat(centres, 3) ^ flips))
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= distance, 1))
    signed = values.view(np.int64)
    expected = {tuple(sorted((int(signed[a]), int(signed[b])))) for a, b in near}
    found = similar_fingerprints(spark.createDataFrame([(int(v),) for v in signed], "fp long"), distance)
    assert {tuple(r) for r in found.collect()} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 4)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: root for x, root in roots(links).items() if x != root}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_dense_family_leaves_few_links(spark):
    flips = {1 << a | 1 << b for a in range(40) for b in range(40)}
    family = spark.createDataFrame([(0x123456789ABCDEF ^ flip,) for flip in flips], "fp long")
    links = similar_fingerprints(family, 4)
    assert links.distinct().count() == len(flips) * (len(flips) - 1) // 2
    for held in (500_000, 100):
        few = spanning_links(links, held)
        assert len({row.root for row in components(few).collect()}) == 1
        assert components(few).count() == len(flips) - 1
    assert spanning_links(links).count() <= 8 * len(flips)  # one a member in each of eight tasks


def test_near_duplicate_groups(odd_texts, documents):
    for docs in (documents, odd_texts):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        prints = [simple_fingerprint(text) for _, text in rows]
        same = roots([(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[: i + 1]) if (a ^ b).bit_count() <= 4])
        groups = {}
        for i, root in same.items():
            groups.setdefault(root, []).append(rows[i][0])
        lowest = {root: min((x for x in ids if x is not None), default=None) for root, ids in groups.items()}
        expected = Counter((rows[i][0], prints[i], lowest[same[i]]) for i in range(len(rows)))
        assert Counter((r.doc_id, r.fp % (1 << 64), r.component_id) for r in near_duplicate_groups(docs).collect()) == expected
        assert near_duplicate_groups(docs.where("false")).count() == 0


def test_repeated_passages(odd_texts, documents):
    for docs in (documents, odd_texts):
        rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
        seen = Counter(tuple(words[i : i + 35]) for _, words in rows for i in range(len(words) - 34))
        expected = Counter()
        for doc_id, words in rows:
            gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
            expected[doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
        cut = without_repeats(docs)
        assert set(docs.columns) <= set(cut.columns)
        assert Counter(tuple(r) for r in cut.select("doc_id", "n_words", "n_removed", "kept_text").collect()) == expected
        assert without_repeats(docs.where("false")).count() == 0


def test_row_keys_tell_rows_apart(odd_texts):
    assert odd_texts.select(row_key()).distinct().count() == odd_texts.select("doc_id", "text").distinct().count()
    assert odd_texts.where(F.col("doc_id").isNull()).select(row_key()).first()[0] is not None

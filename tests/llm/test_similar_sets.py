"""The similarity join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from halfstar.llm.similar_sets import WordHashes, blocks, shingles, similar_documents, size_bands
from tests.llm.helpers import documents


def all_pairs(rows):
    """{(doc_id, n_shingles, component_id)} by comparing every document with every other."""
    sets = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(5, len(words))
        sets.append((doc_id, {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (doc_id, _), g in zip(sets, group):
        lowest[g] = min(lowest.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), lowest[g]) for (doc_id, s), g in zip(sets, group))


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], [rng.choice("pqrstu") * 3], [words[at], "new"]])
    return " ".join(words)


def test_documents_link_like_all_pairs(spark):
    rng = random.Random(6)
    new = lambda n: [rng.choice("abcdefghij") + rng.choice("klmnop") + str(rng.randrange(40)) for _ in range(n)]
    texts = []
    for size in [5, 6, 8, 9, 11, 14, 20, 30, 60, 150, 400]:
        for _ in range(8):
            base = new(size)
            texts += [" ".join(base)] + [edited(rng, base, rng.randint(0, max(1, size // 25))) for _ in range(4)]
    # a passage that many otherwise different documents share, and a large group of near copies
    passage, base = new(60), new(80)
    texts += [" ".join(new(rng.randint(20, 90)) + passage + new(20)) for _ in range(150)]
    texts += [edited(rng, base, rng.randint(1, 3)) for _ in range(150)]
    texts += [None, "", " \n", "A b", "a B", "a b c", "É x", "é x"]
    rng.shuffle(texts)
    rows = [(k * 7 % 10007, t) for k, t in enumerate(texts)]
    table = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id long, text string, node int, key string")
    assert sorted(tuple(r) for r in similar_documents(table).collect()) == all_pairs(rows)


def test_odd_and_empty_tables(spark):
    docs = documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in similar_documents(docs).collect()) == all_pairs(rows)
    assert similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("fine", [False, True])
@pytest.mark.parametrize("n", [4, 5, 7, 12, 30, 100, 333])
def test_linked_sets_share_more_blocks_than_they_may_pass_over(n, fine):
    rng = np.random.default_rng(n)
    for _ in range(300):
        union = rng.integers(0, 1 << 63, n, np.uint64)
        differ = int(n * 0.2)
        mine = rng.random(differ) < rng.random()
        a = np.concatenate((union[differ:], union[:differ][mine]))
        b = np.concatenate((union[differ:], union[:differ][~mine]))
        if len(a) == len(b) == n:
            continue
        mine, other = ({group: (spare, set(keys.tolist())) for group, spare, keys in blocks(x, 80, fine)} for x in (a, b))
        assert any(len(keys & other[g][1]) > max(spare, other[g][0]) for g, (spare, keys) in mine.items() if g in other)


def test_bands_cover_every_possible_partner():
    for n in range(1, 400):
        for m in range(n, n * 5 // 4 + 1):
            common = [(band, budget) for band, budget in size_bands(n, 80) if band in dict(size_bands(m, 80))]
            assert any((n + m) * 20 // 180 <= budget for _, budget in common)


def test_shingles_ignore_case_of_latin_letters_only():
    hashes = WordHashes()
    same = lambda a, b: np.array_equal(shingles(a, hashes), shingles(b, hashes))
    assert same("One TWO three", "one\ttwo three") and not same("É", "é") and not same("a b", "ab")

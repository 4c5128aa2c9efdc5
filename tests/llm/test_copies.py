import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from halfstar.llm.exact_copies import copy_groups, drop_copies
from halfstar.llm.near_copies import components, drop_near_copies, list_links, near_groups, position_groups
from tests.llm.helpers import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_copies_match_brute_force(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        text = r.text or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), r.doc_id))
    expected = Counter((i, min(v)[1], len(v), hashlib.sha256(t.encode()).hexdigest()) for t, v in groups.items() for _, i in v)
    found = copy_groups(docs, fan_in=2).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def plain_simhash(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark):
    docs = documents(spark, 30)
    rows = sorted(((r.doc_id, plain_simhash(r.text)) for r in docs.collect()))
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= 3:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    expected = Counter((rows[i][0], f"{rows[i][1]:016x}", rows[root[i]][0]) for i in range(len(rows)))
    found = near_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected
    assert drop_near_copies(drop_copies(docs)).count() == len(set(root))


def test_any_five_positions_contain_a_group():
    from itertools import combinations
    groups = position_groups()
    assert all(any(set(g) <= set(five) for g in groups) for five in combinations(range(8), 5))


@pytest.mark.parametrize("varying", [0x0F0F_0F0F, 0x001F_1F1F, 0x0000_0FFF])
def test_long_posting_list_connects_like_all_pairs(varying):
    rng = np.random.default_rng(2)
    base = np.uint64(0xABCD_0123_0000_0000)
    prints = np.unique(base | rng.integers(0, 1 << 32, 700, np.uint64) & np.uint64(varying))
    assert len(prints) > 512

    def groups(links):
        root = np.arange(len(prints))
        for i, j in links:
            root[root == root[j]] = root[i]
        return {frozenset(np.flatnonzero(root == r).tolist()) for r in set(root.tolist())}
    pairs = [(i, j) for i in range(len(prints)) for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3) if j > i]
    assert groups(list_links(prints, 5, 3)) == groups(pairs)


def test_long_posting_list_finds_a_link_across_three_bytes():
    # five bytes agree throughout; the last member is within three bits of the first alone, one bit in each other byte
    rng = np.random.default_rng(3)
    others = rng.integers(0, 1 << 24, 4000, np.uint64)
    first, last = np.uint64(0), np.uint64(0x010101)
    others = others[(np.bitwise_count(others) > 3) & (np.bitwise_count(others ^ last) > 3)][:600]
    prints = np.concatenate(([first], others, [last])) | np.uint64(0xABCD_0123_4500_0000)
    assert len(prints) == 602
    linked = {i for link in list_links(prints, 5, 3) for i in link}
    assert {0, 601} <= linked


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(i, 7) for i in range(200, 260)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_empty_table(spark):
    none = documents(spark).limit(0)
    assert copy_groups(none).count() == near_groups(none).count() == drop_copies(none).count() == 0

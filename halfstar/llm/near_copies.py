"""Near duplicates by SimHash and a byte-position inverted index.

A fingerprint has eight bytes. Two fingerprints that differ in at most three
bits differ in at most three bytes, so at least five bytes agree in value and
position. The index posts each fingerprint under groups of byte positions that
are chosen so that any five positions contain one of the groups whole: no pair
can be missed. For each pair that meets in a posting list the shared positional
bytes are counted; pairs below the guaranteed minimum of five go, the others are
verified bit by bit.

Equal fingerprints are merged before indexing, so a text that fills a third of
the table is one posting. A posting list of many different fingerprints does not
turn into pairs either: only links that join two groups not yet connected leave
the list. Connected groups are then found by alternating star contractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import keyed, read_parquet, row_id, row_key, text_or_empty
from halfstar.session import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
N_BYTES = 8
# Posting lists with more members than this are split by blocks of bits.
LONG_LIST = 512


def simhash(text: str, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of one text, repeats included."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[width - 1:].tolist())),
                         np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        bits = np.unpackbits(hashes[at:at + 8192].astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, fingerprint as signed 64-bit) of every whole text."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([simhash(t) for t in b.column(2).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(prints)],
                                             ["doc_id", "row_key", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), text_or_empty().alias("text")).mapInArrow(
        add, "doc_id long, row_key long, fingerprint long")


def position_groups(n_bytes: int = N_BYTES, agreeing: int = 5, size: int = 4) -> list[tuple[int, ...]]:
    """Groups of ``size`` byte positions such that any ``agreeing`` positions
    contain at least one group; greedy, so not always the fewest."""
    open_sets = {frozenset(c) for c in combinations(range(n_bytes), agreeing)}
    groups = []
    while open_sets:
        best = max(combinations(range(n_bytes), size), key=lambda g: sum(s.issuperset(g) for s in open_sets))
        groups.append(best)
        open_sets = {s for s in open_sets if not s.issuperset(best)}
    return groups


def list_links(prints: np.ndarray, least_bytes: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect a posting list's fingerprints: a spanning forest of
    all pairs that share enough bytes and differ in few enough bits.

    The bits that vary in a long list are dealt into one block more than a pair
    may have differing bits. Any such pair agrees in a whole block, so members are
    compared only where a block agrees, block by block.
    """
    n = len(prints)
    octets = prints.view(np.uint8).reshape(n, -1)
    group = np.arange(n)
    links = []

    def compare(members: np.ndarray) -> None:
        for k, i in enumerate(members[:-1].tolist()):
            other = members[k + 1:]
            other = other[group[other] != group[i]]
            if not len(other):
                continue
            other = other[(octets[other] == octets[i]).sum(axis=1) >= least_bytes]
            for j in other[np.bitwise_count(prints[other] ^ prints[i]) <= max_bits].tolist():
                if group[j] != group[i]:
                    links.append((i, j))
                    group[group == group[j]] = group[i]

    if n <= LONG_LIST:
        compare(np.arange(n))
        return links
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [b for b in range(64) if varying >> b & 1]
    for block in np.array_split(bits, max_bits + 1):
        part = prints & np.uint64(sum(1 << b for b in block.tolist()))
        order = np.argsort(part, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            compare(members)
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links between different fingerprints, enough to connect all that
    are within ``max_bits`` of each other."""
    least = N_BYTES - max_bits
    groups = position_groups(N_BYTES, least, least - 1)
    masks = [sum(0xFF << (8 * p) for p in g) for g in groups]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = distinct.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("positions", "value"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = None, np.zeros(0, np.uint64)

        def close(values: np.ndarray) -> list[tuple[int, int]]:
            return [(int(values[i]), int(values[j])) for i, j in list_links(values, least, max_bits)]

        for b in batches:
            if not b.num_rows:
                continue
            pos, value, prints = (b.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            prints = prints.view(np.uint64)
            cut = np.flatnonzero((pos[1:] != pos[:-1]) | (value[1:] != value[:-1])) + 1
            edges = np.concatenate(([0], cut, [len(pos)]))
            found = []
            if (pos[0], value[0]) == held_key:
                prints_first = np.concatenate((held, prints[:edges[1]]))
            else:
                found += close(held) if len(held) > 1 else []
                prints_first = prints[:edges[1]]
            for k in np.flatnonzero(np.diff(edges) > 1).tolist():
                if 0 < k < len(edges) - 2:
                    found += close(prints[edges[k]:edges[k + 1]])
            if len(edges) > 2:
                found += close(prints_first) if len(prints_first) > 1 else []
                held = prints[edges[-2]:].copy()
            else:
                held = prints_first.copy()
            held_key = (pos[-1], value[-1])
            if found:
                pairs = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        if len(held) > 1 and (found := close(held)):
            pairs = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (posted.select("positions", "value", "fingerprint").repartition("positions", "value")
            .sortWithinPartitions("positions", "value").mapInArrow(link, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node
    reachable. Alternates large-star and small-star steps, each one grouped
    minimum and one join, until nothing changes; chains shrink fast, and the
    links are written after each round."""
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """Hangs the neighbours of each node (the larger ones, or the smaller
        ones and the node itself) on its smallest neighbour."""
        both = (edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        joined = both.join(least, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                least.select("a", F.col("low").alias("b")))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = materialize(star(star(edges, True), False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def near_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, row_key, fingerprint, component_id, kept), one row per row of ``docs``.

    Texts link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links, and one row of
    each component is ``kept``. Null and empty texts have fingerprint zero and
    link like any other. Null ids come last. Repeated rows are copies of each
    other. An empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs), "fingerprints")
    best = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min(best).alias("best")), "distinct")
    roots = materialize(components(fingerprint_links(distinct, max_bits)), "roots")
    linked = distinct.join(roots, distinct["fingerprint"] == roots["node"])
    lowest = linked.groupBy("root").agg(F.min("best").alias("low"))
    moved = roots.join(lowest, "root").select(F.col("node").alias("fingerprint"), "low")
    final = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("low", "best").alias("low"))
    return rows.join(final, "fingerprint").select(
        "doc_id", "row_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("low.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("low.row_key")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies. Rows that repeat both id and
    text all stay or all go; remove exact copies first."""
    dropped = materialize(near_groups(docs), "near").where("not kept").select("row_key", row_id())
    return keyed(docs).join(dropped, ["row_key", "id"], "left_anti").select("row.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its fingerprint and its group of near copies."""
    return near_groups(read_parquet(spark, data_dir, "documents")).drop("row_key", "kept")

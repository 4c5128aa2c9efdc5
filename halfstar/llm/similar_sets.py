"""Documents that share most of their word shingles, by a parity-sketch join.

A document is the set of its five-word shingles. Each shingle flips one bit of a very
wide sketch, so the bits in which two sketches differ are at most as many as the
shingles in which the documents differ. Linked documents of a size band differ in at
most ``budget`` shingles. The sketch is cut into ``budget + 1 + spare`` blocks: linked
documents then agree in at least ``1 + spare`` whole blocks, whatever they contain. A
block is known by the exclusive or of a random number for each of its set bits, so the
wide sketch is never stored.

The spare blocks keep documents out that only share a common passage:

1. A document that has no more than ``spare`` blocks in common with others, empty ones
   included, has no partner. In most corpora this settles the majority.
2. The others are cut into finer blocks. There every document may pass over its ``spare``
   most common ones and still meets its partners in the rest.
3. Documents that still meet are compared shingle by shingle. A list of documents with
   a common block isn't turned into all its pairs: each document is first compared with
   one leader, and only what is then still apart from the rest of a list is compared with
   it. Short sketches decide first, so few pairs need their shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm.common import read_parquet, row_key, text_or_empty
from halfstar.llm.near_copies import components
from halfstar.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Upper ends of the size bands grow by this factor; a document is in at most two bands.
BAND_GROWTH = 1.5
# Sketches of a document that has too many empty blocks are tried again with other bits.
TRIES = 8
# Lists are compared in full once that takes at most so many pairs for each of their
# rows, or once fewer than this share of the comparisons with a leader finds a link.
PAIRS_PER_ROW = 8
LEADER_SHARE = 0.1
# 64-bit numbers in the short sketch of a set.
SHORT_SKETCH = [f"bits{k}" for k in range(8)]
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hash of each word, remembered for as many words as fit comfortably."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str, hashes: WordHashes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different shingles; one for a text with fewer words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return ids
    found = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        found = mix(found * ODD + ids[k:len(words) - width + 1 + k])
    return np.unique(found)


def size_bands(n: int, min_percent: int) -> list[tuple[int, int]]:
    """(band, budget) of the bands in which a set of ``n`` shingles can have a partner that
    is no smaller or, in its own band, no larger. A band's budget is the largest symmetric difference of linked sets."""
    found, start, band = [], 1, 0
    while 100 * n >= min_percent * start:
        end = max(start + 1, int(start * BAND_GROWTH))
        if n < end:
            found.append((band, 2 * (end - 1) * (100 - min_percent) // (100 + min_percent)))
        start, band = end, band + 1
    return found


def blocks(tokens: np.ndarray, min_percent: int, fine: bool = False) -> Iterator[tuple[int, int, np.ndarray]]:
    """(group, spare, keys) for each sketch of a document: the keys of its blocks that
    are not empty, and how many of them it may still pass over. Fine sketches have about
    one shingle in a block, others about three."""
    for band, budget in size_bands(len(tokens), min_percent):
        if not budget:
            continue  # only equal sets link
        spare = 5 * budget if fine else 1 + budget // 3
        n_blocks = np.uint64(budget + 1 + spare)
        for attempt in range(TRIES):
            group = band * (TRIES + 1) + attempt
            bits = mix(tokens ^ np.uint64(attempt * int(ODD) % (1 << 64)))
            at = (bits >> np.uint64(32)) % n_blocks
            order = np.argsort(at)
            at = at[order]
            starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
            content = np.bitwise_xor.reduceat(mix(bits[order] + ODD), starts)
            yield group, max(0, spare - int(n_blocks) + len(starts)), mix(content + mix(at[starts] + np.uint64(group << 32)))
            if int(n_blocks) - len(starts) <= spare:
                break
        else:
            # nearly all shingles fell into a few blocks each time: such documents all meet
            yield band * (TRIES + 1) + TRIES, 0, mix(np.array([band], np.uint64))


def document_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, n_shingles, digest) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            sets = [shingles(t, hashes) for t in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())], names)
    names = ["doc_id", "row_key", "n_shingles", "digest"]
    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, row_key long, n_shingles long, digest binary")


def meeting_sets(docs: DataFrame, min_percent: int) -> DataFrame:
    """(mark) of the sets that have enough blocks in common with other sets to have a
    partner; ``mark`` is the start of a set's digest."""
    names = ["key", "mark", "spare"]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            rows = [np.zeros((3, 0), np.int64)]
            for text in b.column(0).to_pylist():
                tokens = shingles(text, hashes)
                mark = np.frombuffer(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()[:8], ">i8")[0]
                for group, spare, found in blocks(tokens, min_percent):
                    # the last byte tells a document's sketches apart
                    keys = (found & np.uint64((1 << 64) - 256) | np.uint64(group % 256)).view(np.int64)
                    rows.append(np.stack((keys, np.full(len(keys), mark), np.full(len(keys), spare))))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(rows, axis=1))), names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, rows = None, np.zeros((3, 0), np.int64)

        def shared(rows: np.ndarray, after: int | None) -> pa.RecordBatch:
            """The rows whose neighbour has the same key."""
            same = rows[0, 1:] == rows[0, :-1]
            chosen = np.append(same, rows[0, -1] == after) | np.insert(same, 0, rows[0, 0] == before)
            return pa.RecordBatch.from_arrays(list(map(pa.array, rows[:, chosen])), names)
        for b in batches:
            rows = np.concatenate((rows, np.stack([c.to_numpy() for c in b.columns])), axis=1)
            # sorted by key and mark: copies of a set lie side by side and count once
            new = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
            rows = rows[:, np.insert(new, 0, True)] if rows.shape[1] else rows
            if rows.shape[1] > 1:
                yield shared(rows[:, :-1], int(rows[0, -1]))
                before, rows = int(rows[0, -2]), rows[:, -1:]
        if rows.shape[1]:
            yield shared(rows, None)
    kinds = ", ".join(f"{c} long" for c in names)
    return (docs.select(text_or_empty().alias("text")).mapInArrow(post, kinds)
            .repartition("key").sortWithinPartitions("key", "mark").mapInArrow(meet, kinds)
            .groupBy("mark", F.col("key").bitwiseAND(F.lit(255)).alias("group"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("spare").alias("spare")).where("n > spare").select("mark").distinct())


def block_lists(sets: DataFrame, min_percent: int) -> DataFrame:
    """(node, keys): the blocks that a set has in common with others, without its most common ones."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ends, hashes = b.column(1).offsets.to_numpy(), b.column(1).values.to_numpy().view(np.uint64)
            rows = [(node, group, spare, keys) for node, start, end in zip(b.column(0).to_pylist(), ends, ends[1:])
                    for group, spare, keys in blocks(hashes[start:end], min_percent, fine=True)]
            if rows:
                node, group, spare, keys = zip(*rows)
                sizes = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), *(pa.array(np.repeat(np.array(c, np.int64), sizes)) for c in (node, group, spare))],
                    ["key", "node", "group", "spare"])
    posted = materialize(sets.select("node", "hashes").mapInArrow(post, "key long, node long, group long, spare long"), "blocks")

    def shared(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    worst_first = Window.partitionBy("node", "group").orderBy(F.desc("n"), "key")
    rare = (posted.join(shared(posted), "key").withColumn("rank", F.row_number().over(worst_first))
            .where("rank > spare").select("key", "node"))
    rare = materialize(rare, "rare-blocks")
    return materialize(by_node(rare.join(shared(rare).select("key"), "key")), "lists")


def by_node(members: DataFrame) -> DataFrame:
    """Lists the other way round: a set has at most a few keys for each of its shingles."""
    return members.groupBy("node").agg(F.collect_list("key").alias("keys"))


def verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose sets really share enough."""
    hashes = sets.select("node", "n_shingles", "hashes")
    both = (pairs.join(hashes.toDF("a", "n_a", "set_a"), "a").join(hashes.toDF("b", "n_b", "set_b"), "b")
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * min_percent))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), common.alias("common"))
            .where(F.col("common") * 100 >= (F.col("n") - F.col("common")) * min_percent).select("a", "b"))


def may_link(min_percent: int) -> Column:
    """Whether the sizes and short sketches of two sets allow a link: ``x`` and ``y`` hold them."""
    size_x, size_y = F.col("x.n_shingles"), F.col("y.n_shingles")
    differ = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in SHORT_SKETCH)
    return ((F.least(size_x, size_y) * 100 >= F.greatest(size_x, size_y) * min_percent)
            & (differ * (100 + min_percent) <= (size_x + size_y) * (100 - min_percent)))


def set_links(lists: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame | None:
    """(node, root) of the linked sets, ``root`` being the same for all that can be
    reached from each other; None if no list has two sets."""
    links = roots = None
    round_no, in_full = 0, False
    sketch = F.struct("n_shingles", *SHORT_SKETCH)
    while True:
        known = lists.withColumn("root", F.col("node")) if roots is None else (
            lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        members = known.select("node", "root", F.explode("keys").alias("key"))
        parts = members.groupBy("key", "root").agg(F.count(F.lit(1)).cast("double").alias("n"))
        apart = materialize(parts.groupBy("key").agg(
            F.sum("n").alias("n"), ((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs"),
            F.max(F.struct("n", "root"))["root"].alias("largest")).where("pairs > 0"), "apart")
        rows, n_pairs = apart.agg(F.sum("n"), F.sum("pairs")).first()
        if not rows:
            return roots
        still_open = members.join(apart.select("key", "largest"), "key")
        in_full = in_full or n_pairs <= PAIRS_PER_ROW * rows
        if in_full:
            # every pair that is apart has a set outside the list's largest group
            mine = still_open.join(sets.select("node", sketch.alias("x")), "node")
            fewer = (mine.where("root <> largest")
                     .select("key", F.col("node").alias("b"), F.col("root").alias("other"), F.col("x").alias("y")))
            pairs = (mine.join(fewer, (mine["key"] == fewer["key"]) & (F.col("root") != F.col("other")) & may_link(min_percent))
                     .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())
        else:
            # the same leader in as many lists as possible, another one in each round
            leaders = still_open.groupBy("key").agg(F.min(F.struct(
                F.xxhash64("node", F.lit(round_no)).alias("draw"), "node", "root")).alias("leader"))
            pairs = (still_open.join(leaders, "key").where("root <> leader.root").groupBy(F.col("node").alias("a"))
                     .agg(F.min("leader").alias("leader")).select("a", F.col("leader.node").alias("b")))
        pairs = materialize(pairs, "pairs")
        found = materialize(verified(pairs, sets, min_percent), "links")
        links = found if links is None else links.unionByName(found)
        n_found = found.count()
        if n_found:
            roots = materialize(components(links), "roots")
        if in_full:
            return roots
        lists = materialize(by_node(still_open), "lists")
        in_full = n_found < LEADER_SHARE * pairs.count()
        round_no += 1


def similar_documents(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs``.

    Documents link when their sets of five-word shingles have at least ``min_percent``
    percent of their union in common; ``component_id`` is the smallest doc_id that can be
    reached over links. Only A to Z are lower-cased. A text with fewer words is one
    shingle. Null texts and texts without words have no shingle and link with nothing.
    Null ids come last. Repeated rows link with each other. An empty table gives an empty
    result; other columns are ignored.
    """
    rows = materialize(document_sets(docs), "sets")
    low = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    distinct = materialize(rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min(low).alias("low")).withColumn("node", F.monotonically_increasing_id()), "distinct")
    mark = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")
    meeting = materialize(distinct.withColumn("mark", mark).join(meeting_sets(docs, min_percent), "mark")
                          .select("node", F.col("low.row_key").alias("row_key"), F.col("low.doc_id").alias("id")), "meeting")
    sets = materialize(with_tokens(docs, meeting), "tokens")
    roots = set_links(block_lists(sets, min_percent), sets, min_percent)
    classes = distinct.select("digest", "node", "low")
    if roots is not None:
        linked = classes.join(roots, "node").groupBy("root").agg(F.min("low").alias("best"))
        better = roots.join(linked, "root").select("node", "best")
        classes = classes.join(better, "node", "left").withColumn("low", F.coalesce("best", "low"))
    known = classes.select("digest", F.col("low.doc_id").alias("component_id"))
    return rows.join(known, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def with_tokens(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(node, n_shingles, hashes, bits0, ...) of the chosen documents, one for each node.
    The numbers ``bits`` are a short sketch: every shingle flips one of its bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            sets = [shingles(t, hashes) for t in b.column(1).to_pylist()]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            flipped = [np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1 for s in sets]
            short = np.packbits(np.array(flipped, np.uint8).reshape(-1, width), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(np.diff(offsets).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                 *(pa.array(np.ascontiguousarray(short[:, k])) for k in range(len(SHORT_SKETCH)))],
                ["node", "n_shingles", "hashes", *SHORT_SKETCH])
    width = 64 * len(SHORT_SKETCH)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), row_key().alias("row_key"), text_or_empty().alias("text"))
    found = texts.join(chosen.withColumnRenamed("id", "chosen_id"), "row_key").where(F.col("id").eqNullSafe(F.col("chosen_id")))
    return (found.dropDuplicates(["row_key", "node"]).select("node", "text")
            .mapInArrow(run, "node long, n_shingles long, hashes array<long>, " + ", ".join(f"{c} long" for c in SHORT_SKETCH)))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of shingles and its group of similar documents."""
    return similar_documents(read_parquet(spark, data_dir, "documents"))

"""Packs documents into fixed-length token sequences along a space-filling curve.

Each text becomes a vector of hashed byte trigrams, projected to three
dimensions. The Hilbert curve through that space gives a key under which similar
texts are close, and the documents are range-sorted by it. Their tokens then form
one long line that is cut every ``length`` tokens: neighbours along the curve
share sequences, and only the very last sequence can need padding.

A text is tokenised once, in its place in the order. The partitions' token counts
are the only thing that has to be known across the table before cutting.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfstar.llm.common import read_parquet, row_key, text_or_empty
from halfstar.session import run_folder

LENGTH = 2048
END_ID = 1
DIMENSIONS, BITS = 3, 12
BUCKETS = 1024
SAMPLE_ROWS = 20_000
VOCABULARY = "byte_bpe_50k.tiktoken"
# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder takes runs of white space up to several times this length.
LONG_BLANK = 100_000


class TextEncoder:
    """A byte-level BPE that gives the ids of a ``tokenizers`` file.

    Most texts go through a faster encoder over the same vocabulary. It knows no added
    tokens and fails on very long runs of white space, so texts with either go
    through the file's own encoder.
    """

    def __init__(self, path: str):
        """``path`` names the file of ranks; the ``tokenizers`` file lies beside it, with the ending .json."""
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
        self.whole = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
        added = {token.content: at for at, token in self.whole.get_added_tokens_decoder().items()}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.added = tuple(added)
        self.n_vocab = self.fast.n_vocab

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.added) or len(text) > LONG_BLANK and any(
                m.end() - m.start() > LONG_BLANK for m in re.finditer(r"\s+", text)):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def decode_bytes(self, ids: list[int]) -> bytes:
        return self.fast.decode_bytes(ids)


@cache
def load_tokenizer(path: str) -> TextEncoder:
    """The encoder of a file of ranks, read once per process."""
    return TextEncoder(path)


def projection(seed: int = 5) -> np.ndarray:
    """Random directions in the space of hashed trigrams."""
    return np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS))


def text_point(text: str, directions: np.ndarray) -> np.ndarray:
    """A text's hashed trigram counts, projected and scaled to a unit spread."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) < 3:
        return np.zeros(DIMENSIONS)
    mixed = data[:-2] * np.uint16(73) + data[1:-1] * np.uint16(311) + data[2:] * np.uint16(1021)
    counts = np.bincount(mixed & (BUCKETS - 1), minlength=BUCKETS)
    return counts @ directions / np.linalg.norm(counts)


def hilbert_keys(points: np.ndarray, spread: float = 3.0) -> np.ndarray:
    """Position along the Hilbert curve of each point, a row of coordinates.

    Coordinates are cut off at ``spread`` and take ``BITS`` bits each. From the
    highest bit down, each step turns the remaining cube so that the curve
    through it joins its neighbours, then the bits are interleaved.
    """
    top = (1 << BITS) - 1
    axes = np.clip((points + spread) / (2 * spread) * top, 0, top).astype(np.int64).T.copy()
    bit = 1 << (BITS - 1)
    while bit > 1:
        low = bit - 1
        for k in range(len(axes)):
            turned = (axes[k] & bit) != 0
            swap = np.where(turned, 0, (axes[0] ^ axes[k]) & low)
            axes[0] ^= np.where(turned, low, swap)
            axes[k] ^= swap
        bit >>= 1
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flip = np.zeros_like(axes[0])
    for b in range(BITS - 1, 0, -1):
        flip ^= np.where(axes[-1] >> b & 1, (1 << b) - 1, 0)
    axes ^= flip
    key = np.zeros_like(axes[0])
    for b in range(BITS - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis >> b & 1)
    return key


def curve_places(texts: list[str], ties: np.ndarray) -> np.ndarray:
    """Sort key of each text: its place on the curve, then bits of a hash. Texts at
    the same place, such as many equal ones, can so spread over partitions."""
    directions = projection()
    keys = hilbert_keys(np.array([text_point(t, directions) for t in texts]).reshape(-1, DIMENSIONS))
    spare = 63 - DIMENSIONS * BITS
    return keys << spare | ties & ((1 << spare) - 1)


def along_curve(docs: DataFrame) -> DataFrame:
    """(doc_id, text, part, place): ``part`` numbers stretches of the curve, one to a
    partition, each sorted by ``place``.

    A sample of about ``SAMPLE_ROWS`` places finds cuts that even out the text between
    stretches, which saves computing every place twice. It affects nothing else.
    """
    def place(cuts: np.ndarray) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                places = curve_places(b.column(2).to_pylist(), b.column(1).to_numpy())
                parts = np.searchsorted(cuts, places).astype(np.int32)
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(parts), pa.array(places)],
                                                 ["doc_id", "text", "part", "place"])
        return run

    schema = "doc_id long, text string, part int, place long"
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("tie"), text_or_empty().alias("text"))
    share = SAMPLE_ROWS / max(docs.count(), 1)
    sample = (rows.sample(share, 1) if share < 1 else rows).mapInArrow(place(np.zeros(0, np.int64)), schema).select(
        "place", F.length("text").alias("n")).toPandas().sort_values("place")
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = np.cumsum(sample["n"].to_numpy(np.int64) + 1)
    at = np.searchsorted(sizes, sizes[-1:] * np.arange(1, n_parts) / n_parts) if len(sizes) else []
    cuts = np.unique(sample["place"].to_numpy(np.int64)[at])
    return (rows.mapInArrow(place(cuts), schema).repartitionById(n_parts, F.col("part"))
            .sortWithinPartitions("part", "place", "doc_id"))


def pack(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset), one row per
    piece of a document; ``ids`` holds little-endian unsigned 32-bit token ids.

    Every document ends with ``end_id``, so a null or empty text is one piece of
    one token. A document is cut where a sequence ends and nowhere else.
    Repeated rows are packed as often as they occur. Other columns are ignored.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = load_tokenizer(tokenizer_path), None, 0
        kind = "H" if max(tokenizer.n_vocab, end_id) < 1 << 16 else "I"
        for b in batches:
            ids, starts, sizes = [], [], []
            for text, now in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                if now != part:
                    part, before = now, 0
                found = tokenizer.encode(text)
                found.append(end_id)
                ids.append(array(kind, found).tobytes())
                starts.append(before)
                sizes.append(len(found))
                before += len(found)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(2), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "part", "before", "doc_tokens", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            at, size = b.column(1).to_numpy(), b.column(2).to_numpy()
            # the pieces of a batch follow each other without gaps, like its ids
            pieces = (at + size - 1) // length - at // length + 1
            doc = np.repeat(np.arange(len(at)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[doc] // length + nth
            begin = np.maximum(at[doc], sequence * length)
            n = np.minimum(at[doc] + size[doc], (sequence + 1) * length) - begin
            data = b"".join(b.column(3).to_pylist())
            ids = np.frombuffer(data, np.uint16 if len(data) == 2 * size.sum() else np.uint32).astype("<u4")
            ends = np.concatenate(([0], np.cumsum(n) * 4)).astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            columns = [begin - at[doc], n, binary, size[doc], sequence, begin - sequence * length]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(doc)), *map(pa.array, columns)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    folder = run_folder(spark, "tokens")
    (along_curve(docs).mapInArrow(encode, "doc_id long, part int, before long, doc_tokens long, ids binary")
     .write.option("compression", "zstd").parquet(folder))
    encoded = spark.read.parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition
    begins = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    return (encoded.join(F.broadcast(begins), "part")
            .select("doc_id", (F.col("begin") + F.col("before")).alias("at"), "doc_tokens", "ids")
            .mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return (pack(read_parquet(spark, data_dir, "documents"), default_tokenizer())
            .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))

"""Finds secrets in texts with one combined automaton.

All rules are compiled into a single deterministic automaton (see
``automaton``). It reads every byte of every text once and says, for each byte,
which rules have a match that ends there. Where it reports a match, the rule's own
automaton, which starts at a fixed byte, yields the exact span.

The bytes of many texts advance together: some bytes, such as a line end or a
letter outside ASCII, lead back to the start from every state, so texts fall
into independent stretches that are scanned side by side as arrays. The few longest
stretches are read one by one instead, as arrays gain nothing there.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.automaton import Automaton, compile_rules
from halfstar.llm.common import read_parquet, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A match is ``head`` followed by ``value``. It counts if it has at least
    ``least`` characters, those of the head only if ``with_head``."""

    kind: str
    head: str
    value: str
    least: int = 0
    with_head: bool = True


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""", r"[A-Za-z0-9+/_.=-]+", 12, False),
    Rule("access", "AKIA", "[A-Z0-9]+", 18),
    Rule("hex", "", "[0-9a-f]{16,}"),
)

# Further well-known credential formats.
MORE_RULES = (
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 20),
    Rule("jwt", "eyJ", r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", "-----BEGIN ", "[A-Z ]*PRIVATE KEY-----"),
)

# Bytes scanned side by side at once; bounds the memory of a scan.
BLOCK_BYTES = 4 << 20
# One array step costs about as much as this many single steps.
FEW = 32


def longest(automaton: Automaton, data: bytes, at: int) -> int | None:
    """End of the longest match that begins at ``at``."""
    steps, accepts = automaton.lists
    state, end = 0, at if accepts[0] else None
    for i in range(at, len(data)):
        state = steps[state][data[i]]
        if state == automaton.dead:
            break
        if accepts[state]:
            end = i + 1
    return end


@dataclass
class Scanner:
    """The compiled rules. Built once and sent to the tasks."""

    rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES
    whole: Automaton = field(init=False)
    single: list[Automaton] = field(init=False)
    heads: list[Automaton] = field(init=False)
    resets: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.whole = compile_rules([r.head + r.value for r in self.rules], anywhere=True)
        self.single = [compile_rules([r.head + r.value], anywhere=False) for r in self.rules]
        self.heads = [compile_rules([r.head], anywhere=False) for r in self.rules]
        self.resets = (self.whole.steps == 0).all(axis=0)

    def hits(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, end, rules) of the stretches of ``data`` where rules match."""
        stops = np.flatnonzero(self.resets[data])
        starts = np.concatenate(([0], stops + 1))
        lengths = np.concatenate((stops, [len(data)])) - starts
        order = np.argsort(-lengths, kind="stable")
        order = order[:np.count_nonzero(lengths)]
        singly = [hit for k in order[:FEW].tolist() for hit in self._walk(data, int(starts[k]), int(starts[k] + lengths[k]))]
        starts, lengths = starts[order[FEW:]], lengths[order[FEW:]]
        # how many stretches are still being read at each step
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        state = np.zeros(len(starts), np.int64)
        found = np.zeros(len(starts), np.int32)
        steps, accepts = self.whole.steps.reshape(-1), self.whole.accepts
        for i, n in enumerate(active.tolist()):
            now = steps[(state[:n] << 8) + data[starts[:n] + i]]
            state[:n] = now
            found[:n] |= accepts[now]
        at = np.flatnonzero(found)
        return singly + list(zip(starts[at].tolist(), (starts[at] + lengths[at]).tolist(), found[at].tolist()))

    def _walk(self, data: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """The hits of one stretch, cut wherever no match is under way."""
        steps, accepts = self.whole.lists
        state, begin, found = 0, start, 0
        for i, byte in enumerate(data[start:end].tobytes(), start + 1):
            state = steps[state][byte]
            if state:
                found |= accepts[state]
            else:
                if found:
                    yield begin, i, found
                    found = 0
                begin = i
        if found:
            yield begin, end, found

    def spans(self, part: bytes, rule: int) -> Iterator[tuple[int, int]]:
        """Leftmost, longest, non-overlapping matches of one rule."""
        at = 0
        while at < len(part):
            end = longest(self.single[rule], part, at)
            if end is not None and end > at:
                yield at, end
                at = end
            else:
                at += 1

    def scan(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each text its (start, end, rule) in code points, by start, then rule."""
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        block, size = [], 0
        for k, data in enumerate(encoded):
            block.append(k)
            size += len(data) + 1
            if size >= BLOCK_BYTES or k == len(encoded) - 1:
                self._scan_block(block, encoded, out)
                block, size = [], 0
        return out

    def _scan_block(self, block: list[int], encoded: list[bytes], out: list) -> None:
        joined = b"\n".join(encoded[k] for k in block)
        begins = np.cumsum([0] + [len(encoded[k]) + 1 for k in block]).tolist()
        for start, end, rules in self.hits(np.frombuffer(joined, np.uint8)):
            which = bisect.bisect_right(begins, start) - 1
            part, text = joined[start:end], joined[begins[which]:start]
            before = None
            for r, rule in enumerate(self.rules):
                if not rules >> r & 1:
                    continue
                for a, b in self.spans(part, r):
                    if b - (a if rule.with_head else longest(self.heads[r], part, a)) >= rule.least:
                        if before is None:  # a stretch holds ASCII only, so offsets inside it are code points
                            before = len(text.decode("utf-8", "surrogatepass"))
                        out[block[which]].append((before + a, before + b, r))
        for k in block:
            out[k].sort(key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """(doc_id, spans) with spans an array of (kind, start, end), one row per
    row of ``docs``; positions are code points, the end is exclusive.

    Null and empty texts have no spans. Other columns are ignored.
    """
    scanner = scanner or Scanner()
    kinds = [r.kind for r in scanner.rules]
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = scanner.scan(b.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(
                [[{"kind": kinds[r], "start": s, "end": e} for s, e, r in spans] for spans in found], span)],
                ["doc_id", "spans"])
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def spans_line(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the secrets found, as counts, spans and a digest."""
    base = [r.kind for r in BASE_RULES]
    return find_secrets(read_parquet(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(spans_line(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        spans_line(F.col("spans")).alias("spans"))

"""Formats conversations as a prefix tree of token sequences.

Conversations that begin with the same turns share those turns: each distinct
beginning is one node of a tree and its tokens are written once. Nodes are laid out
depth-first on one long line. A token attends to the tokens before it in its own
node and to the nodes on the way to the root, which every node lists as intervals
of the line. Position ids continue from parent to child, so a model sees
each conversation exactly as if it stood alone.

A node is named by the branches taken on the way from the root to it. Sorting by
that name, then by depth, is the depth-first order, so no branch, however popular its
first turn, has to be walked in one task. Turns without an alternative add nothing to
the name, so names stay short in long conversations.

Turns are marked by control strings. The same strings inside a text are escaped
with a backslash, which ``unescape`` takes back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common import running_totals
from halfstar.llm.packing import default_tokenizer, load_tokenizer
from halfstar.session import materialize

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of this template and of other common ones.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_TO_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
LEARNED_ROLE = "assistant"
DIGEST_BYTES = 16
PARTS = ["first_position", "ids", "learn_from", "learn_to"]


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    turns = formatted.split(START)[1:]
    return [tuple(map(unescape, t.removesuffix(END).split(MIDDLE))) for t in turns]


def id_type(tokenizer) -> str:
    """How token ids are stored: in 16 bits where the vocabulary fits, else in 32."""
    return "<u2" if tokenizer.n_vocab <= 1 << 16 else "<u4"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) with turns in order; equal turn numbers by role, then text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def turn_nodes(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per turn of a conversation: the node it belongs to, the node's tokens,
    which of them are learned, and the position of its first token."""
    names = ["conv_id", "node", "parent", "role", "first_position", "n_tokens", "learn_from", "learn_to", "ids"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        encode, kind = tokenizer.encode, id_type(tokenizer)
        for b in batches:
            rows = []
            for conv_id, turns in zip(*(c.to_pylist() for c in b.columns)):
                parent, position = b"", 0
                for turn in turns:
                    role, text = turn["role"], turn["text"]
                    # each digest covers all turns up to here
                    node = hashlib.blake2b(b"%s%d:%s%s" % (parent, len(role), role.encode(), text.encode()),
                                           digest_size=DIGEST_BYTES).digest()
                    head, body, tail = encode(START + escape(role) + MIDDLE), encode(escape(text)), encode(END)
                    ids = np.array(head + body + tail, kind)
                    learned = len(body) if role == LEARNED_ROLE else 0
                    rows.append((conv_id, node, parent, role, position, len(ids), len(head), len(head) + learned, ids.tobytes()))
                    parent = node
                    position += len(ids)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k in ("node", "parent", "ids") else pa.string() if k == "role" else pa.int64())
                     for k, c in zip(names, zip(*rows))], names)
    return conversation_turns(conversations).mapInArrow(
        build, "conv_id long, node binary, parent binary, role string, first_position long, n_tokens long, learn_from long, "
               "learn_to long, ids binary")


def branch_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node on a conversation's way, the nodes up to it that have siblings."""
    for b in batches:
        rows = []
        for way in b.column(0).to_pylist():
            name = b""
            for step in way:
                if step["has_siblings"]:
                    name += step["node"]
                rows.append((step["node"], name, step["first_position"], step["n_tokens"]))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.binary(), pa.int64(), pa.int64()))],
                ["node", "name", "first_position", "n_tokens"])


def named_nodes(turns: DataFrame) -> DataFrame:
    """(node, name, first_position, n_tokens), one row per node; sorted by name and
    position the nodes are in depth-first order."""
    nodes = turns.groupBy("node").agg(F.min("parent").alias("parent"))
    siblings = nodes.groupBy("parent").agg((F.count(F.lit(1)) > 1).alias("has_siblings"))
    steps = turns.select("conv_id", "node", "first_position", "n_tokens").join(nodes.join(siblings, "parent").drop("parent"), "node")
    ways = steps.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("first_position", "node", "n_tokens", "has_siblings"))).alias("way"))
    return ways.select("way").mapInArrow(
        branch_names, "node binary, name binary, first_position long, n_tokens long").dropDuplicates(["node"])


def ancestor_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node on a conversation's way, the intervals of the nodes before it.
    Neighbouring intervals become one, so a long conversation stays short."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for b in batches:
        nodes, starts, above = [], [], []
        for way in b.column(0).to_pylist():
            seen: list[dict[str, int]] = []
            for step in way:
                nodes.append(step["node"])
                starts.append(step["start"])
                above.append(seen)
                if seen and seen[-1]["end"] == step["start"]:
                    seen = [*seen[:-1], {"start": seen[-1]["start"], "end": step["end"]}]
                else:
                    seen = [*seen, {"start": step["start"], "end": step["end"]}]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(starts, pa.int64()), pa.array(above, kind)],
                                         ["node", "start", "ancestors"])


def prefix_tree(conversations: DataFrame, tokenizer_path: str) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes and the conversations' way through it.

    Nodes: (node, role, start, n_tokens, first_position, learn_from, learn_to, ids,
    ancestors). ``start`` is the place on the line, ``ids`` are little-endian
    token ids of ``id_type``, ``ancestors`` are the (start, end) intervals of the line that the
    node attends to besides itself, root first. Members: (conv_id, node), one row per turn.

    Null roles and texts count as empty. Repeated rows are turns of their own, and
    rows without a conv_id form one conversation. An empty table gives an empty tree.
    """
    turns = materialize(turn_nodes(conversations, tokenizer_path), "turns")
    # places and intervals are worked out on narrow rows; the tokens move once
    order = [F.col("name"), F.col("first_position")]
    places = materialize(running_totals(named_nodes(turns), order, "n_tokens", "start", "tree-order"), "places")
    spots = places.select("node", "start", (F.col("start") + F.col("n_tokens")).alias("end"))
    ways = turns.select("conv_id", "node", "first_position").join(spots, "node").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("first_position", "node", "start", "end"))).alias("way"))
    intervals = ways.select("way").mapInArrow(
        ancestor_intervals, "node binary, start long, ancestors array<struct<start: long, end: long>>").dropDuplicates(["node"])
    # equal nodes have equal tokens; partial aggregation keeps one row per node and task
    tree = turns.drop("conv_id", "parent").dropDuplicates(["node"]).join(intervals, "node")
    return tree, turns.select("conv_id", "node")


def read_back(tree: DataFrame, members: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each conversation as its tokens in the tree say: (conv_id, roles, texts,
    learned, formatted_chars), with ``learned`` the texts under the loss mask."""
    part = F.struct(*PARTS)
    whole = members.join(tree.select("node", *PARTS), "node").groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        text_of = lambda ids: tokenizer.decode_bytes(ids.tolist()).decode("utf-8")
        for b in batches:
            out = []
            for parts in b.column(1).to_pylist():
                ids = [np.frombuffer(p["ids"], id_type(tokenizer)) for p in parts]
                formatted = text_of(np.concatenate(ids))
                turns = parse_turns(formatted)
                learned = [unescape(text_of(x[p["learn_from"]:p["learn_to"]])) for x, p in zip(ids, parts)
                           if p["learn_to"] > p["learn_from"]]
                out.append(([r for r, _ in turns], [t for _, t in turns], learned, len(formatted)))
            texts = pa.list_(pa.string())
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(c, t) for c, t in zip(columns, (texts, texts, texts, pa.int64())))],
                ["conv_id", "roles", "texts", "learned", "formatted_chars"])
    return whole.mapInArrow(decode, "conv_id long, roles array<string>, texts array<string>, learned array<string>, "
                                    "formatted_chars long")


def formatted_conversations(conversations: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Builds the prefix tree and reports, per conversation, what it holds."""
    path = tokenizer_path or default_tokenizer()
    tree, members = prefix_tree(conversations, path)
    back = read_back(materialize(tree, "tree"), members, path)
    lines = F.transform(F.arrays_zip("roles", "texts"), lambda t: F.concat(t["roles"], F.lit("\n"), t["texts"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")

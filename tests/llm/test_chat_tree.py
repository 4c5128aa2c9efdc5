"""The prefix tree of conversations against one built in plain Python."""

import random

from halfstar.llm.chat_tree import named_nodes, prefix_tree, turn_nodes
from halfstar.llm.packing import default_tokenizer

COLUMNS = "conv_id long, turn long, role string, text string"


def test_tree_is_depth_first_and_nodes_see_their_ancestors(spark):
    # made-up chat turns of few different texts, so that many beginnings are shared
    rng = random.Random(8)
    talks = {c: [("user" if k % 2 else "assistant", rng.choice("ab")) for k in range(rng.randrange(1, 7))] for c in range(40)}
    rows = [(c, k, *turn) for c, turns in talks.items() for k, turn in enumerate(turns)]
    tree, members = prefix_tree(spark.createDataFrame(rows, COLUMNS).repartition(5), default_tokenizer())
    nodes = {bytes(r.node): r for r in tree.collect()}
    assert len(nodes) == len({tuple(t[:k + 1]) for t in talks.values() for k in range(len(t))})
    line = sorted((r.start, r.start + r.n_tokens) for r in nodes.values())
    assert line[0][0] == 0 and all(a[1] == b[0] for a, b in zip(line, line[1:]))
    below = {}
    for c in talks:
        way = sorted((nodes[bytes(r.node)] for r in members.where(f"conv_id = {c}").collect()), key=lambda r: r.first_position)
        seen = set()
        for r in way:
            assert {at for i in r.ancestors for at in range(i.start, i.end)} == seen
            assert r.first_position == len(seen)
            seen |= set(range(r.start, r.start + r.n_tokens))
            below.setdefault(bytes(r.node), set()).update(bytes(x.node) for x in way if x.first_position >= r.first_position)
    for name, inside in below.items():  # a node and all below it lie side by side
        size = sum(nodes[n].n_tokens for n in inside)
        assert {nodes[n].start for n in inside} == {a for a, _ in line if nodes[name].start <= a < nodes[name].start + size}


def test_names_stay_short_in_long_conversations(spark):
    # made-up chat turns: two copies of one long conversation, and one that leaves it early
    rows = [(c, k, "user", str(k)) for c in (1, 2) for k in range(2000)] + [(3, 0, "user", "0"), (3, 1, "user", "other")]
    found = named_nodes(turn_nodes(spark.createDataFrame(rows, COLUMNS), default_tokenizer()))
    assert found.count() == 2001
    assert {len(r.name) for r in found.select("name").distinct().collect()} == {0, 16}

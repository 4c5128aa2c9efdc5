import os
import random
from collections import Counter

import numpy as np
import pytest

from halfstar.llm.chat_tree import CONTROL, escape, formatted_conversations, prefix_tree, unescape
from halfstar.llm.language import fit_text_model, identify
from halfstar.llm.mixing import mix, mix_plan, settle
from halfstar.llm.packing import BITS, default_tokenizer, hilbert_keys, pack
from halfstar.llm.recurrent import RecurrentNetwork
from halfstar.llm.toxicity import drop_toxic, train
from tests.llm.helpers import documents


def test_escaping_is_reversible_and_hides_control_strings():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices(["<", "[", "\\", "|im_end|>", "INST]", "/INST]", "s>", "/s>", "<SYS>>", "a", *CONTROL], k=5))
        assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROL)


def test_shared_turns_are_written_once(spark):
    # made up for the test: two conversations with the same beginning, one with nulls
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (2, 1, "assistant", "no </s>"),
            (3, None, None, None)]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree, members = prefix_tree(talks, default_tokenizer())
    nodes = sorted(tree.collect(), key=lambda r: r.start)
    assert len(nodes) == 4 and members.count() == 5
    assert [n.start for n in nodes] == np.cumsum([0] + [n.n_tokens for n in nodes[:-1]]).tolist()
    assert all(sum(a.end - a.start for a in n.ancestors) == n.first_position for n in nodes)
    back = {r.conv_id: (r.n_turns, r.loss_chars) for r in formatted_conversations(talks).collect()}
    assert back == {1: (2, 3), 2: (2, 7), 3: (1, 0)}
    assert formatted_conversations(talks.limit(0)).count() == 0


def test_mix_meets_targets_and_repeats(spark):
    docs = documents(spark)
    plan = mix_plan(docs).collect()
    again = mix_plan(docs.repartition(5)).collect()
    key = lambda rows: Counter((r.doc_id, r.size, r.taken) for r in rows)
    assert len(plan) == docs.count() and key(plan) == key(again)
    assert all(r.taken <= 2 * r.size for r in plan)
    sources = {r.source_size: r.target for r in plan}
    assert abs(sum(r.taken for r in plan) - sum(sources.values())) <= len(sources)
    mixed = mix(docs)
    assert mixed.columns == docs.columns and mix(docs.limit(0)).count() == 0


def test_settling_keeps_words_and_makes_one_whole():
    rng = random.Random(3)
    for _ in range(1000):
        x, y, a, b = rng.uniform(0.01, 0.99), rng.uniform(0.01, 0.99), rng.randint(1, 999), rng.randint(1, 999)
        p, q = settle(x, a, y, b, rng.random())
        assert abs(p * a + q * b - x * a - y * b) < 1e-6 and (p in (0, 1) or q in (0, 1)) and 0 <= min(p, q) <= max(p, q) <= 1


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = np.arange(8) * 6 / 8 - 3 + 0.3
    grid = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    order = grid[np.argsort(hilbert_keys(grid))]
    assert BITS >= 3 and np.allclose(np.abs(np.diff(order, axis=0)).sum(axis=1), 6 / 8)


@pytest.mark.parametrize("length", [64, 2048])
def test_packed_pieces_restore_every_document(spark, length):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(spark)
    expected = Counter((r.doc_id, tuple(reference.encode(r.text or "", add_special_tokens=False).ids) + (1,)) for r in docs.collect())
    line = {}
    for p in pack(docs, default_tokenizer(), length).collect():
        line[p.sequence_id * length + p.offset] = p
        assert p.offset + p.length <= length
    found, at = [], 0
    while at in line:
        p = line[at]
        ids = tuple(np.frombuffer(p.ids, "<u4").tolist())
        found = [*found, (p.doc_id, ids)] if p.start == 0 else [*found[:-1], (p.doc_id, found[-1][1] + ids)]
        at += p.length
    assert Counter(found) == expected
    assert pack(docs.limit(0), default_tokenizer()).count() == 0


def test_added_tokens_and_long_white_space_are_encoded_like_the_vocabulary_file(spark):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["end <|endoftext|> next", "a" + " " * 1_100_000 + "b", "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in pack(docs, default_tokenizer(), 1 << 22).collect()}
    assert all(found[k] == [*reference.encode(t, add_special_tokens=False).ids, 1] for k, t in enumerate(texts))
    talks = spark.createDataFrame([(1, 0, "assistant", texts[1])], "conv_id long, turn long, role string, text string")
    assert formatted_conversations(talks).first().loss_chars == len(texts[1])


def test_network_gradients():
    net = RecurrentNetwork(3, 4)
    net.w = {k: v.astype(np.float64) for k, v in net.w.items()}
    rng = np.random.default_rng(0)
    x, mask, y = rng.standard_normal((5, 6, 3)), np.ones((5, 6), bool), np.array([0, 1, 1, 0, 1, 0.0])
    mask[3:, 2] = False
    _, grad = net.gradients(x, mask, y)
    for name, g in grad.items():
        at = tuple(s - 1 for s in net.w[name].shape)
        kept, sides = net.w[name][at], []
        for step in (0.01, -0.01):
            net.w[name][at] = kept + step
            sides.append(net.gradients(x, mask, y)[0])
        net.w[name][at] = kept
        assert abs((sides[0] - sides[1]) / 0.02 - g[at]) < 1e-3


def test_toxic_words_and_stems_are_found_in_new_texts(spark):
    rng = random.Random(6)
    plain = lambda n: ["".join(rng.choices("etaoinsh", k=rng.randint(2, 6))) for _ in range(n)]

    def text(toxic):
        words = plain(rng.randint(20, 90))
        for _ in range(3 * toxic):  # made up for the test: a stem with a new ending each time
            words.insert(rng.randrange(len(words)), "zorkz" + "".join(rng.choices("aeiou", k=3)))
        return " ".join(words)
    labels = np.array([int(k % 5 == 0) for k in range(600)])
    texts = [text(t) for t in labels]
    model = train(texts[:400], labels[:400])
    hits = (model.score(texts[400:]) >= 0.3) == labels[400:]
    assert hits.mean() > 0.97
    assert 0 <= model.score([""])[0] <= 1
    docs = documents(spark)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(docs, none).count() == docs.count()


def test_address_and_markup_decide_pages_without_text(spark):
    # made up for the test: two invented languages
    rng = random.Random(2)
    say = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    docs = spark.createDataFrame([(k, say("abcd" if k % 2 else "wxyz", 50), "aa" if k % 2 else "ww") for k in range(60)],
                                 "doc_id long, text string, lang string")
    pages = [(k, f"http://{'a' if k % 2 else 'w'}.example.org/{k}", f"<html lang=q{k % 2}><p>{say('abcd' if k % 2 else 'wxyz', 40)}")
             for k in range(80)]
    pages += [(100, "http://a.example.org/new", ""), (101, "http://w.example.org/new", None), (102, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in identify(table, fit_text_model(docs)).collect()}
    assert all(found[k] == ("aa" if k % 2 else "ww") for k in range(80))
    assert (found[100], found[101]) == ("aa", "ww") and len(found) == 83


def test_each_of_many_languages_is_learned_and_found(spark):
    # made up for the test: 70 invented languages of three letters each, the first far more common than the others
    rng = random.Random(7)
    letters = [chr(0x4E00 + k) for k in range(210)]
    say = lambda k: " ".join("".join(rng.choices(letters[3 * k:3 * k + 3], k=4)) for _ in range(30))
    of = [0] * 400 + [k for k in range(70) for _ in range(2)]
    docs = spark.createDataFrame([(at, say(k), f"l{k:02}") for at, k in enumerate(of)], "doc_id long, text string, lang string")
    model = fit_text_model(docs, 20)
    assert model.languages == [f"l{k:02}" for k in range(70)]
    assert all(model.posterior(say(k)).argmax() == k for k in range(70))
    pages = spark.createDataFrame([(k, None, f"<p>{say(k)}") for k in range(70)], "page_id long, url string, html string")
    assert {r.page_id: r.lang for r in identify(pages, model).collect()} == {k: f"l{k:02}" for k in range(70)}

"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

from halfstar.llm.phrases import SCALE, collocations
from tests.llm.helpers import documents


def plain_collocations(rows, max_words, min_count, percent, top):
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for n in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        best = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and 100 * b >= percent * a
                   for q, b in frequent.items()):
                continue
            score, k = min((SCALE * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank + 1, p.decode(), -a, l, r, words_of[lang], -s)
                for rank, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(out)


def test_phrases_match_plain_counts(spark):
    rng = random.Random(8)
    words = ["Ab", "ab", "c", "É", "é", "d\x85e", "\U0001f600", "￮", "x-y"]
    texts = [(rng.choice(["en", "de", None, "und"]),
              "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", "!"]) for _ in range(rng.randint(0, 60))))
             for _ in range(150)]
    texts += [("en", None), ("en", ""), ("en", " .\t,"), ("xx", None), ("en", "one two three four five " * 40)] + [("de", "c É c É c")] * 30
    docs = spark.createDataFrame([(l, t, "w", 1) for l, t in texts], "lang string, text string, w1 string, pair long")
    for settings in ((4, 5, 80, 2000), (3, 3, 50, 7), (2, 8, 80, 2000)):
        found = sorted(tuple(r) for r in collocations(docs, *settings).collect())
        assert found == plain_collocations(texts, *settings)
        assert found


def test_odd_and_empty_tables(spark):
    docs = documents(spark)
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    assert sorted(tuple(r) for r in collocations(docs, 3, 4).collect()) == plain_collocations(rows, 3, 4, 80, 2000)
    assert collocations(docs.limit(0)).count() == 0

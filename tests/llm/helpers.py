"""Small document tables with the odd rows that every text job has to take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row_key string, _row_key string, toxicity string, id string, row string, copies string, n string"


def documents(spark, n: int = 60):
    """Random texts, copies, near copies, null, empty and long ones; two extra
    columns have names that the jobs use for themselves."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(n)]
    texts += [None, "", " \t\n", None, texts[0], texts[0].replace(" ", "\n"), texts[1] + " x", "a", "one\x85two three"]
    texts += [" ".join(word() for _ in range(20_000))]
    rows = [(k * 3 % 101, t, None if k % 9 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", None, "x", "y", "z", "t", "i", "r", "c", "n")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], rows[5]], SCHEMA)

"""Small invented documents, odd ones included, for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(rng.choice(("w", "Über", "ça", "naïve")) + str(rng.randrange(words)) for _ in range(n))


def documents(seed: int = 1) -> list[tuple]:
    """Texts with shared passages at different offsets, copies, near copies, nulls, blanks and one long text."""
    rng = random.Random(seed)
    shared = [sentence(rng, n) for n in (12, 13, 14, 20, 60)]
    texts: list[str | None] = []
    for k in range(60):
        parts = [sentence(rng, rng.randrange(0, 40)), rng.choice(shared), sentence(rng, rng.randrange(0, 9)), rng.choice(shared)]
        texts.append(rng.choice((" ", "  ", "\n", "\t\n")).join(parts))
    texts += texts[:5] + [t + " end" for t in texts[5:9]]
    texts += [None, "", " ", " \n\t ", "one", "two words", " no break\x1cwords ", "ẞß İi ΑΣ ſK", sentence(rng, 30_000), "a" * 50_000, "x " * 5_000, "5 7 9"]
    ids = list(range(3, 3 + 7 * len(texts), 7))
    rng.shuffle(ids)
    return [(i, t, "en", "made", len(t or "")) for i, t in zip(ids, texts)]


def frame(spark, rows: list[tuple], schema: str = SCHEMA):
    return spark.createDataFrame(rows, schema)

"""Small made-up corpora for the tests, with nulls, blanks, repeats and clashing columns."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, id string, n_words int, runs string"


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def texts(seed: int = 5) -> list[str | None]:
    rng = random.Random(seed)
    shared = sentence(rng, 90)
    long = sentence(rng, 6_000)
    out: list[str | None] = [None, "", " ", "\n\t", "one", "one", "One", "two words", "é è ñ 日本 😀",
                             "a b\x1cc d", "  padded   text \n", long, long + " end", shared]
    for k in range(12):
        words = shared.split()
        for _ in range(k % 5):
            words[rng.randrange(len(words))] = f"x{k}"
        out.append(" ".join(words))
        out.append(f"{sentence(rng, 20)}\n{' '.join(shared.split()[k:k + 40])}  {sentence(rng, 30)}")
    return [*out, "ab " * 700, "ab " * 690 + "end"]


def documents(spark, rows: list[str | None] | None = None):
    """A table of documents with columns whose names operators use themselves."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(7 * k + 3, text, "x", 1, None) for k, text in enumerate(rows)], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")

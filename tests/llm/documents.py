"""Small documents for the tests of the text operators; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row string, tokens string"


def odd_documents() -> list[tuple]:
    """Null and empty texts, blanks, ties, repeated rows, a null id, a very long text, wide characters."""
    texts = [
        None, "", " \n\t ", "word", "one two three", "a b c d e " * 4, "a b c d e " * 4, "x " * 30_000,
        "Zeile eins\nZeile zwei\n\nZeile eins\n", "söme ünïcode \U0001f600 text with # signs | and <tags> && more",
        "no-break\u00a0space is part of a word\x0bbut vertical tabs split",
    ]
    rows = [(k, text, "en", "host", "clash", "clash", "clash") for k, text in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "one two three", None, None, None, None, None)]


def random_documents(count: int, seed: int, first_id: int = 100) -> list[tuple]:
    choice = random.Random(seed)
    words = ["ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vu", "we"]
    rows = []
    for k in range(count):
        lines = [" ".join(choice.choices(words, k=choice.randint(1, 12))) for _ in range(choice.randint(1, 12))]
        rows.append((first_id + k, "\n".join(lines), choice.choice(["en", "de"]), f"host{k % 3}", None, None, None))
    return rows

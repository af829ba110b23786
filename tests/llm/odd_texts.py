"""Small documents, made up for the tests, with the odd rows that operators must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, node string, m int, kept int"


def sentence(seed: int, words: int) -> str:
    """Invented words; the same for the same seed."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("aeioulnrst", k=chosen.randint(2, 8))) for _ in range(words))


def rows() -> list[tuple]:
    """Nulls, empty texts, copies, near copies, a shared passage, a repeated row and a very long text.

    ``node``, ``m`` and ``kept`` are extra columns that carry names which operators use inside.
    """
    base, passage = sentence(1, 200), sentence(2, 90)
    near = base.replace(base.split()[50], "changed", 1)
    texts = [
        None, "", "  \n\t ", "short text", base, base, near,
        sentence(3, 60) + " " + passage, sentence(4, 70) + "\n" + passage + "\n" + sentence(5, 10),
        "To " * 300, sentence(6, 100) + " é ß 漢字 �", sentence(7, 20_000),
    ]
    made = [(i, t, f"host{i % 3}" if i % 4 else None, "n", 1, 2) for i, t in enumerate(texts)]
    return [*made, made[6], (None, sentence(8, 80), "host0", None, None, None)]

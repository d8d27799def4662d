"""Small corpora made up for the tests, with odd rows in them."""

from __future__ import annotations

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"xx": ["ba", "do", "ki", "lu", "mer", "non", "pa"], "yy": ["ür", "schö", "tz", "eng", "wil", "ost", "ach"]}


def prose(rng: random.Random, words: int, lang: str = "xx") -> str:
    text = "".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) + rng.choice([" ", " ", " ", "  ", ".\n", ", "]) for _ in range(words))
    return text.capitalize()


def edited(rng: random.Random, text: str, share: float) -> str:
    words = text.split(" ")
    return " ".join(prose(rng, 1).strip() if rng.random() < share else w for w in words)


def corpus(seed: int = 1) -> list[tuple[int | None, str | None, str | None, str | None]]:
    """Rows of doc_id, text, lang and source: prose, exact and near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(seed)
    rows = []
    passage = prose(rng, 80)
    for i in range(60):
        lang = rng.choice(["xx", "yy"])
        text = prose(rng, rng.choice([3, 30, 120, 300]), lang)
        rows.append((i, text, lang, f"s{i % 5}"))
    for i in range(60, 75):
        rows.append((i, rows[i - 60][1], "xx", "s0"))
    for i in range(75, 110):
        rows.append((i, edited(rng, rows[10 + i % 3][1], rng.choice([0.01, 0.03, 0.06, 0.2])), "xx", None))
    for i in range(110, 125):
        rows.append((i, f"{prose(rng, 20)} {passage} {prose(rng, 15)}", "yy", "s1"))
    rows += [(125, None, "xx", "s1"), (126, "", None, "s2"), (127, " \n\t", "yy", None), (128, "Word", "xx", "s2"), (129, "\x1c    é", "xx", "s2"),
             (130, "same " * 3000, "xx", "s3"), (131, prose(rng, 20000), "yy", "s3"), (None, prose(rng, 90), "xx", "s4"), (132, "12 %% 34", None, "s4")]
    return rows


SCHEMA = "doc_id long, text string, lang string, source string"

"""Invented documents for the tests."""

import random

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "ra", "sti", "mo")]
SCHEMA = "doc_id long, text string, lang string, source string, size long, score double, kept boolean, n long, counts long, copies int, line string"


def prose(seed: int, words: int) -> str:
    """Invented text in sentences."""
    rnd = random.Random(seed)
    out = []
    while len(out) < words:
        sentence = rnd.choices(WORDS, k=rnd.randint(4, 11))
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:words])


def rows_of(texts, lang="en", source="a", first_id=0):
    """Documents with further columns whose names clash with those that operators use."""
    return [(first_id + k, t, lang, source, 7, 0.5, True, 7, 7, 7, "x") for k, t in enumerate(texts)]

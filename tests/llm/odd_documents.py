"""Small documents for the corpus tests, made up here: nulls, repeats, white space, non-ASCII, long texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, mix string, lines int"


def odd_rows(seed: int = 1) -> list[tuple]:
    """Rows with columns ``mix`` and ``lines`` that clash with names the operators like to use."""
    rng = random.Random(seed)
    words = ["a", "Be", "see", "été", "ÉTÉ", "zwölf", "1234", "#*", "😀", "lorem", "ipsum", "dolor"]
    shared = "This made-up line is long enough and stands in many documents, Ünïcode too."
    texts: list[str | None] = [None, "", " ", "\n", "\n\n", "\t\x0b\x0c\r ", "one", " one ", "one\n", "a b", "a  b", "a\tb"]
    for i in range(60):
        lines = [" ".join(rng.choices(words, k=rng.randint(0, 14))) for _ in range(rng.randint(1, 6))]
        if i % 4 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice([shared, " " + shared.upper().replace("Ü", "Ü"), shared + "\r"]))
        if i % 12 == 0:
            lines.append(shared)
        texts.append("\n".join(lines))
    texts += [texts[20]] * 25 + [texts[21].replace(" ", "  ")] * 3
    texts.append(" ".join(rng.choices(words, k=20_000)))
    texts.append("\n".join(f"line {i} of a long made-up document, with words enough" for i in range(300)) + "\n" + shared)
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i * 3, texts[k], None if k % 9 == 0 else "en", [None, "s1", "é", "z", "s1"][k % 5],
             None if text is None else len(text), "x", 7)
            for i, k in enumerate(order) for text in [texts[k]]]
    return rows

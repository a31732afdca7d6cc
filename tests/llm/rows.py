"""Small invented corpora for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, _key string, n_chars long"


def invented_documents(n: int = 60, seed: int = 1) -> list[tuple]:
    """Made-up word salad with copies, shared passages, repeated rows, nulls and empty texts.

    The column ``_key`` clashes with a name that the operators use themselves.
    """
    draw = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "délta", "eps", "zeta", "eta.", "theta", "iota,", "kappa"]
    passage = " ".join(draw.choice(words) for _ in range(40))
    rows = []
    for i in range(n):
        parts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 30))) for _ in range(3)]
        if i % 4 == 0:
            parts.insert(draw.randint(0, 3), passage)
        if i % 3 == 0:
            parts.append("  Shared LINE\t")
        text = draw.choice([" ", "\n"]).join(parts)
        if i % 10 == 9:
            text = rows[i - 5][1]
        rows.append((i, text, "en" if i % 2 else None, "x", len(text or "")))
    rows += [(100, None, "en", None, None), (101, "", "en", "y", 0), (None, rows[0][1], None, None, 1),
             (102, "ab " * 300, "en", "z", 900), (103, " \n\t\n", "", "z", 4), rows[5], rows[5]]
    return rows

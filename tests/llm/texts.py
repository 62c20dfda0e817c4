"""Made-up documents for tests: random words with copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, u long, hash string"


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def made_up_documents(n: int = 160, seed: int = 3) -> list[tuple]:
    """Rows with clashing extra columns (u, hash), NULL, empty, one-word, long and repeated texts."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeü日") for _ in range(draw.randint(1, 5))) for _ in range(400)]
    line = lambda k: " ".join(draw.choices(words, k=k))
    passage = "\n".join(line(9) for _ in range(9))
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "a b c", "a  B c", "a b c d", line(6000), line(3) + " " + line(3)]
    while len(texts) < n:
        kind = draw.random()
        if kind < 0.35 and len(texts) > 20:
            base = split(draw.choice(texts[10:]))
            for _ in range(draw.choice([0, 1, 1, 2, 5])):
                if base:
                    base[draw.randrange(len(base))] = draw.choice(words)
            texts.append(" ".join(base).upper() if kind < 0.03 else " ".join(base))
        elif kind < 0.55:
            texts.append(line(draw.randint(5, 60)) + "\n" + passage + "\n" + line(draw.randint(5, 60)))
        else:
            texts.append("\n".join(line(draw.randint(1, 30)) for _ in range(draw.randint(1, 12))))
    ids = draw.sample(range(1, 10 * n), n)
    sources = ["a", "b", "B", None, "é"]
    return [(i, t, None, draw.choice(sources + ["a"] * 4), len(t) if t else None, draw.randint(0, 3), "x")
            for i, t in zip(ids, texts)]

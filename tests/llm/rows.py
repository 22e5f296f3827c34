"""Small invented corpora for the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, words: int, syllables: str = "ba ko re mi tu la sen dor fi gan") -> str:
    """Made-up words with a full stop here and there."""
    pick = random.Random(seed)
    parts = syllables.split()
    out = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." if pick.random() < 0.1 else w for w in out)


def words(text: str | None) -> list[str]:
    """Lower-case words of a text, by the same rule as the library's."""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def documents() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, and odd texts."""
    base, passage = prose(1, 300), prose(2, 70)
    edited = base.split()
    edited[40] = "changed"
    texts = [
        base, base, " ".join(edited), base + " " + prose(3, 4),
        prose(4, 120) + " " + passage + " " + prose(5, 90), prose(6, 50) + "\n" + passage + "\n" + prose(7, 200), passage,
        None, "", " ", "?!", "one", "One two.", "one two", "ä é ñ", "\n\n  two  spaces \n here ", "x" * 3000, "ab " * 1500,
        "漢字かな交じり文" * 60, prose(8, 30_000), prose(9, 400), prose(9, 400).upper(), "a\x00b c\x00d " * 40,
    ]
    return [(7 * k + 3, t) for k, t in enumerate(texts)]


SCHEMA = "doc_id bigint, text string"

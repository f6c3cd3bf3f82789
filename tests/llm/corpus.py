"""Small made-up documents for the tests, with odd rows among them."""

import random
import re

SCHEMA = "doc_id bigint, text string, source string, keep string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def make_documents():
    """Random prose, copies, near copies, shared passages and lines, and odd
    rows: NULL, empty and very long texts, repeated rows and unusual signs.
    ``keep`` is an extra column whose name an operator also uses."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n):
        parts = [w + rng.choice(["", "", "", ".", ",", "\n"]) for w in rng.choices(vocabulary, k=n)]
        return " ".join(parts)

    texts = [prose(rng.randint(1, 300)) for _ in range(40)]
    texts += texts[:5] + [t + " " + prose(3) for t in texts[5:15]]
    passage, line = prose(80), "One line that many Documents hold"
    texts += [f"{prose(30)} {passage} {prose(20)}" for _ in range(4)]
    texts += [f"{prose(60)}\n  {line.upper() if i % 2 else line}\t\n{prose(20)}\n{line}" for i in range(4)]
    texts += [None, "", "   \n\n ", "one", "Two words", "ti " * 300, prose(30_000), "a\x1cb  x　y Σας İ <|endoftext|>! 한국어 ١٢ ½", "\nwhite  space at both ends \n"]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3]]


def by_id(rows, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}

"""Small made-up document tables."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows, extra=""):
    """Rows of (doc_id, text[, lang[, source]]); ``extra`` names columns to add, filled with 7."""
    whole = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "a", len(r[1] or "")) for r in rows]
    docs = spark.createDataFrame(whole, SCHEMA)
    for name in extra.split():
        docs = docs.selectExpr("*", f"7 AS {name}")
    return docs


def prose(seed: int, n: int, words: int = 5000) -> str:
    """Invented text of ``n`` words."""
    pick = random.Random(seed)
    found = ["".join(pick.choice("aeioustrnl") for _ in range(pick.randint(2, 8))) for _ in range(min(n, words))]
    found = [pick.choice(found) if words < n else word for word in (found * (n // len(found) + 1))[:n]]
    return " ".join(word + ("." if i % 9 == 8 else "") for i, word in enumerate(found))


ODD = ["", None, " \t\n ", "x", "Ä ß", "　 é́\r\n\r\n x", "a  b   c", "> # $$$ <|endoftext|> </s>", "x" * 5000, "👍🏽 " * 40]

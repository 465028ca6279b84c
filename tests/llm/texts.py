"""Small tables of made-up texts, odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component bigint, keep_id string, ids string"
WORDS = [a + b + c for a in ("ba", "do", "fi", "gu", "le") for b in ("mo", "ra", "té", "vi") for c in ("n", "s", "lu")]


def prose(seed: int, n: int) -> str:
    """``n`` made-up words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def capitals(text: str) -> str:
    """The text with a-z in upper case."""
    return text.encode().upper().decode()


def table(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with nulls and with extra columns named like columns that operators make."""
    rows = [(doc_id, text, None, None if k % 3 == 0 else f"src{k % 4}", None, 5, "x", None)
            for k, (doc_id, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank and very long texts, a repeated row, ties, and a row without an id."""
    return [(1, None), (2, ""), (3, " \t\n"), (4, "Word"), (5, prose(1, 60_000)), (6, "word"), (6, "word"),
            (None, "word"), (7, "été 東京 😀 \x1c x"), (8, "a" * 5_000)]

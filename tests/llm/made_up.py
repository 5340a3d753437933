"""Synthetic text generators for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]

_SYLLABLES = "an ber con de el fa gi ho in lo ma ne or pre qui ra st th un ve".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: int, words: int) -> str:
    return " ".join(f"{word.upper()}!!" for word in prose(seed, words).split())


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns. Each contains its name as a literal."""
    return df.withColumns({name: lit(name) for name in column_names})

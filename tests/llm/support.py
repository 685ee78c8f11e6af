"""Synthetic text generation and helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame

DOCS_SCHEMA = "doc_id bigint, text string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ra sa".split(),
    "bb": "ber sch ung ein lich zu ver öst tz ach".split(),
    "cc": "eau oi qué les ment ère vi ç tion aux".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

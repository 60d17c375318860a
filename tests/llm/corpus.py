"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "de": "sch ung ein ver keit lich ge be zu au ie ch tz pf st ä ö ü ß heit".split(),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class ZipfTextGenerator:
    """Generates random text whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int = 0, lang: str = "en", n_words: int = 3000):
        self.random = random.Random(seed)
        vocab_rng = random.Random(lang)
        self.vocabulary = [
            "".join(vocab_rng.choices(SYLLABLES[lang], k=vocab_rng.randint(1, 4)))
            for _ in range(n_words)
        ]
        self.weights = [1 / rank for rank in range(2, n_words + 2)]

    def words(self, n_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, self.weights, k=n_words)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edit(self, text: str, n_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = f"x{self.random.randrange(10**6)}"
        return " ".join(words)


def documents(
    spark: SparkSession, texts, ids=None, langs=None, sources=None
) -> DataFrame:
    """Build a documents DataFrame, by default with IDs from 0 and one language and source."""
    rows = zip(
        range(len(texts)) if ids is None else ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
        strict=True,
    )
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA).coalesce(3).checkpoint()


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in [*names, "odd.name"]))

"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne su ta ri po vé zu ña be".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score count row salt tile label shard ids toxic anchor band kept n_words n_tokens held_out values gaps replaced "
    "identity place text_hash word dimension rank"
).split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate reproducible synthetic words from random syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_toxic_text(
    seed: int, n_words: int, insults=("grumblewort", "sniveldreck", "blotchwagger")
) -> str:
    """Generate text in which every twentieth word is a synthetic insult."""
    rng = random.Random(seed)
    words = generate_words(seed, n_words)
    words[::20] = rng.choices(insults, k=len(words[::20]))
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÉCOLE École école 漢字 🙂 \x00 İK",
    "x" * 70_000,
    " ".join(generate_words(999, 200_000)),
]


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return documents.withColumns(
        {name: lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )

"""Synthetic text generators and pure-Python reference implementations for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ten sur vé do ran pi öl es tu na ber shi go".split()

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "digest",
    "matches",
    "ids",
    "node",
    "row",
    "id_key",
    "start",
    "a.b",
)

# Characters that tokenizers treat specially.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "a",
    "The",
    ".",
    ",",
    "'s",
    "'",
    "é",
    "é",
    "▁",
    "\xa0",
]
EDGE_CASE_FRAGMENTS += [
    "　",
    "<|endoftext|>",
    "<s>",
    "12",
    "😀",
    "\0",
    "�",
    "中",
    "ﬁ",
    "Ａ",
    "㍿",
]


def prose(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def insulting(seed: int, n_words: int) -> str:
    """Generate text containing synthetic toxic words that share only their stems."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(rng.randint(1, 4)):
        toxic_word = rng.choice(["zwork", "gnarf"]) + prose(rng.random(), 1)
        words.insert(rng.randint(0, len(words)), toxic_word)
    return " ".join(words)


def make_labelled_texts(ids: range) -> list[str]:
    """Generate one text per ID. Texts whose ID is divisible by five are toxic."""
    return [
        (prose if doc_id % 5 else insulting)(doc_id, 20 + doc_id % 200)
        for doc_id in ids
    ]


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )
    return df.repartition(2).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def split_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingle_set(text: str | None, width: int = 5) -> set:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1))
    return {tuple(words[i : i + width]) for i in starts} if words else {text or ""}


def assert_no_python_udfs(df: DataFrame, capsys) -> None:
    df.explain()
    assert not regex.search("Python|Pandas|Arrow", capsys.readouterr().out)

"""Small test corpora. All texts are synthetic, including the deliberately corrupted ones."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_df

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "pe", "ra", "so", "ti"),
    "bb": ("sch", "ung", "keit", "ö", "ver", "ach", "tz", "ei"),
    "cc": ("да", "ни", "ко", "ру", "ме", "ла", "то", "ви"),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, duplicates, and blank, unusual or very long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, "ÄB\u00a0cd \x1c \x00 😀 it's  <|endoftext|>\n\nΟΔΟΣ 12345,6. "),
        (905, generate_text(905, 30_000)),
        (906, "x" * 20_000),
        (907, generate_text(907, 40)),
        (907, generate_text(907, 40)),
        (908, generate_text(908, 40)),
        (908, generate_text(909, 40)),
        (-5, generate_text(908, 40)),
        (2**62, generate_text(910, 20)),
        (None, generate_text(907, 40)),
        (None, generate_text(911, 40)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list, *conflicting_names: str
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with an operator's own."""
    extra_columns = {name: F.lit("given") for name in (*conflicting_names, "a.b")}
    return make_df(spark, rows, DOCS_SCHEMA).repartition(3).withColumns(extra_columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def null_last(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id

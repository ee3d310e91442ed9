"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buyerlens.support.bounded import create_local_dataframe

# Column names the operators use internally, added to test inputs to detect name collisions.
CLASHING_COLUMNS = (
    "doc",
    "key",
    "row",
    "line",
    "size",
    "label",
    "found",
    "wanted",
    "fields",
    "match",
    "copy",
    "kept",
    "runs",
)


def generate_words(
    count: int, seed: int, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(count: int, seed: int, **kwargs) -> str:
    return " ".join(generate_words(count, seed, **kwargs))


def make_documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    return create_local_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def preserves_clashing_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return edge-case document rows.

    Covers null, empty, whitespace-only, single-character, non-ASCII and very long texts,
    plus a null ID, a duplicate row and a duplicate ID.
    """
    texts = [
        None,
        "",
        " \t\n ",
        "x",
        "naïve 日本語 🙂 \x00▁ ",
        generate_text(60_000, 991),
        "z" * 5000,
    ]
    id_edge_cases = [(first_id + 10, generate_text(30, 992))] * 2 + [
        (first_id + 10, generate_text(30, 993)),
        (None, generate_text(30, 994)),
    ]
    return [*enumerate(texts, first_id), *id_edge_cases]

"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seatmeter.session import create_local_dataframe

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "document doc_key variant shard outcome bitmap spans position digest content root repeat item row parts tokens "
    "host prior likelihoods address stretch state step word a.b"
).split()


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return {
        tuple(row[name] for name in INTERNAL_COLUMN_NAMES) for row in df.collect()
    } == {tuple(f"my {name}" for name in INTERNAL_COLUMN_NAMES)}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_documents() -> list[Document]:
    """Return nulls, blanks, unusual whitespace, duplicate rows and IDs, extreme IDs, and a very long text and word."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\v\f"),
        (1004, "one"),
        (1005, "École  ÉCOLE\xa0école\u2003\x1f\x85 \x00 😀\r\n"),
        (1006, generate_text(1006, 60)),
        (1006, generate_text(1006, 60)),
        (1006, generate_text(1007, 60)),
        (None, generate_text(1008, 60)),
        (None, generate_text(1009, 60)),
        (None, None),
        (-(2**63), generate_text(1009, 60)),
        (2**63 - 2, generate_text(1008, 60) + " more"),
        (1010, generate_text(1010, 120_000, vocabulary=50_000)),
        (1011, "x" * 300_000),
    ]

"""The document schema that operators expect, and helpers for joining their results back to the input rows.

A document has an integer ``doc_id`` and a ``text``. Both are nullable and IDs need not be unique, so results are keyed
by the ID and a hash of the text. Other columns are nested in a struct to avoid name clashes with intermediate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from seatmeter.functions.quoting import identifier

ROW_KEY = ["doc_key", "variant"]
ROW_KEY_SCHEMA = "doc_key long, variant long"

_NULL_ID_SORT_KEY = 2**63 - 1


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null long that sorts null IDs last."""
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns. Two rows share a key only if both their ID and text match."""
    return [id_sort_key().alias("doc_key"), xxhash64(utf8()).alias("variant")]


def keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select each document's row key and its ``text`` as UTF-8 bytes."""
    return docs_df.select(*row_key(), utf8().alias("text"))


def wrap_documents(docs_df: DataFrame) -> DataFrame:
    """Select each document's row key and nest the full row in a ``document`` struct."""
    return docs_df.select(*row_key(), struct("*").alias("document"))


def without_text(docs_df: DataFrame) -> Column:
    """Build a ``document`` struct of all columns except ``text``, for results that do not need it."""
    non_text_columns = [
        col(identifier(name)) for name in docs_df.columns if name.lower() != "text"
    ]
    if not non_text_columns:
        raise ValueError(
            "The rows need a column beside their text, by which to tell their results apart"
        )
    return struct(*non_text_columns).alias("document")


def unwrap_documents(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``document`` struct and append the ``results`` columns, which replace fields of the same name."""
    fields = rows.schema["document"].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: col("document")[name]
        for name in fields
    }
    return rows.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )

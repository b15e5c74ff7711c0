"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, whatever their names. Texts are never truncated, ids and sources may be null or
duplicated, and empty input produces empty output.

Run it as a script to write the cleaned documents and their token sequences:

    spark-submit corpus_pipeline.py <input table directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from seatmeter.llm import language, line_dedup, packing, simhash, substring_dedup
from seatmeter.llm.documents import unwrap_documents
from seatmeter.llm.queries import packing_plan, table
from seatmeter.llm.tasks import stored
from seatmeter.llm.tokenization import Tokenizer, vocabulary_path
from seatmeter.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not in a single known language, including null texts and texts without letters.

    The text model is trained on the labelled documents in ``sf_dir``. Each document's source is used as its host.
    """
    model = language.fit_text_model(table(spark, sf_dir, "documents"))
    return language.filter_by_language(docs, model, address="source")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. A document that loses every line is kept with empty text."""
    return _restore_with_edited_text(
        line_dedup.drop_common_lines(_nest_metadata(docs), min_documents=10),
        docs.schema,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster. Empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that still occurs more than once. Texts without such a span are unchanged."""
    return _restore_with_edited_text(
        substring_dedup.remove_repeats(_nest_metadata(docs), window=35), docs.schema
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per document chunk."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    return _apply_stages(STAGES, spark, sf_dir)


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Like :func:`run`, but write the cleaned ``documents``, the token ``sequences`` and their ``certificates``."""
    docs = _apply_stages(STAGES[:-1], spark, sf_dir)
    packed = packing.pack(
        packing.tokenize_and_split(docs, Tokenizer(vocabulary_path()))
    )
    for name, df in (
        ("documents", docs),
        ("sequences", packed.sequences()),
        ("certificates", packed.certificates),
    ):
        df.write.parquet(f"{output_dir}/{name}.parquet")


def _apply_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Nest each row's metadata in a struct so that columns added by an operator cannot overwrite it."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("document")
    )


def _restore_with_edited_text(edited_df: DataFrame, schema: StructType) -> DataFrame:
    """Unnest the original rows with the edited text and its length, using the names and types in ``schema``."""
    length = {
        "n_chars": F.length("text").cast(field.dataType)
        for field in schema
        if field.name.lower() == "n_chars"
    }
    return unwrap_documents(edited_df, text=col("text"), **length).toDF(*schema.names)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the results")
    arguments = parser.parse_args()
    export(build_session(), arguments.tables, arguments.output)

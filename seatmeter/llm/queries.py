"""Queries that run the operators with standard settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding). Results that would be as large as the corpus are reported as counts and digests. The SQL constants
are DuckDB reference queries that produce the same results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, format_string, sha2, size

from seatmeter.llm import (
    exact_dedup,
    language,
    line_dedup,
    packing,
    simhash,
    substring_dedup,
    tokenization,
)
from seatmeter.llm.class_model import ClassModel
from seatmeter.llm.neighbours import VantageIndex

EXACT_COPIES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
    FROM texts WINDOW copies AS (PARTITION BY content)
"""

COMMON_LINES_SQL = r"""
    WITH split AS (
        SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (
        SELECT row, doc_id, hash(parts) AS version, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM split),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines),
    judged AS (
        SELECT *, key != '' AND count(DISTINCT (doc_id, version)) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY row, doc_id
"""

REPEATED_PASSAGES_SQL = r"""
    WITH split AS MATERIALIZED (
        SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
        FROM documents),
    words AS (SELECT row, unnest(parts) AS word, generate_subscripts(parts, 1) AS position FROM split),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 35 AS is_whole FROM words
        WINDOW ahead AS (PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    repeats AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows),
    judged AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY row ORDER BY position ROWS 34 PRECEDING) AS removed FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
    FROM split LEFT JOIN judged USING (row) GROUP BY row, doc_id
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings_df = table(spark, folder, "embeddings")
    return VantageIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 100 = 0"), k=10
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after normalizing whitespace."""
    return exact_dedup.find_exact_duplicates(table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = tokenization.Tokenizer(tokenization.vocabulary_path())
    return tokenization.encode_and_decode(_read_texts(spark, folder), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents, returning line counts and a digest of each remaining text."""
    cleaned_df = line_dedup.drop_common_lines(
        _read_texts(spark, folder), min_documents=10
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every web page and document. Each row has either a ``doc_id`` or a ``page_id``.

    The documents' labels are used to train the text model, but not at inference. Documents are classified by text and
    source only, while pages also use their markup and URL.
    """
    documents_df = table(spark, folder, "documents")
    pages_df = language.parse_html(
        table(spark, folder, "pages").select(
            "page_id", col("url").alias("address"), "html"
        )
    )
    plain_text_df = documents_df.select(
        "doc_id", col("source").alias("address"), "text"
    )
    combined_df = plain_text_df.unionByName(pages_df, allowMissingColumns=True).select(
        "doc_id", "page_id", "address", "declared", "text"
    )
    return language.identify_languages(
        combined_df,
        language.fit_text_model(documents_df),
        address="address",
        declared="declared",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word spans that occur more than once, returning word counts and a digest of each remaining text."""
    cleaned_df = substring_dedup.remove_repeats(
        _read_texts(spark, folder), window=35, single_spaces=True
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under a class-based language model trained with a 20% holdout."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs_df = _read_texts(spark, folder).withColumn("held_out", fold.eqNullSafe(1))
    return ClassModel.fit(docs_df.filter("NOT held_out")).score(docs_df)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component at Hamming distance <= 3."""
    components_df = simhash.near_duplicates(
        _read_texts(spark, folder), shingle_words=3, max_distance=3
    )
    return components_df.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece in sequences of 4,096 tokens."""
    return packing_plan(_read_texts(spark, folder))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the placement of each document piece, with its token ids replaced by a checksum."""
    pieces_df = packing.tokenize_and_split(
        docs, tokenization.Tokenizer(tokenization.vocabulary_path())
    )
    return packing.pack(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).pieces


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")

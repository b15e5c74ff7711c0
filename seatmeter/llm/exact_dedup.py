"""Exact deduplication using a cuckoo filter index that supports inserts and deletes.

Texts are compared after collapsing each run of whitespace to a single space; null is treated as empty. The SHA-256
digests of the normalized texts are hash-partitioned into buckets, each with its own filter. A filter miss guarantees
that a document is new, so only hits are verified against the content stored under their digest.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from seatmeter.llm.cuckoo import CuckooFilter
from seatmeter.llm.documents import id_sort_key, utf8
from seatmeter.llm.tasks import (
    Results,
    Batches,
    apply_arrow_function,
    map_shards,
    map_batches,
    required_shards,
    share,
    shuffle_partitions,
    stored,
)
from seatmeter.llm.words import PRESERVE_CASE
from seatmeter.session import create_local_dataframe
from seatmeter.storage.folders import Folder

DIGESTS_PER_BUCKET = 500_000
PREFILTER_BITS = 2**27

_FILTERS_SCHEMA = "shard int, filter binary"
_KEYS_SCHEMA = "doc_id long, digest binary"
_CONTENT_SCHEMA = f"{_KEYS_SCHEMA}, content binary"
# Filter operation codes, in the order each bucket's task processes them.
_LOAD, _REMOVE, _ADD, _TEST = range(4)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicates within ``docs`` by running :meth:`DigestIndex.screen` against an empty index."""
    return DigestIndex.empty(docs.sparkSession, expected_documents=docs.count()).screen(
        docs
    )


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of documents by digest. Updates return a new index and leave this one usable.

    Attributes:
        buckets: Number of hash buckets the digests are partitioned into.
        filters: One ``filter`` per bucket (``shard``), with one fingerprint per indexed digest.
        keys: The ``doc_id`` and ``digest`` of each indexed document, used to rebuild filters that overflow.
        content: The keys plus the normalized text as ``content``. Reads from the inserted DataFrames until saved.
    """

    buckets: int
    filters: DataFrame
    keys: DataFrame
    content: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int = 0) -> Self:
        """Create an empty index. Filters grow as needed, but the bucket count is fixed."""
        buckets = max(
            shuffle_partitions(spark),
            required_shards(expected_documents, DIGESTS_PER_BUCKET),
        )
        return cls(
            buckets,
            *(
                create_local_dataframe(spark, [], schema)
                for schema in (_FILTERS_SCHEMA, _KEYS_SCHEMA, _CONTENT_SCHEMA)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by :meth:`save`."""
        buckets = int(Folder(spark, path).read_text("buckets"))
        content = spark.read.schema(_CONTENT_SCHEMA).parquet(f"{path}/content")
        return cls(
            buckets,
            spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters"),
            content.drop("content"),
            content,
        )

    def save(self, output_path: str) -> None:
        """Write the index to a new directory, clustering content by bucket. Skewed buckets span multiple files."""
        by_bucket = self.content.withColumn("shard", self._bucket()).hint(
            "rebalance", "shard"
        )
        by_bucket.sortWithinPartitions("shard", "digest").write.parquet(
            f"{output_path}/content"
        )
        self.filters.write.parquet(f"{output_path}/filters")
        Folder(self.filters.sparkSession, output_path).add_text(
            "buckets", str(self.buckets)
        )

    def insert(self, docs: DataFrame) -> Self:
        """Return a new index with ``docs`` added, including duplicates."""
        content, keys = _content_and_keys(docs)
        digests = keys.select("digest").distinct()
        existing_digests = (
            self.keys.join(self._hits(digests), "digest", "semi")
            .select("digest")
            .distinct()
        )
        updated_index = replace(
            self,
            keys=self.keys.unionByName(keys),
            content=self.content.unionByName(content),
        )
        return updated_index._with_filters_told(
            _ADD, digests.join(existing_digests, "digest", "anti")
        )

    def delete(self, doc_ids: DataFrame) -> Self:
        """Return a new index without the given ``doc_id`` values. A digest stays indexed while any document has it.

        Unknown ids are ignored. A null id matches all documents with a null id.
        """
        deleted_ids = stored(
            doc_ids.select(col("doc_id").alias("gone")).distinct(), "deleted_ids"
        )
        is_deleted = col("doc_id").eqNullSafe(col("gone"))
        keys = stored(self.keys.join(deleted_ids, is_deleted, "anti"), "digests")
        affected_digests = (
            self.keys.join(deleted_ids, is_deleted, "semi").select("digest").distinct()
        )
        updated_index = replace(
            self, keys=keys, content=self.content.join(deleted_ids, is_deleted, "anti")
        )
        return updated_index._with_filters_told(
            _REMOVE,
            affected_digests.join(keys.select("digest").distinct(), "digest", "anti"),
        )

    def screen(self, docs: DataFrame) -> DataFrame:
        """Check ``docs`` for duplicates against the index and each other, without modifying the index.

        Returns one row per input row, with ``doc_id``, ``keep_id`` (the smallest id with the same text),
        ``group_size``, ``kept`` and the ``text_sha256`` of the normalized text. Other input columns are ignored.

        Exactly one row per group is kept, even if rows are repeated. Ties on id favor indexed rows over new ones, and
        null ids rank last. Null and empty texts form one group, texts are never truncated, and empty input returns
        no rows.
        """
        content, keys = _content_and_keys(docs)
        hits = self._hits(keys)
        all_content = self.content.withColumn("is_new", lit(False)).unionByName(
            content.withColumn("is_new", lit(True))
        )
        sort_key = struct(
            id_sort_key().alias("id"),
            "is_new",
            monotonically_increasing_id().alias("row"),
        )
        candidates = all_content.where(_digest_prefilter(hits)).join(
            hits, "digest", "semi"
        )
        candidates = stored(candidates.withColumn("seniority", sort_key), "suspects")
        groups = candidates.groupBy("digest", "content").agg(
            F.min("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
            F.min("seniority").alias("first"),
        )
        verified = candidates.where("is_new").join(
            stored(groups, "copy_groups"), ["digest", "content"]
        )
        hit_results = verified.selectExpr(
            "doc_id", "keep_id", "group_size", "seniority = first AS kept", "digest"
        )
        miss_results = keys.join(hits, "digest", "anti").selectExpr(
            "doc_id", "doc_id AS keep_id", "1L", "true", "digest"
        )
        return (
            hit_results.union(miss_results)
            .withColumn("text_sha256", lower(F.hex("digest")))
            .drop("digest")
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64("digest"), lit(self.buckets)).cast("int")

    def _orders(self, opcode: int, digests: DataFrame) -> DataFrame:
        return digests.select(
            self._bucket().alias("shard"),
            lit(opcode).alias("step"),
            col("digest").alias("data"),
        )

    def _with_loads(self, orders: DataFrame) -> DataFrame:
        return orders.union(self.filters.select("shard", lit(_LOAD), "filter"))

    def _hits(self, arrivals: DataFrame) -> DataFrame:
        """Return digests that may already be indexed or may repeat in ``arrivals``, with no false negatives."""
        capped_digests = map_batches(
            arrivals.select("digest").sortWithinPartitions("digest"),
            _keep_two_per_digest,
            "digest binary",
        )
        operations = self._with_loads(self._orders(_TEST, capped_digests))
        return stored(
            map_shards(
                operations, self.buckets, _probe_filter, "digest binary", ["step"]
            ),
            "filter_hits",
        )

    def _with_filters_told(self, opcode: int, digests: DataFrame) -> Self:
        operations = self._with_loads(self._orders(opcode, digests))
        filters = stored(
            map_shards(
                operations, self.buckets, _update_filter, _FILTERS_SCHEMA, ["step"]
            ),
            "filters",
        )
        overflowed_shards = filters.where("filter IS NULL").select("shard")
        if not overflowed_shards.isEmpty():
            add_operations = (
                self._orders(_ADD, self.keys)
                .join(overflowed_shards, "shard", "semi")
                .distinct()
            )
            rebuilt_filters = map_shards(
                add_operations, self.buckets, _rebuild_filter, _FILTERS_SCHEMA
            )
            filters = stored(
                filters.where("filter IS NOT NULL").union(rebuilt_filters), "filters"
            )
        return replace(self, filters=filters)


def _content_and_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(col("doc_id").cast("long"), utf8().alias("text"))
    return map_batches(texts, _normalize_and_hash, _CONTENT_SCHEMA), stored(
        map_batches(texts, _normalize_and_hash, _KEYS_SCHEMA), "digests"
    )


def _digest_prefilter(hits: DataFrame) -> Column:
    """Build a predicate that passes every ``digest`` in ``hits`` and prunes most other rows before any shuffle.

    The bitmap is capped at ``PREFILTER_BITS`` bits, so the false positive rate grows beyond about ten million hits.
    """
    n_bits = min(64 * (hits.count() + 1), PREFILTER_BITS)
    bit_index = crc32("digest") % n_bits
    bitmap_words = hits.select(bit_index.alias("bit")).groupBy(
        expr("bit DIV 64 AS place")
    )
    bitmap_words = bitmap_words.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()
    broadcast_bitmap = share(hits.sparkSession, bitmap)
    return apply_arrow_function(
        lambda bits: broadcast_bitmap.value[bits.to_numpy() // 64]
        >> bits.to_numpy() % 64
        & 1
        == 1,
        "boolean",
        bit_index,
    )


def _normalize_and_hash(docs: pa.RecordBatch) -> Results:
    content = [_normalize_text(text) for text in docs["text"].to_pylist()]
    yield {
        "doc_id": docs["doc_id"],
        "digest": [hashlib.sha256(text).digest() for text in content],
        "content": content,
    }


def _normalize_text(text: bytes) -> bytes:
    normalized = text.translate(PRESERVE_CASE)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized


def _keep_two_per_digest(arrivals: pa.RecordBatch) -> Results:
    """Keep at most two rows per digest to reduce shuffle volume for hot keys. Two are enough to produce a hit."""
    codes = pd.Series(arrivals["digest"].dictionary_encode().indices.to_numpy())
    yield {
        "digest": arrivals["digest"].filter(
            pa.array(codes.groupby(codes).cumcount() < 2)
        )
    }


def _iter_filter_operations(orders: Batches) -> Iterator[tuple[int, bytes]]:
    for batch in orders:
        yield from zip(
            batch["step"].to_pylist(), batch["data"].to_pylist(), strict=True
        )


def _probe_filter(_: int, orders: Batches) -> Results:
    """Check each incoming digest against the bucket's filter and a second filter of the digests seen so far."""
    bucket_filter = CuckooFilter.of()
    seen_filter = CuckooFilter.of()
    seen_digests, hits = [], set()
    for opcode, data in _iter_filter_operations(orders):
        if opcode == _LOAD:
            bucket_filter = CuckooFilter(data)
        elif data in seen_filter or data in bucket_filter:
            hits.add(data)
        else:
            seen_digests.append(data)
            if not seen_filter.add(data):
                seen_filter = CuckooFilter.of(seen_digests, cells=2 * seen_filter.cells)
    yield {"digest": sorted(hits)}


def _update_filter(shard: int, orders: Batches) -> Results:
    """Apply the operations and yield the bucket's updated filter, or null if it overflowed."""
    bucket_filter, fits = CuckooFilter.of(), True
    for opcode, data in _iter_filter_operations(orders):
        if opcode == _LOAD:
            bucket_filter = CuckooFilter(data)
        elif opcode == _REMOVE:
            bucket_filter.remove(data)
        else:
            fits = fits and bucket_filter.add(data)
    yield {"shard": [shard], "filter": [bytes(bucket_filter) if fits else None]}


def _rebuild_filter(shard: int, orders: Batches) -> Results:
    digests = [digest for _, digest in _iter_filter_operations(orders)]
    cells_for_half_load = 1 << (len(digests) // 2).bit_length()
    yield {
        "shard": [shard],
        "filter": [bytes(CuckooFilter.of(digests, cells=cells_for_half_load))],
    }

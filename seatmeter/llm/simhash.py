"""Near-duplicate detection using SimHash fingerprints.

Fingerprints are deduplicated and joined on their Golay keys, and each candidate pair is verified by Hamming distance.
Pairs are never shuffled: each task emits only enough edges to preserve connectivity.

A very large cluster of near duplicates creates hot keys with many distinct fingerprints, where all-pairs comparison
would be quadratic. These fingerprints are rekeyed once for each way to mask out ``max_distance`` hex digits. Matching
fingerprints are equal under at least one mask, and at distance three at most 4,096 can share a masked value. This
bounds the work per fingerprint.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from seatmeter.llm.arrays import concat_ranges
from seatmeter.llm.components import EDGE_SCHEMA, connected_components, star_edges
from seatmeter.llm.documents import (
    ROW_KEY,
    row_key,
    unwrap_documents,
    utf8,
    wrap_documents,
)
from seatmeter.llm.golay import MAX_HAMMING_DISTANCE, fuzzy_keys
from seatmeter.llm.tasks import (
    Results,
    Batches,
    apply_arrow_function,
    map_partitions,
    map_batches,
    shuffle_partitions,
    stored,
    rebatch_by_key,
)
from seatmeter.llm.words import LOWER_CASE, Words

SEED = 42
# Keys with more fingerprints are split into blocks of about this size, and each pair of blocks is compared separately.
BLOCK_SIZE = 1024

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_MAX_PENDING_EDGES = 500_000
_TYPICAL_GOLAY_KEY_COUNT = 25


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full ``text`` as a signed long.

    A bit is set if it is set in the XXH64 of more than half the text's shingles, counting duplicates and lowercasing
    A-Z. A text with fewer than ``shingle_words`` words is one shingle, and a null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return apply_arrow_function(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", utf8()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and blank texts have fingerprint
    zero, which matches like any other value. Duplicate rows are preserved, and other columns are ignored. Rows with
    null ids are also matched, and a component containing only such rows has a null ``component_id``. Texts are never
    truncated, and empty input returns no rows.
    """
    fingerprints_df, components_df, canonical_df = _components(
        docs, shingle_words, max_distance
    )
    labels_df = stored(
        components_df.join(canonical_df, "root").select("fingerprint", "component_id"),
        "labels",
    )
    return fingerprints_df.join(labels_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per component of :func:`near_duplicates`, choosing the smallest id.

    Null ids sort last, and ties between different texts with the same id are broken by text hash.
    """
    *_, canonical_df = _components(docs, shingle_words, max_distance)
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(lit(0))
    deduplicated_df = (
        wrap_documents(docs)
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return unwrap_documents(
        deduplicated_df.join(canonical_df.select("head.*"), ROW_KEY, "semi")
    )


def spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges spanning the components formed by distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"The keys find links of 0 to {MAX_HAMMING_DISTANCE} bits")
    bucketed_df = (
        _assign_buckets(fingerprints, max_distance, block_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return map_partitions(
        bucketed_df, partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` to its comparison buckets (``cell``). A bucket holds at most a few blocks."""
    key_fn = partial(_emit_golay_keys, max_distance=max_distance)
    keyed_df = map_batches(
        fingerprints.select("fingerprint"), key_fn, "key long, fingerprint long"
    )
    hot_keys_df = _find_hot_keys(keyed_df, block_size)
    masks = _digit_masks(max_distance)
    # For these keys, one row per mask is cheaper than one row per block of each key.
    dense_keys_df = hot_keys_df.filter(
        col("blocks") * _TYPICAL_GOLAY_KEY_COUNT > len(masks)
    )
    if not dense_keys_df.isEmpty():
        masked_df = _masked_keys(keyed_df.join(dense_keys_df, "key", "semi"), masks)
        keyed_df = keyed_df.join(dense_keys_df, "key", "anti").unionByName(masked_df)
        max_per_masked_key = 16**max_distance
        if max_per_masked_key > 4 * block_size:
            hot_keys_df = hot_keys_df.union(_find_hot_keys(masked_df, block_size))
    n_blocks = coalesce("blocks", lit(1))
    block_pairs_df = keyed_df.join(hot_keys_df, "key", "left").select(
        "key",
        "fingerprint",
        pmod(xxhash64("fingerprint"), n_blocks).alias("own"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    bucket_id = xxhash64("key", least("own", "other"), greatest("own", "other")).alias(
        "cell"
    )
    return block_pairs_df.select(bucket_id, "fingerprint")


def _find_hot_keys(df: DataFrame, block_size: int) -> DataFrame:
    block_counts_df = df.groupBy("key").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    return stored(block_counts_df.filter("blocks > 1"), "crowded_keys")


def _digit_masks(n_digits: int) -> list[int]:
    """Return all bitmasks that clear ``n_digits`` of the 16 hex digits, as signed longs."""
    cleared_bits = [
        sum(0xF << 4 * digit for digit in digits)
        for digits in combinations(range(16), n_digits)
    ]
    return (~np.array(cleared_bits, np.uint64)).view(np.int64).tolist()


def _masked_keys(rows: DataFrame, masks: list[int]) -> DataFrame:
    distinct_df = (
        rows.select("fingerprint")
        .repartition(shuffle_partitions(rows.sparkSession), "fingerprint")
        .distinct()
    )
    key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    return distinct_df.withColumn("mask", explode(lit(masks))).select(
        key.alias("key"), "fingerprint"
    )


def _components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's component ``root``, and each root's canonical document."""
    doc_id = col("doc_id").cast("long")
    fingerprints_df = stored(
        docs.select(
            doc_id, *row_key(), fingerprint(shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    min_aggs = F.min("doc_id").alias("first_id"), F.min(struct(*ROW_KEY)).alias(
        "first_row"
    )
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(*min_aggs), "distinct_fingerprints"
    )
    roots_df = connected_components(
        spanning_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components_df = stored(with_roots_df, "components")
    canonical_df = components_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.min("first_row").alias("head")
    )
    return fingerprints_df, components_df, stored(canonical_df, "component_heads")


def _compute_fingerprints(texts: pa.BinaryArray, shingle_words: int) -> np.ndarray:
    words = Words(texts.to_pylist(), LOWER_CASE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], shingle_counts), widths[row_indices]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(row_indices)
    )
    result = np.empty((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            row_indices << 8 | values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        result[:, byte_index] = np.packbits(
            2 * (histograms @ _BITS_OF_BYTE) > shingle_counts[:, None]
        )
    return result.view(np.int64).ravel()


def _emit_golay_keys(rows: pa.RecordBatch, max_distance: int) -> Results:
    fingerprints = rows["fingerprint"].to_numpy()
    indices, keys = fuzzy_keys(fingerprints, max_distance)
    yield {"key": keys, "fingerprint": fingerprints[indices]}


def _verify_candidates(cells: Batches, max_distance: int) -> Results:
    """Compare all fingerprint pairs in each bucket by increasing row offset, and yield edges spanning the matches."""
    for batch in rebatch_by_key(cells, "cell"):
        bucket_ids = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        edges, n_pending = [np.empty((2, 0), np.int64)], 0
        indices, offset = np.arange(len(bucket_ids)), 0
        while len(indices):
            offset += 1
            indices = indices[indices + offset < len(bucket_ids)]
            indices = indices[bucket_ids[indices] == bucket_ids[indices + offset]]
            matches = indices[
                np.bitwise_count(
                    (fingerprints[indices] ^ fingerprints[indices + offset]).view(
                        np.uint64
                    )
                )
                <= max_distance
            ]
            edges.append(fingerprints[[matches, matches + offset]])
            n_pending += len(matches)
            if n_pending > _MAX_PENDING_EDGES:
                edges = [np.stack(star_edges(*np.hstack(edges)))]
                n_pending = 0
        node, root = star_edges(*np.hstack(edges))
        yield {"node": node, "root": root}

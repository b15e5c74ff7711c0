"""Score texts with a class-based n-gram language model (Brown et al., 1992).

    P(word | previous words) = P(class of word | classes of previous words) P(word | its class)

A text is tokenized into its words, with A-Z lowercased, followed by one end token. Counts are exact for every word and
cover the whole training corpus, so the vocabulary table grows with the corpus. Only the most frequent words are
broadcast; counts and units for the rest are looked up with a join. Clustering operates on units: each word that occurs
at least ``min_count`` times is its own unit, while rare and unseen words are bucketed into units by suffix. Raw text is
never shuffled: words are first encoded as integers, and the joins produce corrections to those integers.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    least,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from seatmeter.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    squeeze,
    decompress_ints,
)
from seatmeter.llm.class_grams import (
    count_ngrams,
    ngram_indices,
    marginalize_counts,
    witten_bell_probabilities,
)
from seatmeter.llm.documents import unwrap_documents, utf8, without_text
from seatmeter.llm.tasks import (
    Results,
    Batches,
    apply_arrow_function,
    batch_by_size,
    map_partitions,
    map_batches,
    share,
    stored,
    materialize_result,
)
from seatmeter.llm.word_classes import BOUNDARY, count_neighbours, exchange
from seatmeter.llm.words import LOWER_CASE, Words
from seatmeter.session import create_local_dataframe
from seatmeter.storage.scratch import batch_scope

# Additive smoothing pseudocount, applied to every word and to one unknown word.
_HALF = 0.5
_SUFFIX_BUCKETS = 4093
_MAX_BROADCAST_WORD_LENGTH = 64
_MAX_CLASS_NGRAMS = 2**22
_MAX_UNITS = 2**32
_BITMAP_CELLS = 2**16
_PARTIAL_COUNTS_PER_FLUSH = 400_000
# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class ClassModelConfig:
    """Hyperparameters for :class:`ClassModel`.

    Attributes:
        classes: Number of word classes, including the one reserved for the end token.
        min_count: Minimum count for a word to get its own unit.
        tolerance: Convergence threshold. Clustering stops once a pass over all units improves the per-token
            log-likelihood by no more than this, which approximates the relative drop in training perplexity.
        broadcast_words: Maximum number of words to broadcast for in-memory lookup. Only affects performance.
        order: Length of the class n-grams. Clustering always uses bigrams, so a higher order requires one more pass
            over the texts.
    """

    classes: int = 64
    min_count: int = 10
    tolerance: float = 0.001
    broadcast_words: int = 250_000
    order: int = 3

    def __post_init__(self) -> None:
        if self.classes < 2 or self.broadcast_words < 0:
            raise ValueError(
                "A model needs at least two classes, and cannot broadcast a negative number of words"
            )
        if not self.tolerance >= 0:
            raise ValueError("The tolerance has to be at least 0")
        if self.order < 2 or self.classes**self.order > _MAX_CLASS_NGRAMS:
            raise ValueError(
                f"The order has to be at least 2, and give at most {_MAX_CLASS_NGRAMS:,} class n-grams"
            )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` with their ``counts`` and ``units``, sorted by descending frequency."""

    words: pa.BinaryArray
    counts: np.ndarray
    units: np.ndarray

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index and unit. Missing words get index -1 and their suffix unit."""
        indices = (
            pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        )
        units = np.append(self.units, 0)[indices]
        units[indices < 0] = _suffix_units(words.filter(indices < 0))
        return indices, units


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based n-gram model.

    Attributes:
        vocabulary: Every training ``word`` with its count ``n`` and its ``unit``. Unit IDs are assigned to the boundary
            first, then the suffix buckets, then the words that have their own unit.
        lexicon: The broadcast subset of the vocabulary.
        classes: The class of each unit.
        grams: Class n-gram counts, with one axis per n-gram position.
        distinct_words: The number of distinct words in each class.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    grams: np.ndarray
    distinct_words: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, config: ClassModelConfig = ClassModelConfig()
    ) -> Self:
        """Fit on the full ``text`` of every row, including duplicates. A null text contributes only its end token."""
        texts_df = docs_df.select(utf8().alias("text"))
        partial_counts_df = map_partitions(
            texts_df, _count_words, "word binary, ending int, n long"
        )
        counts_df = stored(
            partial_counts_df.groupBy("word", "ending").agg(F.sum("n").alias("n")),
            "vocabulary",
        )
        frequent_df, n_units = _assign_unit_ids(
            counts_df.filter(col("n") >= config.min_count), first=1 + _SUFFIX_BUCKETS
        )
        rare_df = counts_df.filter(col("n") < config.min_count).withColumnRenamed(
            "ending", "unit"
        )
        vocabulary_df = frequent_df.unionByName(rare_df)
        is_broadcast = _is_frequent_word(counts_df, config.broadcast_words)
        lexicon = _collect_lexicon(vocabulary_df.filter(is_broadcast))
        all_broadcast = (
            1 + _SUFFIX_BUCKETS + np.count_nonzero(lexicon.units > _SUFFIX_BUCKETS)
            == n_units
        )
        extra_units_df = None if all_broadcast else frequent_df.filter(~is_broadcast)
        max_pairs = counts_df.agg(F.sum(least("n", lit(n_units)))).first()[0] or 0
        spark = docs_df.sparkSession

        def to_units(batch: pa.RecordBatch) -> np.ndarray:
            return _decode_units(batch, n_units)

        def to_classes(batch: pa.RecordBatch) -> np.ndarray:
            return classes[to_units(batch)].astype(np.int64)

        with batch_scope(spark):
            encoded_df = materialize_result(
                spark,
                lambda: _encode_texts(texts_df, lexicon, extra_units_df, n_units),
                "runs",
            )
            neighbours = count_neighbours(encoded_df, to_units, n_units, max_pairs)
            classes, ngram_counts = exchange(
                neighbours, n_units, config.classes, config.tolerance
            )
            if config.order > ngram_counts.ndim:
                ngram_counts = count_ngrams(
                    encoded_df, to_classes, config.classes, config.order
                )

        suffix_counts = rare_df.groupBy("unit").count().toArrow()
        distinct_words = np.bincount(
            classes[1 + _SUFFIX_BUCKETS :], minlength=config.classes
        )
        np.add.at(
            distinct_words,
            classes[suffix_counts["unit"].to_numpy()],
            suffix_counts["count"].to_numpy(),
        )
        return cls(vocabulary_df, lexicon, classes, ngram_counts, distinct_words)

    def transitions(self) -> np.ndarray:
        """Return the smoothed probability of each class (last axis) given the preceding classes."""
        return witten_bell_probabilities(self.grams, _HALF)

    def class_weights(self) -> np.ndarray:
        """Return the denominators of the add-half emission probabilities, allowing for one unknown word per class."""
        class_counts = marginalize_counts(self.grams, 1)
        weights = class_counts + _HALF * (self.distinct_words + 1)
        weights[BOUNDARY] = class_counts[BOUNDARY] + _HALF
        return weights

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score every row, dropping ``text`` and adding the columns below, which replace any of the same name.

        ``n_tokens`` is the text's token count, ``n_known`` the number of those seen in training, and ``train_tokens``
        the total training token count. ``score`` is the log10 probability of the whole text, and ``perplexity`` is per
        token. ``base_score`` is the baseline score of a unigram model with the same add-half smoothing. A null text is
        treated as empty. IDs are not used, so they may be null or duplicated. A model fitted on no documents treats
        every token as unknown, and empty input returns no rows.
        """
        n_train_texts = int(self.grams[..., BOUNDARY].sum())
        train_tokens = int(self.grams.sum())
        vocab_size = int(self.distinct_words.sum()) + (n_train_texts > 0)
        log_weights = np.log10(self.transitions() / self.class_weights())
        lexicon_bc = share(docs_df.sparkSession, self.lexicon)
        model_bc = share(docs_df.sparkSession, (self.classes, log_weights))
        partial_scores = apply_arrow_function(
            lambda texts: _look_up_texts(texts, lexicon_bc.value, model_bc.value[0]),
            "n_tokens long, n_found long, count_logs double, classes binary, others array<struct<word binary, at int>>",
            utf8(),
        )
        indexed_df = docs_df.select(
            without_text(docs_df),
            monotonically_increasing_id().alias("row"),
            partial_scores.alias("parts"),
        )
        partial_scores_df = stored(indexed_df, "partial_scores").select(
            "document", "row", "parts.*"
        )
        # Words missing from the lexicon have the count and class of unseen words. Correct those in the full vocabulary.
        matched_df = partial_scores_df.select("row", inline("others")).join(
            self.vocabulary, "word"
        )
        corrections_df = matched_df.groupBy("row").agg(
            count("*").alias("n_joined"),
            F.sum(log10((col("n") + _HALF) / _HALF)).alias("joined_logs"),
            collect_list(when(col("unit") > _SUFFIX_BUCKETS, _pack_correction())).alias(
                "joined"
            ),
        )
        class_log_probs = apply_arrow_function(
            lambda *columns: _class_log_probs(*columns, *model_bc.value),
            "double",
            col("classes"),
            col("joined"),
        )
        log_count_sum = (
            col("count_logs")
            + zeroifnull("joined_logs")
            + float(np.log10(n_train_texts + _HALF))
        )
        score = log_count_sum + col("class_logs")
        return unwrap_documents(
            partial_scores_df.join(corrections_df, "row", "left").withColumn(
                "class_logs", class_log_probs
            ),
            n_tokens=col("n_tokens"),
            n_known=col("n_found") + zeroifnull("n_joined") + int(n_train_texts > 0),
            train_tokens=lit(train_tokens).cast("long"),
            base_score=log_count_sum
            - col("n_tokens")
            * float(np.log10(train_tokens + _HALF * (vocab_size + 1))),
            score=score,
            perplexity=F.pow(lit(10.0), -score / col("n_tokens")),
        )


def _assign_unit_ids(words_df: DataFrame, first: int) -> tuple[DataFrame, int]:
    """Assign consecutive ``unit`` IDs from ``first`` by descending frequency. Return the words and the next free ID."""
    sorted_df = words_df.orderBy(desc("n"), "word").select(
        "word", "n", monotonically_increasing_id().alias("id")
    )
    indexed_df = stored(sorted_df, "units").withColumn(
        "part", shiftright("id", _ROW_BITS)
    )
    offsets = []
    for partition_id, row_count in sorted(indexed_df.groupBy("part").count().collect()):
        offsets.append((partition_id, first - (partition_id << _ROW_BITS)))
        first += row_count
    joined_df = indexed_df.join(
        broadcast(
            create_local_dataframe(
                words_df.sparkSession, offsets, "part long, shift long"
            )
        ),
        "part",
    )
    return (
        joined_df.select("word", "n", (col("id") + col("shift")).alias("unit")),
        first,
    )


def _is_frequent_word(counts: DataFrame, max_words: int) -> Column:
    """Return a predicate for the words to broadcast. The cutoff comes from a count histogram to avoid a full sort."""
    is_short = length("word") <= _MAX_BROADCAST_WORD_LENGTH
    histogram = (
        counts.filter(is_short)
        .groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(max_words)
        .toArrow()
    )
    top_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_words
    ]
    return (
        is_short & (col("n") >= int(top_counts[-1])) if len(top_counts) else lit(False)
    )


def _collect_lexicon(words_df: DataFrame) -> Lexicon:
    table = words_df.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return Lexicon(
        table["word"].combine_chunks().cast(pa.binary()),
        table["n"].to_numpy(),
        table["unit"].to_numpy(),
    )


def _encode_texts(
    texts: DataFrame, lexicon: Lexicon, extra_units_df: DataFrame | None, n_units: int
) -> DataFrame:
    """Encode each batch of texts as ``codes``: a token's unit, or ``n_units`` plus its index among the missing words.

    Missing words are the batch's words that are not in the lexicon. They default to the suffix units in ``endings``;
    for those in ``extra_units_df``, ``joined`` holds the corrections.
    """
    lexicon_bc = share(texts.sparkSession, lexicon)

    def encode_batch(batch: pa.RecordBatch) -> Results:
        words = Words(batch["text"].to_pylist(), LOWER_CASE)
        tokens = words.to_arrow().dictionary_encode()
        lexicon_indices, units = lexicon_bc.value.look_up(tokens.dictionary)
        is_missing = lexicon_indices < 0
        codes = np.where(is_missing, n_units + np.cumsum(is_missing) - 1, units).astype(
            np.uint32
        )
        yield {
            "codes": [
                squeeze(
                    np.insert(
                        codes[tokens.indices.to_numpy()], words.bounds[1:], BOUNDARY
                    )
                )
            ],
            "endings": [squeeze(units[is_missing].astype(np.uint32))],
            "others": to_list_array(
                [0, np.count_nonzero(is_missing)], tokens.dictionary.filter(is_missing)
            ),
        }

    encoded_df = map_batches(
        texts, encode_batch, "codes binary, endings binary, others array<binary>"
    )
    if extra_units_df is None:
        return encoded_df.select(
            "codes", "endings", array().cast("array<long>").alias("joined")
        )
    encoded_df = stored(
        encoded_df.withColumn("run", monotonically_increasing_id()), "codes"
    )
    missing_df = encoded_df.select("run", posexplode("others").alias("at", "word"))
    matched_df = _prefilter_by_words(missing_df, extra_units_df).join(
        extra_units_df, "word"
    )
    corrections_df = stored(
        matched_df.groupBy("run").agg(collect_list(_pack_correction()).alias("joined")),
        "joined_units",
    )
    return encoded_df.join(corrections_df, "run", "left").select(
        "codes", "endings", "joined"
    )


def _prefilter_by_words(rows: DataFrame, words_df: DataFrame) -> DataFrame:
    """Keep rows whose ``word`` is in ``words_df``, plus false positives. A fixed-size bitmap reduces shuffle volume."""
    bucket = pmod(xxhash64("word"), lit(_BITMAP_CELLS))
    bit_mask = expr("shiftleft(1L, pmod(hash(word), 64))")
    bitmap_df = words_df.groupBy(bucket.alias("cell")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return rows.join(
        broadcast(bitmap_df),
        (bucket == col("cell")) & (bit_mask.bitwiseAND(col("bits")) != 0),
        "semi",
    )


def _decode_units(batch: pa.RecordBatch, n_units: int) -> np.ndarray:
    """Decode rows from :func:`_encode_texts` into a single unit sequence, with a boundary around every text."""
    sequences = [np.array([BOUNDARY], np.int64)]
    for row in range(len(batch)):
        codes, fallback_units = (
            decompress_ints(batch[name][row].as_py(), np.uint32).copy()
            for name in ("codes", "endings")
        )
        positions, corrected_units = _unpack_corrections(batch["joined"][row : row + 1])
        fallback_units[positions] = corrected_units
        is_missing = codes >= n_units
        codes[is_missing] = fallback_units[codes[is_missing] - n_units]
        sequences.append(codes)
    return np.concatenate(sequences)


def _pack_correction() -> Column:
    """Pack a word's position ``at`` and its ``unit`` into a single long."""
    return col("at").cast("long") * _MAX_UNITS + col("unit")


def _unpack_corrections(corrections: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack lists of :func:`_pack_correction` values into flat arrays of positions and units."""
    return np.divmod(corrections.flatten().to_numpy(), _MAX_UNITS)


def _suffix_units(words: pa.BinaryArray) -> np.ndarray:
    """Hash the last three bytes of each word to a suffix unit."""
    suffixes = pc.binary_slice(
        pc.binary_join_element_wise(b"  ", words, b"", b" "), -4, 2**31 - 1
    ).cast(pa.binary(4))
    values = np.frombuffer(suffixes.buffers()[1] or b"", "<u4", len(suffixes))
    return 1 + values.astype(np.int64) % _SUFFIX_BUCKETS


def _count_words(texts: Batches) -> Results:
    batch_counts = (
        Words(batch["text"].to_pylist(), LOWER_CASE).to_arrow().value_counts()
        for batch in texts
    )
    for partial_counts in batch_by_size(batch_counts, _PARTIAL_COUNTS_PER_FLUSH):
        counts = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
        totals = counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        words = totals["values"].combine_chunks()
        yield {
            "word": words,
            "ending": _suffix_units(words),
            "n": totals["counts_sum"].combine_chunks(),
        }


def _look_up_texts(
    texts: pa.BinaryArray, lexicon: Lexicon, classes: np.ndarray
) -> pa.StructArray:
    """Return each text's classes and log-count sum from the lexicon alone, plus missing words and their positions."""
    words = Words(texts.to_pylist(), LOWER_CASE)
    tokens = words.to_arrow().dictionary_encode()
    (lexicon_indices, units), token_ids = (
        lexicon.look_up(tokens.dictionary),
        tokens.indices.to_numpy(),
    )
    row_indices = np.repeat(np.arange(len(texts)), words.counts)
    missing = np.flatnonzero((lexicon_indices < 0)[token_ids])
    n_missing = np.bincount(row_indices[missing], minlength=len(texts))
    log_counts = np.log10(np.append(lexicon.counts, 0)[lexicon_indices] + _HALF)[
        token_ids
    ]
    missing_words = [
        tokens.dictionary.take(token_ids[missing]),
        (missing - words.bounds[row_indices[missing]]).astype(np.int32),
    ]
    fields = {
        "n_tokens": words.counts + 1,
        "n_found": words.counts - n_missing,
        "count_logs": np.bincount(row_indices, log_counts, len(texts)).astype(
            np.float64
        ),
        "classes": [
            part.tobytes()
            for part in np.split(classes[units][token_ids], words.bounds[1:-1])
        ],
        "others": to_list_array(
            lengths_to_offsets(n_missing),
            pa.StructArray.from_arrays(missing_words, ["word", "at"]),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _class_log_probs(
    texts: pa.BinaryArray,
    corrections: pa.ListArray,
    classes: np.ndarray,
    steps: np.ndarray,
) -> np.ndarray:
    """Apply ``corrections`` to texts encoded as class sequences, then sum each text's class log-probability terms."""
    sequence = np.frombuffer(bytearray().join(texts.to_pylist()), classes.dtype)
    lengths = pc.binary_length(texts).to_numpy() // classes.itemsize
    (positions, units), offsets = _unpack_corrections(corrections), lengths_to_offsets(
        lengths
    )
    sequence[
        np.repeat(offsets[:-1], corrections.value_lengths().fill_null(0).to_numpy())
        + positions
    ] = classes[units]
    indices = ngram_indices(
        np.insert(sequence, offsets, BOUNDARY).astype(np.int32), len(steps), steps.ndim
    )
    return np.add.reduceat(steps.ravel()[indices], lengths_to_offsets(lengths + 1)[:-1])

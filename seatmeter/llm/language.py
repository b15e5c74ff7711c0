"""Language identification that combines text and metadata signals into one posterior.

    P(language | evidence) ~ P(text | language) P(declared | language) P(suffix | language) P(language | host)

The text likelihood comes from byte trigrams. The host prior is estimated from the text of the host's other pages, with
hierarchical smoothing from host to domain to top-level domain (TLD) to corpus. The text likelihood dominates for long
texts, while short texts are classified mainly by their source.
"""

import html
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    transform,
    trim,
    try_element_at,
    xxhash64,
    zip_with,
)

from seatmeter.llm.arrays import concat_ranges
from seatmeter.llm.documents import (
    ROW_KEY,
    unwrap_documents,
    utf8,
    without_text,
    wrap_documents,
)
from seatmeter.llm.tasks import (
    Results,
    apply_arrow_function,
    map_batches,
    share,
    stored,
)
from seatmeter.llm.words import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 250

# Country-code TLDs that have one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 17
_PASSAGE_LETTERS = 200
# Lowercase ASCII letters, treat all other ASCII characters as word separators, and leave non-ASCII bytes unchanged.
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
_HOST_LEVELS = ["suffix", "domain", "host"]
# Match a host's last two labels, or three as in example.co.uk. Anchoring at label boundaries keeps matching linear.
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]*+(\.(ac|co|com|edu|gov|net|org)(?=\.\w\w$))?(\.[^.]++)?$"
)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes classifier over hashed byte trigrams.

    Attributes:
        languages: Class labels. The last is ``und``, which has a uniform trigram distribution.
        log_probabilities: Matrix with one row per language and one column per trigram hash bucket.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def read(self, texts: pa.BinaryArray) -> list[tuple[np.ndarray | None, float]]:
        """Score each full text, returning its per-language log-likelihoods (shifted to a maximum of 0) and purity.

        Purity is the fraction of passages assigned to the most frequently predicted language. The log-likelihoods
        are ``None`` for a text without letters.
        """
        buckets, offsets = _trigrams(texts)
        lengths = np.diff(offsets)
        passage_counts = np.maximum(lengths // _PASSAGE_LETTERS, lengths > 0)
        row_ids = np.repeat(np.arange(len(texts)), passage_counts)
        passage_starts = (
            offsets[row_ids]
            + concat_ranges(np.zeros_like(passage_counts), passage_counts)
            * lengths[row_ids]
            // passage_counts[row_ids]
        )
        passage_scores = [
            np.add.reduceat(log_probs[buckets], passage_starts, dtype=np.float64)
            for log_probs in self.log_probabilities
        ]
        text_scores, votes = np.zeros((2, len(texts), len(passage_scores)))
        np.add.at(text_scores, row_ids, np.transpose(passage_scores))
        np.add.at(votes, (row_ids, np.argmax(passage_scores, axis=0)), 1)
        # Each byte appears in three trigrams, so divide by 3 to avoid overcounting.
        log_likelihoods = (text_scores - text_scores.max(axis=1, keepdims=True)) / 3
        return [
            (scores, top_votes / n_passages) if n_passages else (None, 0.0)
            for scores, top_votes, n_passages in zip(
                log_likelihoods, votes.max(axis=1), passage_counts, strict=True
            )
        ]


@dataclass(frozen=True)
class EvidenceWeights:
    """Signal weights and acceptance thresholds for language identification.

    Attributes:
        declared: Fraction of declared language tags that are informative. The rest are treated as defaults that are
            correct only by chance.
        suffix: The equivalent fraction for country-code TLDs.
        smoothing: Weight of the parent level in a host, domain or TLD prior, as a pseudo-count of pages.
        min_confidence: Minimum posterior probability of the top language for a text to be accepted.
        min_purity: Minimum fraction of passages that must agree, since the posterior is confident even for
            mixed-language text.
    """

    declared: float = 0.8
    suffix: float = 0.6
    smoothing: float = 5.0
    min_confidence: float = 0.5
    min_purity: float = 0.65

    def __post_init__(self) -> None:
        if not (0 <= self.declared < 1 and 0 <= self.suffix < 1 and self.smoothing > 0):
            raise ValueError(
                "No evidence may be certain: shares have to be below 1, and the smoothing above 0"
            )


def fit_text_model(
    training_df: DataFrame, examples_per_language: int = 2000
) -> TextModel:
    """Fit a trigram model on about ``examples_per_language`` full texts per ``lang``, sampled by text hash.

    Rows with a null, blank or ``und`` label are ignored. If no rows remain, the model's only label is ``und``.
    """
    labelled = training_df.select(
        _primary_tag(col("lang")).alias("lang"), utf8().alias("text")
    )
    labelled = labelled.filter(~col("lang").isin("", UNDETERMINED))
    label_counts = dict(
        sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"A model takes at most {MAX_LANGUAGES} languages; does lang hold language codes?"
        )
    label_index = (
        array_position(lit(list(label_counts)).cast("array<string>"), col("lang")).cast(
            "int"
        )
        - 1
    )
    label_count = get(lit(list(label_counts.values())).cast("array<long>"), label_index)
    examples = labelled.filter(
        pmod(xxhash64("text"), label_count) < examples_per_language
    )
    partial_counts = map_batches(
        examples.select(label_index.alias("language"), "text"),
        _count_trigrams,
        "cell int, n long",
    )
    sparse_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(label_counts) + 1, 1 << _BUCKET_BITS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    # Witten-Bell smoothing: languages with more distinct trigrams reserve more probability for unseen ones.
    n_distinct = np.maximum(np.count_nonzero(counts, axis=1, keepdims=True), 1)
    probabilities = (counts + n_distinct / counts.shape[1]) / (
        counts.sum(axis=1, keepdims=True) + n_distinct
    )
    return TextModel(
        (*label_counts, UNDETERMINED), np.log(probabilities).astype(np.float32)
    )


def parse_html(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text`` and ``declared`` language (null if absent).

    Scripts, styles, comments, navigation and footers are stripped. Null HTML produces empty text, and invalid numeric
    character references become the Unicode replacement character.
    """
    raw_html = col("html").cast("string")
    language_patterns = (
        r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
    )
    declared = coalesce(
        *(
            nullif(regexp_extract(raw_html, pattern, 1), lit(""))
            for pattern in language_patterns
        )
    )
    markup_pattern = r"(?is)<(script|style|nav|footer|aside)[\s>].*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
    visible_text = coalesce(regexp_replace(raw_html, markup_pattern, " "), lit(""))
    # Truncate numeric references: Python rejects integers with thousands of digits, and eight already exceed Unicode.
    visible_text = regexp_replace(visible_text, r"&#(?=\d{9})0*(\d{1,8})\d*", "&#$1")
    text = apply_arrow_function(
        lambda texts: [html.unescape(text) for text in texts.to_pylist()],
        "string",
        visible_text,
    )
    return pages.withColumns({"text": text, "declared": declared}).drop("html")


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    address: str | None = None,
    declared: str | None = None,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Classify each row, dropping ``text`` and adding ``language``, ``confidence`` and ``accepted``.

    ``address`` names a column of URLs or hostnames, and ``declared`` a column of language tags. Null or unknown tags
    are ignored, and rows without an address are grouped as one host. The ``text_language`` and ``purity`` outputs are
    based on the text alone.

    Text that is null, has no letters or matches no known language is labelled ``und``. Undetermined, low-confidence
    and mixed-language texts are not accepted. Ties go to the language that sorts first.

    Duplicate rows are counted separately, and output columns overwrite existing columns of the same name. Texts are
    never truncated, and empty input returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model)
    text_scores = apply_arrow_function(
        lambda texts: broadcast_model.value.read(texts),
        "likelihoods array<double>, purity double",
        utf8(),
    )
    evidence = docs.select(
        without_text(docs),
        _extract_host(col(address) if address else lit(None)).alias("host"),
        _primary_tag(col(declared) if declared else lit(None)).alias("declared"),
        text_scores.alias("reading"),
    )
    evidence = stored(
        evidence.select("document", "host", "declared", "reading.*"),
        "language_evidence",
    ).withColumns(
        {
            "domain": regexp_extract("host", _DOMAIN_PATTERN, 0),
            "suffix": regexp_extract("host", r"\.([^.]+)$", 1),
            "own_votes": coalesce(
                _softmax(col("likelihoods")),
                array_repeat(lit(0.0), len(model.languages)),
            ),
        }
    )
    languages = lit(list(model.languages))
    language_by_tld = {
        tld: language for language, tlds in COUNTRY_SUFFIXES.items() for tld in tlds
    }
    tld_language = try_element_at(
        map_from_arrays(lit([*language_by_tld]), lit([*language_by_tld.values()])),
        col("suffix"),
    )

    def compute_log_posterior(language: Column, index: Column) -> Column:
        score = col("likelihoods")[index] + log(col("prior")[index])
        for hint, weight in (
            (col("declared"), weights.declared),
            (tld_language, weights.suffix),
        ):
            score += log(
                weight * hint.eqNullSafe(language).cast("int")
                + (1 - weight) / len(model.languages)
            )
        return score

    def get_top_language(scores_col: str) -> Column:
        return coalesce(
            get(
                languages,
                array_position(scores_col, array_max(scores_col)).cast("int") - 1,
            ),
            lit(UNDETERMINED),
        )

    scored = _with_host_prior(evidence, len(model.languages), weights.smoothing)
    scored = scored.withColumn(
        "posterior", _softmax(transform(languages, compute_log_posterior))
    )
    confidence = coalesce(array_max("posterior"), lit(0.0))
    meets_thresholds = (confidence >= weights.min_confidence) & (
        col("purity") >= weights.min_purity
    )
    return unwrap_documents(
        scored,
        language=get_top_language("posterior"),
        confidence=confidence,
        text_language=get_top_language("likelihoods"),
        purity=col("purity"),
        accepted=(get_top_language("posterior") != UNDETERMINED) & meets_thresholds,
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    address: str | None = None,
    declared: str | None = None,
    weights: EvidenceWeights = EvidenceWeights(),
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the documents accepted by :func:`identify_languages` unchanged, restricted to ``languages`` if given."""
    hints = {"address": address, "declared": declared}
    hint_columns = {
        hint: col("document")[name] if name else lit(None)
        for hint, name in hints.items()
    }
    wrapped_docs = wrap_documents(docs).withColumns(
        {hint: coalesce(hint_columns[hint].cast("string"), lit("")) for hint in hints}
    )
    predictions = identify_languages(
        wrapped_docs.select(*ROW_KEY, *hints, "document.text"), model, *hints, weights
    )
    is_target_language = col("language").isin(
        list(model.languages if languages is None else languages)
    )
    rejected = (
        predictions.filter(~(col("accepted") & is_target_language))
        .select(*ROW_KEY, *hints)
        .distinct()
    )
    return unwrap_documents(
        wrapped_docs.join(stored(rejected, "rejected"), [*ROW_KEY, *hints], "anti")
    )


def _with_host_prior(
    evidence: DataFrame, n_languages: int, smoothing: float
) -> DataFrame:
    """Add the ``prior`` column. Each level excludes the pages of its child level to avoid double counting."""

    def sum_votes(votes_col: str) -> Column:
        return array(
            *(
                coalesce(F.sum(col(votes_col)[index]), lit(0.0))
                for index in range(n_languages)
            )
        )

    host_votes = stored(
        evidence.groupBy(*_HOST_LEVELS).agg(sum_votes("own_votes").alias("host_votes")),
        "host_votes",
    )
    corpus_votes = host_votes.agg(sum_votes("host_votes")).first()[0]
    hierarchy_votes = host_votes
    for level in _HOST_LEVELS[:-1]:
        level_votes = host_votes.groupBy(level).agg(
            sum_votes("host_votes").alias(f"{level}_votes")
        )
        hierarchy_votes = hierarchy_votes.join(
            stored(level_votes, f"{level}_votes"), level
        )
    enriched = evidence.join(
        stored(hierarchy_votes.drop(*_HOST_LEVELS[:-1]), "host_levels"), "host"
    )
    enriched = enriched.withColumn("corpus_votes", lit(corpus_votes))
    prior = array_repeat(lit(1 / n_languages), n_languages)
    for level, child_level in pairwise(["corpus", *_HOST_LEVELS, "own"]):
        other_votes = zip_with(
            f"{level}_votes",
            f"{child_level}_votes",
            lambda total, child: greatest(total - child, lit(0.0)),
        )
        prior = _normalize_weights(
            zip_with(
                other_votes,
                prior,
                lambda votes, parent_prior: votes + smoothing * parent_prior,
            )
        )
    return enriched.withColumn("prior", prior)


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            merge=lambda total, value: total + value,
            finish=lambda total: transform(values, lambda value: value / total),
        )

    # Wrap ``weights`` in a single-element array so it is evaluated once, however often it is referenced.
    return transform(array(weights), divide_by_sum)[0]


def _softmax(logits: Column) -> Column:
    """Convert logits to probabilities. To avoid underflow, the largest logit must not be far below zero."""
    return _normalize_weights(transform(logits, lambda value: exp(value)))


def _extract_host(address: Column) -> Column:
    normalized = lower(trim(coalesce(address.cast("string"), lit(""))))
    return btrim(
        regexp_extract(
            normalized, r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        ),
        lit("."),
    )


def _primary_tag(tag: Column) -> Column:
    return regexp_extract(lower(trim(tag.cast("string"))), r"^[^-_]*", 0)


def _trigrams(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter byte, and each text's offset into that array."""
    words = Words(texts.to_pylist(), _LETTERS)
    data = np.append(np.uint8(ord(" ")), words.data).astype(np.uint32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] != ord(" ")]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), words.starts[words.bounds] - words.bounds


def _count_trigrams(examples: pa.RecordBatch) -> Results:
    buckets, offsets = _trigrams(examples["text"])
    label_indices = np.repeat(examples["language"].to_numpy(), np.diff(offsets))
    flat_indices, counts = (
        pa.array(label_indices << _BUCKET_BITS | buckets).value_counts().flatten()
    )
    yield {"cell": flat_indices, "n": counts}

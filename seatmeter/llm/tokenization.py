"""Encode documents to token ids and decode them, using a byte-level BPE file from the ``tokenizers`` library.

Encoding and decoding are both narrow transformations and need no shuffle.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from seatmeter.llm.arrays import lengths_to_offsets, to_list_array
from seatmeter.llm.bpe import BacktrackingEncoder
from seatmeter.llm.documents import unwrap_documents, utf8
from seatmeter.llm.tasks import apply_arrow_function, share

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Default pre-tokenization pattern for byte-level vocabularies that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# Latin letters and common punctuation. These are already NFC-normalized and behave the same in every Unicode version.
_LATIN = "".join(
    map(chr, chain(range(0x130), range(0x131, 0x180), range(0x2010, 0x2028)))
)
# Chunk delimiter: a byte that never occurs in UTF-8, and the surrogate it decodes to.
_MARK_BYTE, _MARK = b"\xff", "\udcff"


def vocabulary_path(name: str = DEFAULT_VOCABULARY, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Tokenizer:
    """BPE tokenizer whose output matches the ``tokenizers`` library. The vocabulary is loaded once, on the driver.

    Special tokens are never inserted, but those present in the text are recognized, and decoding preserves them.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or any(" " in token["content"] for token in added_tokens)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        extra_code_points = count(256)
        alphabet = "".join(
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        )
        self._splitter = _PreTokenizer(config)
        self._encoder = BacktrackingEncoder(
            model["vocab"], merges, alphabet, model.get("end_of_word_suffix") or ""
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        if any(len(self._splitter.words(token)) < 2 for token in self._special_ids):
            raise ValueError(
                f"{path} has an added token that could be an ordinary word"
            )
        fast_path_chars = set(_LATIN) - {token[0] for token in self._special_ids}
        self._unusual = re.compile(f"[^{re.escape(''.join(fast_path_chars))}{_MARK}]")

        # Without a decoder, the library joins the raw vocabulary tokens with spaces.
        self._restores_bytes = decoder == "ByteLevel"
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if self._restores_bytes
                else token.encode()
            )
            for token, token_id in model["vocab"].items()
        } | {token_id: token.encode() for token, token_id in self._special_ids.items()}
        # An Arrow array acts as an offset table: one buffer of token bytes, plus the start offset for each id.
        self._offset_table = pa.array(
            [token_bytes.get(token_id) for token_id in range(max(token_bytes) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode UTF-8 texts to token ids. Each distinct chunk is split once and each distinct word encoded once."""
        return _encode_distinct(*_split_into_chunks(texts), self._encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Null and unknown ids are skipped, and a null list gives an empty string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._offset_table.take(
            pa.array(
                flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._offset_table))
            )
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        null_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        valid_tokens = to_list_array(
            offsets - np.searchsorted(null_indices, offsets), tokens.drop_null()
        )
        if self._restores_bytes:
            return pa.array(
                [
                    text.decode(errors="replace")
                    for text in pc.binary_join(valid_tokens, b"").to_pylist()
                ]
            )
        return pc.binary_join(valid_tokens, b" ").cast(pa.string())

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        words = pa.array(self._words(chunks), pa.string())
        chunk_ends = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        return _encode_distinct(words, np.append(0, chunk_ends), self._encode_words)

    def _words(self, chunks: pa.BinaryArray) -> list[str]:
        """Pre-tokenize chunks, ending each with an empty string. Consecutive fast-path chunks share one regex scan."""
        joined = (
            pc.binary_join(to_list_array([0, len(chunks)], chunks), _MARK_BYTE)[
                0
            ].as_py()
            + _MARK_BYTE
        )
        text = joined.decode(errors="surrogateescape")
        words, cursor = [], 0
        while slow_path_match := self._unusual.search(text, cursor):
            start = text.rfind(_MARK, 0, slow_path_match.start()) + 1
            stop = text.find(_MARK, slow_path_match.start())
            words += self._splitter.latin_words(text[cursor:start])
            for part in self._special.split(text[start:stop]):
                words += (
                    [part] if part in self._special_ids else self._splitter.words(part)
                )
            cursor = stop
        return words + self._splitter.latin_words(text[cursor:])

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        ids, id_offsets = self._encoder.encode(
            np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()],
            pa.list_(pa.int32()),
        )
        special_indices = (
            pc.index_in(words, pa.array(self._special_ids, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        indices = np.where(
            special_indices >= 0,
            special_indices,
            len(special_ids) + np.arange(len(words)),
        )
        return pa.concat_arrays([special_ids, to_list_array(id_offsets, ids)]).take(
            indices
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, overwriting any existing column of that name.

    Null texts produce an empty list, and texts are never truncated. Other columns pass through, including nulls.
    Duplicate rows are each encoded, and empty input returns no rows.
    """
    tokenizer_bc = share(docs.sparkSession, tokenizer)
    return docs.withColumn(
        "ids",
        apply_arrow_function(
            lambda texts: tokenizer_bc.value.encode(texts), "array<int>", utf8()
        ),
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, overwriting any existing column of that name."""
    tokenizer_bc = share(df.sparkSession, tokenizer)
    return df.withColumn(
        "decoded",
        apply_arrow_function(
            lambda ids: tokenizer_bc.value.decode(ids), "string", col("ids")
        ),
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run :func:`encode` then :func:`decode` in a single Python worker, to show the text as a model receives it."""
    tokenizer_bc = share(docs.sparkSession, tokenizer)

    def round_trip(texts: pa.BinaryArray) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer_bc.value.decode(ids)], ["ids", "decoded"]
        )

    tokens = apply_arrow_function(round_trip, "ids array<int>, decoded string", utf8())
    tokenized_df = docs.select(struct("*").alias("document"), tokens.alias("tokens"))
    return unwrap_documents(
        tokenized_df, ids=col("tokens.ids"), decoded=col("tokens.decoded")
    )


class _PreTokenizer:
    """Normalizes text and splits it into words that are encoded independently.

    Results for non-Latin text depend on the Unicode version, so such text falls back to the library's own tables.
    """

    def __init__(self, config: dict) -> None:
        normalizers = _component_steps(config["normalizer"], "normalizers")
        match _component_steps(config["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                pattern = _BYTE_LEVEL_PATTERN
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if " " not in "".join(regex.findall(pattern, "a a 1 1 . . ")):
                normalizers = [step for step in normalizers if step != _COLLAPSE_SPACES]
            case steps:
                raise ValueError(f"Texts cannot be split by {steps}")
        if any(step["type"] not in ("NFC", "Lowercase") for step in normalizers):
            raise ValueError(f"Texts cannot be normalized by {normalizers}")
        self._lowers = {"type": "Lowercase"} in normalizers
        self._latin_word = _compile_latin_pattern(pattern)
        config_without_vocab = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = tokenizers.Tokenizer.from_str(json.dumps(config_without_vocab))

    def latin_words(self, text: str) -> list[str]:
        """Split text containing only ``_LATIN`` characters into words, with an empty string per chunk delimiter."""
        return self._latin_word.findall(text.lower() if self._lowers else text)

    def words(self, text: str) -> list[str]:
        """Normalize arbitrary text and split it into words."""
        normalized = (
            self._library.normalizer.normalize_str(text)
            if self._library.normalizer
            else text
        )
        return [
            normalized[start:stop]
            for _, (start, stop) in self._library.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` for the faster ``re`` module by expanding each character class to its ``_LATIN`` members."""
    character_class = r"\[(?:\\.|[^\]\\])+\]|\\p\{\w+\}|\\[sS]"
    expanded = re.sub(
        character_class,
        lambda match: f"[{re.escape(''.join(regex.findall(match[0], _LATIN)))}]",
        pattern,
    )
    return re.compile(f"{_MARK}|({expanded})")


def _split_into_chunks(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character, which is always a word boundary.

    Also return the index of each text's first chunk. Invalid UTF-8 bytes become replacement characters.
    """
    valid_texts = [
        text if text.isascii() else text.decode(errors="replace").encode()
        for text in texts.to_pylist()
    ]
    data = np.frombuffer(b"".join([*valid_texts, b" "]), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in valid_texts])
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = (data == 0x20) & (np.roll(is_visible, 1) | np.roll(is_visible, -1))
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(),
        len(chunk_offsets) - 1,
        [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


def _encode_distinct(
    parts: pa.Array, offsets: np.ndarray, encode_func: Callable[..., pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct value in ``parts`` once, then concatenate the ids of each group defined by ``offsets``."""
    dict_array = parts.dictionary_encode()
    ids = encode_func(dict_array.dictionary).take(dict_array.indices)
    return to_list_array(ids.offsets.to_numpy()[offsets], ids.values)

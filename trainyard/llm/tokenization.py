"""Tokenize text inside Spark tasks using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trainyard.sources import files
from trainyard.sources.formats import spans

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 32 << 20

# Split pattern used by word-level vocabularies that drop whitespace. Matches never contain a space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin, Greek and Cyrillic letters. They are stable across Unicode versions and never compose with each other.
_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x250), *range(0x390, 0x3CF), *range(0x400, 0x460)]),
    )
)
_WORD_TERMINATORS = ".,;:!?\n"


def _build_byte_mask(*byte_groups: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), [byte for group in byte_groups for byte in group])


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
# UTF-8 continuation bytes of U+00C0 to U+00FF, excluding the multiplication and division signs.
_ENDS_ACCENTED_LETTER = _build_byte_mask(set(range(0x80, 0xC0)) - {0x97, 0xB7})
_IS_VISIBLE = _build_byte_mask(range(0x21, 0x7F))
_FOLLOWS_WORD = _build_byte_mask(_WORD_TERMINATORS.encode())
# UTF-8 leading bytes that can never start a whitespace character.
_STARTS_WORD = _build_byte_mask(
    range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0x100)
)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition, read once and broadcast so that executors do not need the file."""

    definition: Broadcast
    vocabulary_size: int
    by_word: bool
    special_strings_as_text: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, special_strings_as_text: bool = False
    ) -> SharedTokenizer:
        """Load a tokenizer. With ``special_strings_as_text``, special token strings encode as plain text."""
        definition = files.read_bytes(spark, path).decode()
        vocabulary_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        by_word = _supports_per_word_encoding(json.loads(definition))
        return cls(
            spark.sparkContext.broadcast(definition),
            vocabulary_size,
            by_word,
            special_strings_as_text,
        )


class Encoder:
    """Produces the same token ids as the underlying tokenizer, caching them per distinct word.

    Text is split only where the tokenizer is known to split it, and words made of plain letters go
    directly to the tokenizer's model. Unsupported tokenizer configurations encode whole texts instead.
    """

    def __init__(self, shared: SharedTokenizer):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(shared.definition.value)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = shared.special_strings_as_text
        self._model = self._tokenizer.model
        if hasattr(self._model, "_resize_cache"):
            # Disable the internal cache: it outlives the model and would leak 5 MB per task on a worker.
            self._model._resize_cache(0)
        self._by_word = shared.by_word
        self._spelling = (
            _build_model_char_map(self._tokenizer) if shared.by_word else {}
        )
        letters = "".join(map(chr, self._spelling)).replace(" ", "")
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text. Nulls are treated as empty."""
        data, text_offsets = spans.layout(texts.fill_null("").cast(pa.large_binary()))
        word_offsets = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = spans.cut(data, word_offsets).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        ids = encoded.flatten().to_numpy()
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = []
        offsets = [0]
        for word in new_words.to_numpy(zero_copy_only=False):
            ids += self._ask(word.decode(errors="replace"))
            offsets.append(len(ids))
        new_ids = pa.LargeListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _ask(self, word: str) -> list[int]:
        if self._plain_word.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive offsets as little-endian unsigned 32-bit integers."""
    data = np.ascontiguousarray(ids, ID_TYPE).view(np.uint8)
    return spans.cut(data, offsets.astype(np.int64) * ID_TYPE.itemsize).cast(
        pa.binary()
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find split offsets before a word's leading space, between a word and its punctuation, and after a
    single newline. Whitespace runs stay intact because their token ids depend on what follows them.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    candidates = np.flatnonzero(
        (data < ord("A")) & ~is_boundary[:-1] & ~is_boundary[1:]
    )
    before = data[candidates - 1]
    current = data[candidates]
    after = data[candidates + 1]
    is_boundary[candidates[(current == ord(" ")) & _STARTS_WORD[after]]] = True
    follows_letter = _IS_LETTER[before] | (
        (data[candidates - 2] == 0xC3) & _ENDS_ACCENTED_LETTER[before]
    )
    is_boundary[candidates[follows_letter & _FOLLOWS_WORD[current]]] = True
    is_boundary[
        candidates[_IS_VISIBLE[before] & (current == ord("\n")) & _STARTS_WORD[after]]
        + 1
    ] = True
    return np.flatnonzero(is_boundary)


def _build_model_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter, and a word's leading space, to its normalized and pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    char_map = {
        ord(letter): pieces[0]
        for letter in _LETTERS
        if len(pieces := pre_tokenize(letter)) == 1
    }
    return char_map | {ord(" "): pre_tokenize(" a")[0].removesuffix("a")}


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether splitting text with ``_find_word_boundaries`` preserves its token ids."""
    normalizers = _get_component_steps(definition["normalizer"], "normalizers")
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    match _get_component_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            pass
        case [first_step, {"type": "ByteLevel"}] if first_step == word_split:
            supported_normalizers.append(collapse_whitespace)
        case _:
            return False
    return (
        all(step in supported_normalizers for step in normalizers)
        and all(map(_is_atomic_token, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )


def _is_atomic_token(added_token: dict) -> bool:
    """Return whether an added token is never split, never part of a plain word, and context-independent."""
    content = added_token["content"]
    depends_on_context = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return not (
        depends_on_context
        or content.isalpha()
        or set(content) & set(" " + _WORD_TERMINATORS)
    )


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])

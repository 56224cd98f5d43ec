"""Encode batches of texts to token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from punctua.llm.batches import sizes_to_offsets, byte_view, to_binary_array

# Token ids are serialized in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Encoding batch sizes and limits for the per-worker cache of words and their token ids.
ENCODE_BYTES = 4 << 20
_CACHE_MAX_WORDS = 800_000
_CACHE_MAX_BYTES = 24 << 20
_WORDS_PER_CALL = 256

EncodeFn = Callable[[pa.Array], list[np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer definition and its end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int = 0

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, end_id: int = 0
    ) -> "Vocabulary":
        """Read a tokenizer's JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        return max(
            *Tokenizer.from_str(self.definition).get_vocab().values(), self.end_id
        )

    def for_tasks(self, spark: SparkSession) -> EncodeFn:
        """Return an encode function that reuses one ``Encoder`` per Python worker across tasks."""
        # Workers cache broadcast values, so the encoder's word cache persists across tasks.
        state = spark.sparkContext.broadcast({"definition": self.definition})
        end_id = self.end_id

        def encode(texts: pa.Array) -> list[np.ndarray]:
            cache = state.value
            if "encoder" not in cache:
                cache["encoder"] = Encoder(Vocabulary(cache["definition"], end_id))
            return cache["encoder"].encode(texts)

        return encode


class Encoder:
    """Caching encoder that produces the same ids as the tokenizer, without added special tokens.

    A byte-level tokenizer never merges a word with the following space, comma or period. Texts are
    split at those boundaries and only uncached words are tokenized, which is several times faster.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary, memo_words: int = _CACHE_MAX_WORDS):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._token_bytes = _token_bytes(json.loads(vocabulary.definition))
        self._memo_words = memo_words
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))
        self._word_uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids followed by the end id. Null texts are treated as empty."""
        encode = (
            self._encode_whole if self._token_bytes is None else self._encode_by_word
        )
        ids, offsets = encode(*byte_view(texts))
        terminated_ids = np.insert(ids, offsets[1:], self._end_id).astype(
            ID_TYPE, copy=False
        )
        return np.split(terminated_ids, offsets[1:] + np.arange(1, len(offsets)))[:-1]

    def _encode_whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids
            for text in to_binary_array(data, offsets).to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, sizes_to_offsets([len(text_ids) for text_ids in encoded])

    def _encode_by_word(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)

        # Put cached words first so they keep their dictionary indices and new words are appended.
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, splits)]
        ).dictionary_encode()
        self._words, indices = encoded.dictionary, encoded.indices[n_cached:]
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._look_up(self._words[n_cached:])]
        )
        word_counts = np.bincount(indices.to_numpy(), minlength=len(self._words))
        word_counts[:n_cached] += self._word_uses
        self._word_uses = word_counts

        ids = self._word_ids.take(indices)
        self._forget_rare_words()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Tokenize each word, concatenating words into batches where the ids are unaffected."""
        data, offsets = byte_view(words.view(pa.large_string()))
        is_batch_boundary = ~_word_end_mask(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(data, offsets[is_batch_boundary])
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _forget_rare_words(self) -> None:
        while (
            len(self._words) > self._memo_words or self._words.nbytes > _CACHE_MAX_BYTES
        ):
            top_idx = np.argsort(-self._word_uses, kind="stable")[
                : len(self._words) * 2 // 3
            ]
            self._words, self._word_ids = self._words.take(
                top_idx
            ), self._word_ids.take(top_idx)
            self._word_uses = self._word_uses[top_idx]


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of definite word ends over the byte offsets of UTF-8 text, including its end.

    A word ends before a space or line feed that follows non-whitespace, and between an ASCII letter
    and a comma or period. All non-ASCII whitespace starts with byte C2, E1, E2 or E3. Characters
    with those lead bytes never end a word, since skipping a boundary is always safe.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    before, after = padded[2:-1], padded[3:]
    maybe_unicode_space = (padded[1:-2] == 0xC2) | (
        (padded[:-3] >= 0xE1) & (padded[:-3] <= 0xE3)
    )
    is_non_space = (before > ord(" ")) & ~maybe_unicode_space
    is_letter = (before | 0x20) - ord("a") < 26
    at_space = is_non_space & ((after == ord(" ")) | (after == ord("\n")))
    return at_space | (is_letter & ((after == ord(",")) | (after == ord("."))))


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if per-word encoding is unsupported."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added = definition.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            set(token["content"]) & set(" \n,.") or token["rstrip"] for token in added
        )
    )
    if not is_plain_byte_level:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    table = np.zeros(max(lengths) + 1, np.int64)
    table[list(lengths)] = list(lengths.values())
    return table

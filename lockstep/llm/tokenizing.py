"""Tokenize batches of texts, caching token IDs per distinct word when that cannot change the result."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lockstep.llm.arrays import as_lists, lengths_to_offsets, from_lists
from lockstep.llm.texts import TextBatch, slices_by_size

MAX_CACHE_BYTES = 48 * 2**20
ENCODE_CHUNK_SIZE = 2**16
_SPACES, _STOPS = " \n", ".,"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Caching encoder whose IDs match tokenizing whole texts without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._encodes_words_alone = _encodes_words_alone(json.loads(definition))
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        split_points = (
            _find_word_boundaries(texts)
            if self._encodes_words_alone
            else np.unique(texts.bounds)
        )
        segments = TextBatch(texts.data, split_points).as_strings().dictionary_encode()
        ids, bounds = from_lists(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return ids, bounds[np.searchsorted(split_points, texts.bounds)]

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        cache_indices = np.full(len(segments) + 1, -1)
        cache_indices[pc.index_in(self._parts, segments).fill_null(-1).to_numpy()] = (
            np.arange(len(self._parts))
        )
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._parts) + np.arange(len(cache_misses))
        uncached = segments.take(cache_misses)
        encoded = [
            self._tokenize(uncached[chunk])
            for chunk in slices_by_size(uncached, ENCODE_CHUNK_SIZE)
        ]
        ids = pa.concat_arrays([self._ids, *encoded])
        # Frequent words tend to appear early, so the cache needs no eviction policy.
        if self._parts.nbytes + uncached.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._parts, self._ids = pa.concat_arrays([self._parts, uncached]), ids
        return ids.take(cache_indices[:-1])

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                segments.to_pylist(), add_special_tokens=False
            )
        ]
        return as_lists(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(list(map(len, ids))),
        )


class SharedEncoder:
    """Provides one :class:`Encoder` per Python worker, so all of the worker's tasks share its word cache."""

    def __init__(self, spark: SparkSession, definition: str):
        self._of_worker = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Encoder:
        worker_state = self._of_worker.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


def _encodes_words_alone(definition: dict) -> bool:
    """Return whether the tokenizer uses the standard byte-level regex and has no rules that span word boundaries."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    crosses_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(_SPACES + _STOPS)
        for token in definition["added_tokens"]
    )
    is_standard_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        bool(is_standard_byte_level)
        and not definition["normalizer"]
        and not any(crosses_boundary)
    )


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return offsets where the byte-level regex always splits.

    These are text boundaries, a space or newline after a visible character, and a period or comma after a letter.
    """
    data = texts.data
    is_visible = (data > 0x20) & (data < 0x7F)
    # Characters from U+00C0 to U+07FF take two bytes, and none of them is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_space, is_punctuation = (
        (data[1:] == ord(first)) | (data[1:] == ord(second))
        for first, second in (_SPACES, _STOPS)
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_visible[:-1] & is_space | is_letter[:-1] & is_punctuation
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)

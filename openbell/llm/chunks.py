"""Tokenise a batch of documents by splitting it into chunks and encoding each distinct chunk only once."""

import os
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa

from openbell.llm.arrays import to_binary_array, to_list_array, flatten_bytes

CHUNK_BLOCK_BYTES = 3 * 2**20
_MEMORY_BYTES = 8 * 2**20

# Bytes that cannot start a whitespace character in UTF-8.
_STARTS_VISIBLE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_CHUNK_DELIMITERS = " \n.,"


def get_default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_plain_byte_level(description: Mapping) -> bool:
    """Return whether a tokenizer config applies the byte-level regex to unmodified text, making chunking safe."""
    pre_tokenizer = description.get("pre_tokenizer") or {}
    return (
        description.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(_CHUNK_DELIMITERS)
            for token in description["added_tokens"]
        )
    )


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their byte-level pre-tokenisation.

    Boundaries fall before a space and on both sides of a newline, provided a non-whitespace character of the
    same text follows, and between a letter and a period or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces, newlines, periods, commas = (
        np.flatnonzero(data[:-1] == ord(char)) for char in _CHUNK_DELIMITERS
    )
    spaces, newlines = (
        pos[_STARTS_VISIBLE[data[pos + 1]] & ~is_boundary[pos + 1]]
        for pos in (spaces, newlines)
    )
    periods, commas = (pos[_IS_LETTER[data[pos - 1]]] for pos in (periods, commas))
    for pos in (spaces, newlines, newlines + 1, periods, commas):
        is_boundary[pos] = True
    return np.flatnonzero(is_boundary)


def encode_by_chunks(
    texts: pa.Array,
    encode: Callable[[list[str]], pa.Array],
    cache: dict,
    max_cache_bytes: int | None = None,
) -> pa.Array:
    """Return the token ids of each text, calling ``encode`` only on distinct chunks missing from ``cache``.

    ``cache`` starts empty and retains the first chunks seen, which include the frequent ones. When part of a
    broadcast variable, it is shared by all tasks on a Python worker. Losing it only affects performance.
    """
    data, offsets = flatten_bytes(texts)
    boundaries = _find_chunk_boundaries(data, offsets)
    cached, cached_ids = cache.get("known") or (pa.array([], pa.binary()), encode([]))
    chunks = pa.concat_arrays(
        [cached, to_binary_array(data, boundaries)]
    ).dictionary_encode()
    chunk_ids = pa.concat_arrays(
        [
            cached_ids,
            encode(chunks.dictionary[len(cached) :].cast(pa.string()).to_pylist()),
        ]
    )
    if chunks.dictionary.nbytes <= (max_cache_bytes or _MEMORY_BYTES):
        cache["known"] = chunks.dictionary, chunk_ids
    token_ids = chunk_ids.take(chunks.indices[len(cached) :])
    return to_list_array(
        token_ids.values,
        token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )

"""Byte-level BPE encoding and decoding, using batched merge rounds.

The symbols of many words are stored in one flat array. In each round, every word merges its lowest-ranked
pair, with ranks looked up by binary search over the sorted pair keys. No shuffle is needed; only the
vocabulary is broadcast.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.llm.arrays import (
    to_binary_array,
    to_list_array,
    mark_run_starts,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from openbell.llm.chunks import (
    CHUNK_BLOCK_BYTES,
    get_default_tokenizer,
    encode_by_chunks,
    is_plain_byte_level,
)
from openbell.llm.columns import apply_in_blocks, text_or_empty, with_struct_fields

# Code point ranges with letters and digits added after Unicode 16. The tokenizers library treats them as symbols.
_AFTER_UNICODE_16 = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD-\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EEE\U00011B0A\U00011DB0-\U00011DF1"
    r"\U0001246F-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DFFF\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U0003FC3F"
)
_LETTER = rf"[a-zA-Z[\p{{L}}--[{_AFTER_UNICODE_16}]]]"
_DIGIT = rf"[0-9[\p{{N}}--[{_AFTER_UNICODE_16}]]]"
_SYMBOL = rf"[[^\s\p{{L}}\p{{N}}]{_AFTER_UNICODE_16}]"
# Pre-tokenisation pattern of byte-level tokenizers. Merges never cross the resulting word boundaries.
WORD_PATTERN = regex.compile(
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_DIGIT}+| ?{_SYMBOL}+|\s+(?!\S)|\s+"
)

_NO_MERGE = np.iinfo(np.int32).max
_WORD_BATCH_SIZE = 2**14


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model stored as arrays.

    ``pair_ranks`` is aligned with the sorted ``pair_keys``, and ``merged_ids`` is indexed by rank.
    """

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[str, int]
    memory: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a JSON file in the format of the tokenizers library. Executors do not need access to the file."""
        config = json.loads(
            Path(path or get_default_tokenizer()).read_text(encoding="utf-8")
        )
        model = config["model"]
        byte_decoder = _build_byte_decoder()
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or not is_plain_byte_level(config)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model.")

        vocab = model["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in vocab.items()
            if token not in special_ids
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        left, right, merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).T
        keys, ranks = np.unique(_pack_pair_keys(left, right), return_index=True)
        return cls(
            token_bytes=pa.array(
                [
                    bytes_by_id.get(token_id, b"")
                    for token_id in range(max(bytes_by_id) + 1)
                ]
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)],
                np.int32,
            ),
            pair_keys=keys,
            pair_ranks=ranks.astype(np.int32),
            merged_ids=merged.copy(),
            special_ids=special_ids,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return encode_by_chunks(texts, self._encode_chunks, self.memory)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.token_bytes)))
        data, token_offsets = flatten_bytes(self.token_bytes.take(valid_ids))
        byte_strings = to_binary_array(
            data, token_offsets[offsets - offsets[0]]
        ).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        special_pattern = (
            regex.compile(r"(\L<tokens>)", tokens=list(self.special_ids))
            if self.special_ids
            else None
        )
        words, offsets = [], [0]
        for chunk in chunks:
            for i, part in enumerate(
                special_pattern.split(chunk) if special_pattern else [chunk]
            ):
                words += [part] if i % 2 else WORD_PATTERN.findall(part)
            offsets.append(len(words))
        dict_array = pa.array(words, pa.string()).dictionary_encode()
        batch_starts = range(0, len(dict_array.dictionary) + 1, _WORD_BATCH_SIZE)
        bpe_ids = pa.concat_arrays(
            [
                self._merge(dict_array.dictionary.slice(start, _WORD_BATCH_SIZE))
                for start in batch_starts
            ]
        )
        special_indices = pc.index_in(
            dict_array.dictionary, pa.array(list(self.special_ids), pa.string())
        )
        special_token_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], bpe_ids.type
        ).take(special_indices)
        ids = pc.coalesce(special_token_ids, bpe_ids).take(dict_array.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to all words at once. A word leaves the working array when it has no mergeable pair."""
        data, offsets = flatten_bytes(words)
        symbols = self.byte_ids[data]
        word_indices = lengths_to_parent_indices(np.diff(offsets))
        ranks = self._ranks(symbols, word_indices, np.arange(len(symbols)))
        final_symbols = [symbols[:0]]
        final_word_indices = [word_indices[:0]]
        while len(symbols):
            word_starts = np.flatnonzero(mark_run_starts(word_indices))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_indices)),
            )
            is_active = min_ranks != _NO_MERGE
            final_symbols.append(symbols[~is_active])
            final_word_indices.append(word_indices[~is_active])

            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self.merged_ids[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            symbols = symbols[is_active]
            word_indices = word_indices[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks(symbols, word_indices, stale_positions)
        word_indices = np.concatenate(final_word_indices)
        token_ids = np.concatenate(final_symbols)[
            np.argsort(word_indices, kind="stable")
        ]
        return to_list_array(
            token_ids,
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
        )

    def _ranks(
        self, symbols: np.ndarray, word_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``_NO_MERGE`` if it has none."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = _pack_pair_keys(symbols[positions], symbols[next_positions])
        key_indices = np.minimum(
            np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1
        )
        is_mergeable = (
            (self.pair_keys[key_indices] == keys)
            & (word_indices[positions] == word_indices[next_positions])
            & (positions < next_positions)
        )
        return np.where(is_mergeable, self.pair_ranks[key_indices], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of consecutive positions (as in "aaaa")."""
    run_starts = np.maximum.accumulate(
        np.where(mark_run_starts(positions - np.arange(len(positions))), positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _broadcast_vocabulary(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Vocabulary]:
    """Broadcast the vocabulary's fields and return a function that rebuilds it.

    Broadcasting the object itself would require its class to be installed on the executors.
    """
    broadcast_fields = spark.sparkContext.broadcast(vars(vocabulary))
    return lambda: Vocabulary(**broadcast_fields.value)


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a token_ids column that encodes the full text. Null or empty text gives an empty list.

    No special tokens are added, but any that appear literally in the text are encoded as their ids. Rows
    are encoded independently, so duplicate rows and null ids need no special handling. Letters and digits
    are classified according to Unicode 16.
    """
    get_vocabulary = _broadcast_vocabulary(docs_df.sparkSession, vocabulary)
    ids_col = apply_in_blocks(
        lambda texts: get_vocabulary().encode(texts),
        text_or_empty(),
        "array<int>",
        CHUNK_BLOCK_BYTES,
    )
    return docs_df.withColumn("token_ids", ids_col)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a decoded_text column by decoding token_ids, including special tokens.

    A null list gives an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    get_vocabulary = _broadcast_vocabulary(df.sparkSession, vocabulary)
    ids_col = F.coalesce("token_ids", F.array().cast("array<int>"))
    return df.withColumn(
        "decoded_text",
        apply_in_blocks(
            lambda id_lists: get_vocabulary().decode(id_lists), ids_col, "string"
        ),
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single UDF, so each task needs one Python worker instead of two."""
    get_vocabulary = _broadcast_vocabulary(docs_df.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_vocabulary().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_vocabulary().decode(ids)], ["token_ids", "decoded_text"]
        )

    result_schema = "token_ids array<int>, decoded_text string"
    return with_struct_fields(
        docs_df,
        apply_in_blocks(
            encode_and_decode, text_or_empty(), result_schema, CHUNK_BLOCK_BYTES
        ),
    )

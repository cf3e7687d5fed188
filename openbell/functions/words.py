"""Splitting a batch of texts into words inside a task.

Prose repeats itself: millions of space-separated chunks hold only some ten thousand distinct ones.
Arrow splits and numbers the chunks, and lower-casing, Unicode rules and every test of a word then
run once per distinct chunk. This measures several times faster than a regular expression over the
whole text in the JVM, and texts are the bulk of the data.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# What parts words: anything but the letters and numbers of any script, and the underscore.
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}_]+"

_SLICE_BYTES = 16 * 2**20
_REMEMBERED_WORDS = 2**16
_MAX_CACHED_WORD_LENGTH = 32


class WordPredicateCache(dict):
    """A costly test's verdict on each word, kept from batch to batch for a bounded number of short words."""

    def __init__(self, test: Callable[[str], bool]):
        self._test = test

    def __missing__(self, word: str) -> bool:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        verdict = self._test(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = verdict
        return verdict


@dataclass(frozen=True)
class Words:
    """All occurrences of words in some texts, in reading order: which text, and which of ``spellings``."""

    n_texts: int
    spellings: pa.Array
    text_nos: np.ndarray
    word_nos: np.ndarray

    def where(self, test: Callable[[str], bool]) -> "Words":
        """Keep the occurrences of the words that pass a test."""
        passes = np.fromiter(
            map(test, self.spellings.to_numpy(zero_copy_only=False)), bool
        )
        return self._keeping(passes[self.word_nos])

    def in_texts(self, is_wanted: np.ndarray) -> "Words":
        """Keep the occurrences in some of the texts."""
        return self if is_wanted.all() else self._keeping(is_wanted[self.text_nos])

    def _keeping(self, is_kept: np.ndarray) -> "Words":
        kept = np.flatnonzero(is_kept)
        return replace(self, text_nos=self.text_nos[kept], word_nos=self.word_nos[kept])

    def ngrams(self, shortest: int, longest: int) -> Iterator["Words"]:
        """For each length, the runs of words that follow each other within a text, spelled with spaces between."""
        grams = self
        ends = np.arange(len(self.word_nos))
        n_words = len(self.spellings)
        goes_on = np.append(self.text_nos[:-1] == self.text_nos[1:], False)
        for length in range(1, longest + 1):
            if length > 1:
                extended = np.flatnonzero(goes_on[ends])
                ends = ends[extended] + 1
                numbered = (
                    grams.word_nos[extended].astype(np.int64) * n_words
                    + self.word_nos[ends]
                )
                coded = pa.array(numbered).dictionary_encode()
                heads, tails = np.divmod(coded.dictionary.to_numpy(), n_words)
                spellings = pc.binary_join_element_wise(
                    grams.spellings.take(heads), self.spellings.take(tails), " "
                )
                grams = Words(
                    self.n_texts,
                    spellings,
                    self.text_nos[ends],
                    coded.indices.to_numpy(),
                )
            if length >= shortest:
                yield grams

    def offsets(self) -> np.ndarray:
        """Where each text's occurrences start, and where the last one's end."""
        return self.text_nos.searchsorted(np.arange(self.n_texts + 1, dtype=np.int32))

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Each word once per text that holds it, and how often it occurs there."""
        cells, counts = np.unique(
            self.text_nos.astype(np.int64) << 32 | self.word_nos, return_counts=True
        )
        return (
            replace(
                self,
                text_nos=(cells >> 32).astype(np.int32),
                word_nos=cells.astype(np.int32),
            ),
            counts,
        )

    def frequencies(self) -> pa.RecordBatch:
        """For each word that occurs: term, total_count, and doc_count, the number of texts that hold it."""
        totals = np.bincount(self.word_nos, minlength=len(self.spellings))
        holders = np.bincount(
            self.distinct()[0].word_nos, minlength=len(self.spellings)
        )
        return pa.record_batch(
            {"term": self.spellings, "total_count": totals, "doc_count": holders}
        ).filter(totals > 0)


@dataclass(frozen=True)
class WordMeasure:
    """A value per text, computed from its words that pass ``keep``. Where ``only`` is false, a text counts as empty."""

    sql_type: str
    keep: Callable[[str], bool]
    compute: Callable[[Words], pa.Array]
    only: Column | bool = True


def compute_word_measures(
    text: Column | str, measures: Mapping[str, WordMeasure]
) -> Column:
    """A struct of several measures of a text, which is split into words once for all of them."""
    steps = {
        name: (measure.keep, measure.compute) for name, measure in measures.items()
    }

    @F.arrow_udf(
        ", ".join(f"{name} {measure.sql_type}" for name, measure in measures.items())
    )
    def measure_texts(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        results = []
        for words in split_words(texts, bool):
            masks = {
                name: wanted.field(name)[: words.n_texts].to_numpy(zero_copy_only=False)
                for name in steps
            }
            fields = [
                compute(words.in_texts(masks[name]).where(keep))
                for name, (keep, compute) in steps.items()
            ]
            results.append(pa.StructArray.from_arrays(fields, list(steps)))
            wanted = wanted[words.n_texts :]
        return pa.concat_arrays(results)

    flags = F.struct(
        *[
            F.lit(measure.only).eqNullSafe(True).alias(name)
            for name, measure in measures.items()
        ]
    )
    # Marked so that the optimiser does not copy the call into a filter on its result.
    return measure_texts.asNondeterministic()(text, flags)


def split_words(texts: pa.Array, keep: Callable[[str], bool]) -> Iterator[Words]:
    """Find the lower-cased words that pass ``keep``, for consecutive slices of whole texts."""
    texts = texts.fill_null("")
    slice_nos = (
        pc.binary_length(texts).to_numpy().cumsum(dtype=np.int64) // _SLICE_BYTES
    )
    starts = [0, *(np.flatnonzero(np.diff(slice_nos)) + 1)]
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield _split(texts[start:end].cast(pa.string())).where(
            lambda word: word != "" and keep(word)
        )


def _split(texts: pa.Array) -> Words:
    chunks_by_text = pc.ascii_split_whitespace(texts)
    chunks = chunks_by_text.flatten().dictionary_encode()
    raw = chunks.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    lowered = pa.array(
        [chunk.decode(errors="replace").lower() for chunk in raw], pa.string()
    )
    words_by_chunk = pc.split_pattern_regex(lowered, WORD_SEPARATOR_PATTERN)
    words = words_by_chunk.flatten().dictionary_encode()
    in_order = pa.ListArray.from_arrays(words_by_chunk.offsets, words.indices).take(
        chunks.indices
    )
    lengths = np.diff(in_order.offsets.take(chunks_by_text.offsets).to_numpy())
    text_nos = np.arange(len(texts), dtype=np.int32).repeat(lengths)
    return Words(len(texts), words.dictionary, text_nos, in_order.flatten().to_numpy())

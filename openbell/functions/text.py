"""Token and sentence counts, readability and section extraction. All functions operate on the full text."""

import re
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from openbell.functions.strings import WHITESPACE, map_texts
from openbell.functions.words import (
    WordMeasure,
    WordPredicateCache,
    Words,
    compute_word_measures,
)

_SENTENCE_PATTERN = r"(?U)[^.!?\s][^.!?]*+"
# Suffixes excluded from the syllable count because they do not make a word harder to read.
_INFLECTION_PATTERN = re.compile(r"(?:ing|ed|es|ly)$")
_VOWEL_GROUP_PATTERN = re.compile("[aeiouy]+")


def is_token(word: str) -> bool:
    """Check whether a word counts towards tone and readability metrics. Purely numeric words are excluded."""
    return not word.isdecimal()


def is_complex(token: str) -> bool:
    """Check whether a token has three or more syllables, excluding inflectional suffixes and a silent final e."""
    stem = _INFLECTION_PATTERN.sub("", token)
    return len(_VOWEL_GROUP_PATTERN.findall(stem)) - stem.endswith("e") >= 3


def build_token_measure(token_filter: Callable[[str], bool]) -> WordMeasure:
    """Build a measure returning n_words, n_complex and listed (tokens matching ``token_filter``, in document order)."""
    filter_cache = WordPredicateCache(token_filter)
    complexity_cache = WordPredicateCache(is_complex)

    def compute_profile(tokens: Words) -> pa.Array:
        matched = tokens.where(filter_cache.__getitem__)
        fields = {
            "n_words": np.diff(tokens.offsets()),
            "n_complex": np.diff(tokens.where(complexity_cache.__getitem__).offsets()),
            "listed": pa.ListArray.from_arrays(
                matched.offsets(), matched.spellings.take(matched.word_nos)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return WordMeasure(
        "struct<n_words: bigint, n_complex: bigint, listed: array<string>>",
        is_token,
        compute_profile,
    )


def compute_token_profile(
    text: Column | str, token_filter: Callable[[str], bool] = lambda _: False
) -> Column:
    """Compute the struct defined by ``build_token_measure`` for a text column."""
    return compute_word_measures(text, {"profile": build_token_measure(token_filter)})[
        "profile"
    ]


def sentence_count(text: Column | str) -> Column:
    """Count the non-blank segments delimited by ``.``, ``!`` or ``?``."""
    return F.regexp_count(text, F.lit(_SENTENCE_PATTERN)).cast("bigint")


def gunning_fog(n_words: Column, n_sentences: Column, n_complex: Column) -> Column:
    """Compute the Gunning Fog index, roughly the years of schooling needed to read a text. Null if it has no words."""
    return F.round(
        0.4
        * (F.try_divide(n_words, n_sentences) + F.try_divide(100 * n_complex, n_words)),
        4,
    )


def _make_section_extractor(
    heading_pattern: str, end_pattern: str, min_offset: int, min_chars: int
) -> Callable[[str], str]:
    heading_regex = re.compile(heading_pattern, re.IGNORECASE)
    end_regex = re.compile(end_pattern, re.IGNORECASE)

    def extract(body: str) -> str:
        heading_match = None
        for heading_match in heading_regex.finditer(body):
            if heading_match.start() > min_offset:
                break
        if heading_match is None:
            return ""
        end_match = end_regex.search(body, heading_match.end() + min_chars)
        return body[
            heading_match.end() : end_match.start() if end_match else None
        ].strip(WHITESPACE)

    return extract


def extract_sections(
    text: Column | str,
    section_patterns: Mapping[str, tuple[str, str]],
    min_offset: int,
    min_chars: int,
) -> Column:
    """Extract a struct with one field per named (heading, end) pattern pair in one UDF. See ``extract_section``."""
    extractors = {
        name: _make_section_extractor(*patterns, min_offset, min_chars)
        for name, patterns in section_patterns.items()
    }

    @F.arrow_udf(", ".join(f"{name} string" for name in extractors))
    def extract_sections_udf(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [map_texts(extract, texts) for extract in extractors.values()],
            list(extractors),
        )

    return extract_sections_udf(text)


def extract_section(
    text: Column | str,
    heading_pattern: str,
    end_pattern: str,
    min_offset: int,
    min_chars: int,
) -> Column:
    """Extract the trimmed text under a heading, ignoring case. Return an empty string if the heading is not found.

    Uses the first heading that starts after ``min_offset``, falling back to the last one. The section ends
    at the first ``end_pattern`` match at least ``min_chars`` later. This runs in a UDF because Spark's regex
    functions can neither start at an offset nor stop at a match, so they would scan each text six times.
    """
    return extract_sections(
        text, {"section": (heading_pattern, end_pattern)}, min_offset, min_chars
    )["section"]

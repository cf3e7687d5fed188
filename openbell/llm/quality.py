"""Line-level quality filtering: drop lines that violate a rule, then reject documents that lose too much text.

Each document is evaluated independently in the task that reads it. There is no shuffle, and duplicates
of a document cannot cause each other to be flagged as boilerplate.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.llm.columns import (
    WORD_PATTERN,
    apply_in_blocks,
    packed,
    get_unused_column_name,
    text_or_empty,
    unpacked,
    with_struct_fields,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5
MAX_LOSS = 0.3

SYMBOLS = "#*$%&|<>"
# Matches a sentence ending anywhere in the line, since a valid line may end with a link, a number or a name.
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？؟।]"""
# Separators between menu or breadcrumb items.
MENU_SEPARATOR = r"[|•·›]| [>/] "
# Lines containing only a navigation label, with no surrounding letters or digits in any script.
NAVIGATION_LINE = (
    r"(?i)^[^\p{L}\p{N}_]*(home|menu|search|log ?in|sign (in|up)|(next|previous)( page)?|back to top|read more"
    r"|skip to (main )?content|share( this| on \w+)?)[^\p{L}\p{N}_]*$"
)
# Common phrases in website boilerplate notices.
BOILERPLATE_PHRASE = (
    r"(?i)all rights reserved|cookie policy|uses? cookies|privacy policy|terms of (use|service)"
    r"|enable javascript|subscribe to our newsletter|lorem ipsum"
)

_WORD_COUNT_FIELDS = ["n_words", "word_chars", "n_repeat_words"]


def _has_dense_matches(line: Column, pattern: str, least: int, one_in: int) -> Column:
    """Check that the pattern matches at least ``least`` times and at least once per ``one_in`` characters."""
    return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
        F.length(line) / one_in, F.lit(least)
    )


def is_navigation(line: Column) -> Column:
    """Flag lines made of short items between menu separators, or of a single navigation label."""
    return _has_dense_matches(line, MENU_SEPARATOR, least=2, one_in=30) | line.rlike(
        NAVIGATION_LINE
    )


def is_boilerplate(line: Column) -> Column:
    """Flag short lines with a boilerplate phrase. Long lines are exempt, as a real paragraph may discuss cookies."""
    return (F.length(line) <= 160) & line.rlike(BOILERPLATE_PHRASE)


def is_badly_punctuated(line: Column) -> Column:
    """Flag lines with no sentence ending, or with a high density of symbols and exclamation marks."""
    return ~line.rlike(SENTENCE_END) | _has_dense_matches(
        line, f"[{SYMBOLS}!]", least=4, one_in=10
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def _compute_word_counts(texts: pa.Array) -> pa.Array:
    word_lists = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(word_lists.values).to_numpy()
    doc_indices, lengths = (
        pc.list_parent_indices(word_lists).to_numpy()[lengths > 0],
        lengths[lengths > 0],
    )
    word_ids = (
        word_lists.values.filter(pc.not_equal(word_lists.values, ""))
        .dictionary_encode()
        .indices.to_numpy()
    )

    # Refine the n-gram ids one word at a time, dropping n-grams whose prefix is unique within their document.
    last_offset = REPEAT_WINDOW_WORDS - 1
    starts = np.flatnonzero(doc_indices[:-last_offset] == doc_indices[last_offset:])
    ngram_ids = doc_indices[starts]
    for offset in range(REPEAT_WINDOW_WORDS):
        ngram_ids = (
            pa.array(ngram_ids.astype(np.int64) << 32 | word_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated[starts + offset] = True
    counts = [
        np.bincount(doc_indices, weights, len(texts)).astype(np.int64)
        for weights in (None, lengths, is_repeated)
    ]
    return pa.StructArray.from_arrays(counts, _WORD_COUNT_FIELDS)


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_loss: float = MAX_LOSS,
) -> DataFrame:
    """Add quality metrics, the cleaned text and a pass/fail flag to each document.

    - n_words: word count; word_chars: code points in those words; n_symbols: characters in ``SYMBOLS``;
      n_dup_lines: non-blank lines that duplicate an earlier line; n_repeat_words: words covered by
      5-grams that occur more than once.
    - base_failed: the document has fewer than 10 words, or more than 20% of them are in repeated 5-grams.
    - broken_rules: the first rule violated by each removed line. Blank lines never violate a rule.
    - clean_text: the remaining lines, unchanged; lost_share: the fraction of characters removed.
    - kept: base_failed is false and lost_share is at most ``max_loss``.

    Null or empty text gets counts of 0 and is rejected. Duplicate rows get the same result.
    """

    def evaluate_line(line: Column) -> Column:
        violated_rule = F.coalesce(
            *[F.when(rule(line), name) for name, rule in rules.items()],
            F.lit(None).cast("string"),
        )
        return F.struct(
            line.alias("line"),
            F.when(line.rlike(WORD_PATTERN), violated_rule).alias("broken"),
        )

    lines_col_name = get_unused_column_name(docs, "lines")
    text = text_or_empty()
    lines = F.col(lines_col_name)
    non_blank_lines = F.filter(lines["line"], lambda line: line.rlike(WORD_PATTERN))
    cleaned = docs.withColumn(
        lines_col_name, F.transform(F.split(text, "\n"), evaluate_line)
    ).withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("bigint"),
            "n_dup_lines": (
                F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
            ).cast("bigint"),
            "broken_rules": F.array_compact(lines["broken"]),
            "clean_text": F.array_join(
                F.filter(lines, lambda entry: entry["broken"].isNull())["line"], "\n"
            ),
        }
    )
    counts = apply_in_blocks(
        _compute_word_counts,
        text,
        ", ".join(f"{field} bigint" for field in _WORD_COUNT_FIELDS),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        with_struct_fields(cleaned.drop(lines_col_name), counts)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn(
            "lost_share",
            F.coalesce(
                1 - F.try_divide(F.length("clean_text"), F.length(text)), F.lit(0.0)
            ),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_loss))
    )


def clean(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_loss: float = MAX_LOSS,
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with their original columns and text cleaned."""
    return unpacked(
        assess_quality(packed(docs, "text"), rules, max_loss).where("kept"),
        text=F.col("clean_text"),
    )

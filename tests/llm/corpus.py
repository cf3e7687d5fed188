"""Small synthetic corpora for the tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

_SYLLABLES = "ba che di fo gu han il jo ke lu mer no pi ras te ul vé wö".split()

# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = """row key draw bucket task position pattern size words label fingerprint hashes start end path value
found features probability count lines bounds _key _lines _record _position _place _hash""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate deterministic multi-line text made of sentences of synthetic words."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + (".\n" if i % 20 == 19 else ". " if i % 7 == 6 else " ")
        for i, word in enumerate(words)
    )


# (doc_id, text, source) rows covering nulls, unusual whitespace, a very long text, ties and duplicates.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\r\n\v\f", "b"),
    (5, "One", "b"),
    (6, "Two joined WORDS", "b"),
    (7, "Ünï 📈 \0 it's <|endoftext|>  x \n\n 12.5%", "é"),
    (8, generate_text(8, 60_000), "a"),
    (9, generate_text(1), None),
    (9, generate_text(1), None),
    (-5, generate_text(2), "a"),
    (2**62, generate_text(2), "b"),
    (None, generate_text(3), "a"),
    (None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "xx", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return table(
        spark,
        "doc_id bigint; text string; lang string; source string; n_chars bigint",
        full_rows,
    )


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns with conflict-prone names, which every operator must pass through unchanged."""
    return docs_df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_COLUMNS, "dotted.name"]}
    )


def assert_clashing_columns_unchanged(rows: Iterable[dict]) -> None:
    assert all(
        row[name] == "mine"
        for row in rows
        for name in [*CLASHING_COLUMNS, "dotted.name"]
    )


def sort_null_safe(rows: Iterable) -> list:
    """Sort rows that may contain nulls."""
    return sorted(map(tuple, rows), key=repr)

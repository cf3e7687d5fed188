"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.llm.arrays import iter_block_slices

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BLOCK_SIZE = 2**20
# Added to each row's length when sizing blocks, so that a block of empty rows is also bounded.
_ROW_OVERHEAD = 64


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text with invalid UTF-8 replaced, or an empty string if it is null."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words, or 0 for null text."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def refresh_n_chars(docs_df: DataFrame) -> DataFrame:
    """Recompute n_chars after the text has changed. Null text gives a null n_chars."""
    return docs_df.withColumn("n_chars", F.length("text").cast("bigint"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once for ``func``. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), func)[0]


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each sorted (start, end) span of a string or binary column with ``replacement``, returning a string."""

    def extract_kept_segments(value: Column) -> Column:
        starts = F.concat(F.lit([0]), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(value)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: value.substr(start + 1, end - start).cast("string"),
        )

    return F.array_join(evaluate_once(text, extract_kept_segments), replacement)


def row_key(*content_cols: Column | str) -> Column:
    """Build a non-null join key that distinguishes rows with the same doc_id but different content."""
    return F.struct(F.col("doc_id"), F.xxhash64(*content_cols).alias("contents"))


def get_unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once and add each of its fields as a column."""
    name = get_unused_column_name(rows, "record")
    rows = rows.withColumn(name, struct_col)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def apply_in_blocks(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    block_size: int = BLOCK_SIZE,
) -> Column:
    """Apply an Arrow function to non-null texts or lists, about ``block_size`` bytes or elements at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for block_slice in iter_block_slices(
                lengths.to_numpy() + _ROW_OVERHEAD, block_size
            ):
                yield func(batch[block_slice])
        # Spark reuses the Python worker for later tasks, which may need far less memory.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic. Marking it otherwise stops Spark from re-evaluating it for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


def packed(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and select ``extra_cols`` alongside it."""
    return rows.select(F.struct("*").alias("row"), *extra_cols)


def unpacked(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``packed``, adding or overwriting those in ``result_cols``."""
    row = F.col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")

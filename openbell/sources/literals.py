"""Small DataFrames built from Python values, such as report labels, hyperparameters and fitted values."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from openbell.sources.schemas import Schema, to_ddl

MAX_LIST_ROWS = 200_000


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Missing mapping keys become null.

    Converting through Arrow embeds the rows in the query plan, so reading them does not start a Python worker.
    """
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def fill_missing_labels(
    rows: DataFrame,
    label_column: str,
    labels: Iterable[str],
    counts: Sequence[str] = (),
) -> DataFrame:
    """Ensure every label has a row. Labels without data get 0 in the ``counts`` columns and null elsewhere."""
    labels_df = literal_table(
        rows.sparkSession, [(label,) for label in labels], {label_column: "string"}
    )
    joined_df = labels_df.join(rows, label_column, "left")
    return joined_df.fillna(0, list(counts)) if counts else joined_df


def collect_small_table(rows: DataFrame, description: str) -> list[Row]:
    """Collect a lookup table to the driver so it can be sent to tasks. Raises ValueError above ``MAX_LIST_ROWS`` rows."""
    collected_rows = rows.take(MAX_LIST_ROWS + 1)
    if len(collected_rows) > MAX_LIST_ROWS:
        raise ValueError(
            f"There are over {MAX_LIST_ROWS:,} {description}, which is too many to send to every task."
        )
    return collected_rows

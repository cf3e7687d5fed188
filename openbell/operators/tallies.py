"""Counts that are taken while rows pass through a plan, and so cost no scan of their own."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class Tally:
    """The number of rows, and of those that meet each of some named conditions.

    ``watch`` one frame, run one action that reads it whole and once, such as a write, and then ask for the
    counts. Taken in the stage that writes, they are exact. Ahead of a shuffle, a task that is repeated after the
    loss of its executor counts again.
    """

    def __init__(self, conditions: Mapping[str, Column] | None = None):
        self._conditions = dict(conditions or {})
        self._observation = Observation()

    @classmethod
    def of_values(cls, column: str, values: Iterable[str]) -> "Tally":
        """Count the rows with each of some values."""
        return cls({value: F.col(column) == value for value in values})

    def watch(self, rows: DataFrame) -> DataFrame:
        """The same rows, counted when they are first computed."""
        counts = [F.count("*"), *map(F.count_if, self._conditions.values())]
        return rows.observe(
            self._observation,
            *[count.alias(f"count_{no}") for no, count in enumerate(counts)],
        )

    @property
    def n_rows(self) -> int:
        """The number of all rows."""
        return self._observation.get.get("count_0", 0)

    @property
    def counts(self) -> dict[str, int]:
        """The count for each condition."""
        observed = self._observation.get
        return {
            name: observed.get(f"count_{no}", 0)
            for no, name in enumerate(self._conditions, start=1)
        }

    def __str__(self) -> str:
        return ", ".join(f"{name} {count:,}" for name, count in self.counts.items())

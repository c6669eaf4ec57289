"""Rows that no other row beats on several numbers at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unbeaten(values: np.ndarray) -> np.ndarray:
    """The distinct rows of `values` that no other row reaches in every column."""
    # In descending order a row can only be beaten by one before it.
    rest = np.unique(values, axis=0)[::-1]
    place = 0
    while place < len(rest):
        open_rows = (rest > rest[place]).any(axis=1)
        open_rows[: place + 1] = True
        rest = rest[open_rows]
        place += 1
    return rest


def skyline(df: DataFrame, high: list[str], low: str) -> DataFrame:
    """The distinct combinations of the columns `high` and `low` that no other one beats: at
    least as great in every `high` column, at most as great in `low`, and different.

    The columns must be numbers that a double holds exactly, without NULL or NaN. Each task keeps
    only its own unbeaten rows while it reads; one last task compares what the tasks have left, in
    memory that grows with the unbeaten rows, not with the input.
    """
    numbers = [*high, low]
    best = df.groupBy(*high).agg(F.min(low).alias(low)).select(*[F.col(c).cast("double") for c in numbers])
    sign = np.array([1.0] * len(high) + [-1.0])

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = np.empty((0, len(numbers)))
        for batch in batches:
            kept = _unbeaten(np.concatenate([kept, batch.to_numpy() * sign]))
        yield pd.DataFrame(kept * sign, columns=numbers)

    return best.mapInPandas(keep, best.schema).repartition(1).mapInPandas(keep, best.schema)

"""Tables of vectors: which rows can be used, and their NumPy form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, key: str, vector: str, *others: str) -> tuple[DataFrame, int]:
    """(key, vector, others...) of the rows whose vector is complete, and the vectors' length.

    A vector is complete if it is not null and all its components are finite
    numbers. Vectors of another length than most complete ones are left out as well.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where((F.size(vector) > 0) & finite).select(
        F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"), *others)
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    return rows.where(F.size("vector") == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)

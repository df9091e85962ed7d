"""Vectors as whole numbers, so that sums and scores are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored

#: Largest size of a component; sums of squares and of billions of rows stay within 64 bits.
LARGEST = 1 << 20


def complete(vector: str) -> Column:
    """Whether a vector is present and holds neither nulls nor non-finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def numbered_vectors(embeddings: DataFrame) -> DataFrame:
    """The rows with a complete vector, stored with a number for each in ``row``.

    The numbers tell repeated rows apart and stay the same for all later steps.
    """
    kept = embeddings.withColumn("embedding", F.col("embedding").cast("array<double>")).where(complete("embedding"))
    return stored(kept.withColumn("row", F.monotonically_increasing_id()), "vectors")


def whole_numbers(vectors: pa.Array | pa.ChunkedArray, length: int, scale: int) -> np.ndarray:
    """One row per vector of ``length`` components, each ``floor(scale * x)``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype("f8")).reshape(-1, length)
    if values.size and np.abs(values).max() > LARGEST:
        raise OverflowError(f"vectors may hold numbers up to {LARGEST // scale} in size")
    return values.astype("i8")

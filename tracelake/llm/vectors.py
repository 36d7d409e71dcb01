"""Small helpers shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector with components, none of them null, NaN or infinite; never null."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & good, F.lit(False))


def on_grid(vector: Column, steps: int, offset: int = 0) -> Column:
    """Each component c as the whole number floor(steps * c) + offset, so that sums over rows are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long"))


def matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """An Arrow column of equally long lists without nulls as one row of a NumPy matrix each."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = [c.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims) for c in chunks if len(c)]
    return np.concatenate(parts) if parts else np.empty((0, dims))

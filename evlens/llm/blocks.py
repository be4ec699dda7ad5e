"""Blocks of rows that are neighbours in the order of an id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048


def block_bounds(df: DataFrame, key: str, rows: int = BLOCK_ROWS) -> list[float]:
    """Ids that cut `df` into blocks of about `rows` rows each. One number per block reaches the driver."""
    blocks = -(-df.count() // rows)
    if blocks < 2:
        return []
    wanted = [i / blocks for i in range(1, blocks)]
    return sorted(set(df.approxQuantile(key, wanted, 0.1 / blocks)))


def block_of(key: str, bounds: list[float]) -> Column:
    """Number of the row's block, growing with the id. Equal ids share a block; a null id is in the first."""

    @F.arrow_udf("int")
    def find(ids: pa.Array) -> pa.Array:
        values = ids.cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, values, "right").astype(np.int32))

    return find(F.col(key))

"""Dealing rows to ranges of ids that hold about as many rows each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_function(rows: DataFrame, ranges: int, id_col: str = "id"):
    """A column function from an id to the number of its range, 0 to about ``ranges``, in ascending order.

    The borders come from one pass over the id column alone, so nothing else of
    ``rows`` is computed for them.
    """
    shares = [i / ranges for i in range(1, ranges)]
    borders = rows.select(F.percentile_approx(id_col, shares, 50 * ranges)).first()[0] if shares else None
    edges = np.unique(np.array(borders or [], np.int64))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return range_of


def usual_ranges(rows: DataFrame) -> int:
    """Four ranges for each shuffle partition, so that uneven ones even out."""
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

"""Documents dealt into ranges of their ids, a few for each shuffle partition at most."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_of_ids(docs: DataFrame, id_column: str, ranges: int) -> Column:
    """Number of the range of each id, rising with it; ranges hold about as many documents each."""
    shares = [k / ranges for k in range(1, ranges)]
    bounds = np.array(sorted(set(docs.agg(F.percentile_approx(id_column, shares or [0.5], 10 * ranges)).first()[0] or [])), dtype=np.int64)

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(dtype=np.int64)).astype(np.int32))

    return place(id_column)

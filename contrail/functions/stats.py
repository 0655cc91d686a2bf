"""Statistical helpers that Spark SQL lacks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_erfc = np.vectorize(math.erfc, otypes=[float])


@F.pandas_udf(DoubleType())
def _std_normal_cdf(z: pd.Series) -> pd.Series:
    values = z.to_numpy(dtype=float, na_value=np.nan)
    return pd.Series(0.5 * _erfc(-values / math.sqrt(2.0)))


def normal_cdf(z: Column | str) -> Column:
    """Standard normal distribution function, to double precision (Arrow-batched)."""
    col = F.col(z) if isinstance(z, str) else z
    return _std_normal_cdf(col)

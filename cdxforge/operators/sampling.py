"""Reproducible Bernoulli sampling by hash.

A row is kept when a 64-bit hash of its content and the seed, reduced to
``[0, 2**40)``, falls below ``fraction`` of that range.  Unlike
``DataFrame.sample`` the choice does not depend on partitioning or row
order, so the same seed and rows always give the same sample, even after a
shuffle upstream.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 40


def hash_sample(df: DataFrame, column: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    h = F.pmod(F.xxhash64(F.lit(int(seed)), F.col(column)), F.lit(_RANGE))
    return df.where(h < F.lit(int(fraction * _RANGE)))

"""Deterministic random draws derived by hashing a row's key.

Unlike `rand()`, they don't depend on row order or file layout, so a task retried after
executor loss samples the same rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_DOUBLE_BITS = 53


def seeded_uniform(key: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts or seeds give independent draws."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)

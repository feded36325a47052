"""Deterministic pseudo-random numbers hashed from row values, stable across task retries and file layouts."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def hash_to_uniform(salt: str, *key_columns: str | Column) -> Column:
    """Hash ``key_columns`` to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(salt), *key_columns), 11) / float(1 << 53)

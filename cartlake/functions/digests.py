"""Row hashing for comparing wide rows without shuffling or storing them."""

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64


def hash_columns(*columns: str) -> Column:
    """Return a deterministic 64-bit hash of the columns. Two distinct rows collide with probability 1 in 2 ** 64."""
    # Spark's hash skips nulls, so hash each column separately first to preserve null positions.
    return xxhash64(*map(xxhash64, columns))

"""Compact seeds for the initial user vectors in explicit-feedback training.

An initial vector is derived from a hash of the user id and the user's maximum rating. Only those values are shuffled to
the blocks that need the vector, regardless of the number of factors.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, shiftrightunsigned, xxhash64

_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_5 = 0x27D4EB2F165667C5


def build_user_seeds(ratings: DataFrame, seed: int) -> DataFrame:
    """Return (user_id, factors), where `factors` holds the hash's high and low 32 bits and the max absolute rating."""
    user_hash = xxhash64("user_id", lit(seed))
    seed_cols = (
        shiftrightunsigned(user_hash, 32),
        user_hash.bitwiseAND(2**32 - 1),
        F.max(F.abs("rating")),
    )
    return ratings.groupBy("user_id").agg(
        array(*(col.cast("double") for col in seed_cols)).alias("factors")
    )


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of 32-bit `values` with 64-bit `seeds`."""
    state = (seeds + (_PRIME_5 + 4)) ^ (values * _PRIME_1)
    state = ((state << 23) | (state >> 41)) * _PRIME_2 + _PRIME_3
    state = (state ^ (state >> 33)) * _PRIME_2
    state = (state ^ (state >> 29)) * _PRIME_3
    return (state ^ (state >> 32)).view(np.int64)


def grown(seeds: np.ndarray, size: int) -> np.ndarray:
    """Expand the seeds from `build_user_seeds` into factor vectors of length `size`."""
    high_bits, low_bits, max_rating = seeds.reshape(-1, 3).T[:, :, None]
    draws = _xxhash64(
        np.arange(size, dtype=np.uint64),
        (high_bits.astype(np.uint64) << 32) | low_bits.astype(np.uint64),
    )
    return np.abs(draws / 2.0**63) * np.sqrt(max_rating / size)

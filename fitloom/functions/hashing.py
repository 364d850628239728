"""Deterministic randomness from a seed and row id, independent of partitioning and task retries."""

from __future__ import annotations

import hashlib

import numpy as np
from pandas.util import hash_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.values import ColumnLike, as_column

# The maximum number of hex digits that a double can represent exactly.
_FRACTION_HEX_DIGITS = 13


def row_digest(row_id: ColumnLike, seed: int) -> Column:
    """Return the MD5 hex digest of ``"<seed>:<id>"``, a reproducible random sort key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), as_column(row_id).cast("string")))


def name_digest(name: str, seed: int) -> str:
    """Compute the same digest as ``row_digest`` for a Python string, such as a column name."""
    return hashlib.md5(f"{seed}:{name}".encode(), usedforsecurity=False).hexdigest()


def digest_to_fraction(digest: ColumnLike) -> Column:
    """Convert a hex digest to a number in ``[0, 1)``, preserving sort order."""
    return F.conv(F.substring(digest, 1, _FRACTION_HEX_DIGITS), 16, 10).cast(
        "long"
    ) / float(16**_FRACTION_HEX_DIGITS)


def max_digest_for_fraction(fraction: float) -> str:
    """Return the largest digest that ``digest_to_fraction`` maps to ``fraction``."""
    return f"{int(fraction * 16**_FRACTION_HEX_DIGITS):0{_FRACTION_HEX_DIGITS}x}".ljust(
        32, "f"
    )


def uniform(*keys: ColumnLike, seed: int) -> Column:
    """Hash ``keys`` and ``seed`` to a uniformly distributed number in ``[0, 1)``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def uniform_per_id(ids: np.ndarray, *seeds: int) -> np.ndarray:
    """Hash ids to the open interval ``(0, 1)``; a NumPy analogue of ``uniform`` for task code."""
    hashes = hash_array(ids)
    for seed in seeds:
        hashes = hash_array(hashes + np.uint64(seed))
    return ((hashes >> np.uint64(12)) + 0.5) / 2**52

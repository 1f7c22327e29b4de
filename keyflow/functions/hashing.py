"""Java-compatible string hashing.

Membership buckets must match the ones a JVM producer computes with
``String.hashCode``: ``h = 31 * h + u`` over the UTF-16 code units of the
string, wrapping at 32 bits.  Spark's own ``hash``/``xxhash64`` are different
functions.  Two equal implementations are offered:

* :func:`java_string_hash` - a pure SQL expression (higher-order ``aggregate``
  over the code units), usable anywhere a Column is, including SQL text.
* :func:`java_string_hash_batched` - an Arrow-batched pandas UDF that hashes a
  whole batch with numpy (a polynomial in 31 per string); about four times
  faster per row, so it is the default for bulk tagging.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Ship this module's code with the functions Spark sends to Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31
_MASK = np.uint64(0xFFFFFFFF)


def java_string_hash(key: Column) -> Column:
    """Signed 32-bit ``String.hashCode`` of ``key`` as a SQL expression (null stays null).

    ANSI mode forbids silent overflow, so the fold keeps the running value in
    ``[0, 2^32)`` with ``pmod`` and only re-signs at the end.
    """
    units = F.regexp_extract_all(F.hex(F.encode(key, "UTF-16BE")), F.lit(".{4}"), 0)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)),
    )
    return F.when(folded >= _TWO_31, folded - _TWO_32).otherwise(folded).cast("int")


def _hash_strings(strings: np.ndarray) -> np.ndarray:
    """``String.hashCode`` of each (non-null) string, as int64.

    All strings are encoded to UTF-16 units in one buffer; unit ``i`` of a
    string of length ``L`` contributes ``u * 31^(L-1-i)``.  Sums wrap at 2^64,
    which keeps them exact modulo 2^32.
    """
    encoded = [x.encode("utf-16-be") for x in strings]
    lengths = np.fromiter((len(b) // 2 for b in encoded), dtype=np.int64, count=len(encoded))
    total = int(lengths.sum())
    if not total:
        return np.zeros(len(encoded), dtype=np.int64)
    units = np.frombuffer(b"".join(encoded), dtype=">u2").astype(np.uint64)
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    from_end = np.repeat(ends, lengths) - 1 - np.arange(total)
    powers = np.ones(int(lengths.max()), dtype=np.uint64)
    for i in range(1, len(powers)):
        powers[i] = (powers[i - 1] * np.uint64(31)) & _MASK
    sums = np.zeros(len(lengths), dtype=np.uint64)
    np.add.at(sums, owner, units * powers[from_end])
    unsigned = (sums & _MASK).astype(np.int64)
    return np.where(unsigned >= _TWO_31, unsigned - _TWO_32, unsigned)


def java_hashes(keys: pd.Series) -> pd.Series:
    """``String.hashCode`` of every string in ``keys`` (nulls stay null), vectorised.

    Keys repeat heavily within a batch, so each distinct key is hashed once
    and the results are mapped back by position.
    """
    codes, uniques = pd.factorize(keys, use_na_sentinel=True)
    hashed = _hash_strings(np.asarray(uniques, dtype=object)).astype(np.int32)
    out = pd.array(np.zeros(len(keys), dtype=np.int32), dtype="Int32")
    valid = codes >= 0
    out[valid] = hashed[codes[valid]]
    out[~valid] = pd.NA
    return pd.Series(out, index=keys.index)


_BATCHED = []


def java_string_hash_batched(key: Column) -> Column:
    """Signed 32-bit ``String.hashCode`` of ``key`` via the Arrow-batched UDF."""
    if not _BATCHED:
        # The hash is deterministic, but declaring it otherwise stops Catalyst
        # from copying it into inferred filters pushed below aggregations,
        # which would hash every message instead of every distinct key.
        _BATCHED.append(pandas_udf(java_hashes, "int").asNondeterministic())
    return _BATCHED[0](key)


def bloom_bucket(
    key: Column,
    num_bits: int = 60,
    hash_fn: Callable[[Column], Column] = java_string_hash_batched,
) -> Column:
    """Bucket ``|hash(key)| mod num_bits``; ``|-2^31|`` is taken in 64 bits."""
    return F.pmod(F.abs(hash_fn(key).cast("bigint")), F.lit(num_bits)).cast("int")

"""Deal rows to shards of neighbouring ids, so that a table can be read in id order."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.stage import partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_shard(docs: DataFrame, id: str, name: str = "shard") -> tuple[DataFrame, int]:
    """Add the number of each row's shard, and return how many shards there are.

    Shards hold ranges of the whole-number column ``id`` with about as many rows
    each; rows with equal ids share one, and null ids go to the last.  Only the
    ids are read to place the limits, one for each shuffle partition.
    """
    count = partitions(docs.sparkSession)
    cuts = F.percentile_approx(id, [i / count for i in range(1, count)] or [0.5], F.lit(max(10_000, 20 * count)))
    limits = np.array(docs.agg(cuts).first()[0] or [], np.int64)[: count - 1]

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        out = np.full(len(ids), count - 1, np.int32)
        out[known] = np.searchsorted(limits, ids[known].astype(np.int64), side="right")
        return pd.Series(out)

    return docs.withColumn(name, shard(F.col(id).cast("long"))), count

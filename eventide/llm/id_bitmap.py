"""Tell most rows apart from a set of ids without moving them.

A join on ids sends every text across the network, although most documents have
no partner. A bitmap of the hashed ids, of fixed size whatever their number,
shows where the rows are which certainly have none; only the others need the join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
BLOCK_BITS = 1 << 15  # what one built-in bitmap holds


def place(ids: Column) -> Column:
    return F.pmod(F.xxhash64(ids.cast("long")), F.lit(BITS))


def may_be_among(ids: DataFrame):
    """A function of an id column: false only for ids that are not in ``ids`` (one column)."""
    at = ids.select(place(F.col(ids.columns[0])).alias("at"))
    blocks = at.groupBy(F.floor(F.col("at") / BLOCK_BITS).cast("int").alias("block")).agg(
        F.bitmap_construct_agg(F.col("at") % BLOCK_BITS).alias("bits"))
    bits = np.zeros((BITS // BLOCK_BITS, BLOCK_BITS // 8), "uint8")
    for row in blocks.collect():  # at most BITS / BLOCK_BITS rows
        bits[row["block"]] = np.frombuffer(row["bits"], "uint8")
    bits = bits.ravel()

    @F.pandas_udf("boolean")
    def marked(at: pd.Series) -> pd.Series:
        position = at.to_numpy()
        return pd.Series((bits[position >> 3] >> (position & 7)) & 1 == 1)

    return lambda column: marked(place(column))

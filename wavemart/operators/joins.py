"""Joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.sql import is_in
from wavemart.operators.bounded import MAX_BROADCAST_BYTES, fits_broadcast
from wavemart.sources.scratch import materialise

HOT_KEY_SHARE = 0.005
NUM_SALTS = 256


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join distinct rows to a lookup table: a broadcast join if it fits, else a salted join."""
    lookup_df = materialise(lookup_df, "lookup")
    if fits_broadcast(lookup_df, max_broadcast_bytes):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_join(materialise(df, "rows"), lookup_df, key, "left")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join distinct rows to a lookup table with unique keys, salting the hot keys.

    ``how`` must be inner or left. A single shuffle-free pass finds at most 200 candidate hot keys,
    including every key with more than 0.5% of the rows. Their rows are salted to spread them across
    tasks, and the matching lookup row is replicated for each salt. ``df`` is scanned twice, so it
    should be materialised.
    """
    hot_keys = df.freqItems([key], HOT_KEY_SHARE).first()[0]
    is_hot = is_in(key, [value for value in hot_keys if value is not None])
    salted_df = df.selectExpr(
        "*", f"IF({is_hot}, CAST(pmod(xxhash64(*), {NUM_SALTS}) AS INT), 0) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {NUM_SALTS - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")

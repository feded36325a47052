"""Skew-resistant joins that add per-group values to rows without shuffling a large group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from quotemill.session import checkpointed, shuffle_parallelism

BROADCAST_SETTING = "spark.quotemill.broadcastBytes"
BROADCAST_BYTES = 64 << 20
_BYTES_PER_VALUE = 24

# Salts are hash-partitioned, so several per task are needed for a roughly even distribution.
_SALTS_PER_TASK = 4
_MAX_SALTS = 2048


def fits_broadcast(rows: DataFrame, limit_bytes: int | None = None) -> bool:
    """Scan a DataFrame with a flat schema and return whether its estimated size is within the broadcast threshold."""
    if limit_bytes is None:
        limit_bytes = int(
            rows.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
        )
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = octet_length(concat_ws("", *string_cols)) + _BYTES_PER_VALUE * len(
        rows.columns
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def salt(spark: SparkSession, spread_by: Sequence[str]) -> Column:
    """Return a salt that distributes rows across tasks. It hashes ``spread_by``, so it is deterministic on retry."""
    return pmod(
        xxhash64(*spread_by), lit(_SALTS_PER_TASK * shuffle_parallelism(spark))
    ).cast("int")


class SaltedGroups:
    """Aggregate by ``keys`` and join back with a salt from ``spread_by``, which should vary within large groups.

    Each aggregate row is replicated only for the salts present in its group, so a hot key is joined across many
    tasks while a small group never has more replicas than rows.
    """

    def __init__(
        self, spark: SparkSession, keys: Sequence[str], spread_by: Sequence[str]
    ):
        self.keys = keys
        # Build the salt once so both sides of the join match even if the cluster scales up in between.
        self.salt = salt(spark, spread_by)

    def agg(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate each group and collect its salts. The result may be filtered or extended before :meth:`join`."""
        return rows.groupBy(*self.keys).agg(
            *aggregates, collect_set(self.salt).alias("_salts")
        )

    def join(
        self, rows: DataFrame, aggregated_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join group aggregates back to all or a subset of the rows passed to :meth:`agg`. Null keys never match."""
        salted_df = rows.withColumn("_salt", self.salt)
        replicated_df = aggregated_df.withColumn("_salt", explode("_salts")).drop(
            "_salts"
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def with_values(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Add group aggregates to each row, like an aggregation over an unordered window."""
        return self.join(rows, self.agg(rows, *aggregates))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join on unique keys and add a broadcast hint if it is within the threshold."""
    df = checkpointed(df)
    return broadcast(df) if fits_broadcast(df) else df


def _join_salting_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a shuffle join that salts only hot keys, so other keys cost the same as in a regular join.

    Hot keys are detected in one shuffle-free pass by a frequent-items sketch that returns at most ``1 / support`` keys.
    """
    num_salts = min(
        _SALTS_PER_TASK * shuffle_parallelism(rows.sparkSession), _MAX_SALTS
    )
    key_hash = xxhash64(*keys)
    (hot_key_hashes,) = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], support=1 / (_SALTS_PER_TASK * num_salts))
        .first()
    )
    salts_per_key = (
        when(key_hash.isin(hot_key_hashes), num_salts).otherwise(1).cast("long")
    )
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*spread_by), salts_per_key))
    replicated_df = lookup_df.withColumns(
        {key: col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys}
    )
    replicated_df = replicated_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def semi_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in the materialised ``lookup_df``, using null-safe equality. The lookup keys
    are broadcast if they are within the threshold, avoiding a shuffle of ``rows``."""
    join_key = struct(*keys).alias("_key")
    keyed_df = rows.select(join_key, "*")
    lookup_keys_df = lookup_df.select(join_key)
    if fits_broadcast(lookup_df.select(*keys)):
        return keyed_df.join(broadcast(lookup_keys_df), "_key", "left_semi").drop(
            "_key"
        )
    return _join_salting_hot_keys(
        keyed_df, lookup_keys_df.distinct(), ["_key"], rows.columns, "left_semi"
    ).drop("_key")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``rows``, which may be arbitrarily skewed, with a lookup table that has one row per key.

    The lookup table is broadcast if it is within the threshold. Otherwise hot keys are salted by ``spread_by``.
    """
    lookup_df = checkpointed(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), "left")
    return _join_salting_hot_keys(rows, lookup_df, keys, spread_by, "left")

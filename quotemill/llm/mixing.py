"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), adjusts one factor per value of each dimension in
turn until the expected token shares match every marginal. A document's sampling probability is the product of its
factors, capped at 1. Fitting needs only the token totals per cell. It runs in memory if they are small enough and in
Spark otherwise, so dimensions may have any cardinality.
"""

import math
import re
import warnings
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    exp,
    least,
    lit,
    log,
    make_valid_utf8,
    struct,
    when,
)

from quotemill.llm.lots import hash_to_uniform
from quotemill.operators.groups import fits_broadcast, lookup_join
from quotemill.session import checkpointed

# Per dimension, either a mapping from value to target token share, where null and unlisted values share the remainder,
# or a DataFrame with one row per ``value`` and shares proportional to ``weight``, where null covers unlisted values too.
Targets = Mapping[str, Mapping[str, float] | DataFrame]

_KEYWORD = re.compile(r"[^\W\d_]{7,}")
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 1000
_NULL_KEY = ""


def with_keyword_topics(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add or replace ``n_tokens``, the number of whitespace-separated words in ``text``, and a coarse ``topic``.

    Intended for corpora without topic labels: each text's most frequent long word is hashed into one of ``topics``
    buckets. Ties are broken by first occurrence. A null or empty text has 0 tokens, and a text without a long word
    has a null topic.
    """
    profile_type = pa.struct({"n_tokens": pa.int64(), "topic": pa.string()})

    def profile_text(text: str | None) -> tuple[int, str | None]:
        words = (text or "").lower().split()
        keyword = next(
            (
                word
                for word, _ in Counter(words).most_common()
                if _KEYWORD.fullmatch(word)
            ),
            None,
        )
        return len(words), keyword and f"topic{zlib.crc32(keyword.encode()) % topics}"

    @arrow_udf("n_tokens long, topic string")
    def profile_udf(texts: pa.Array) -> pa.Array:
        return pa.array([profile_text(text.as_py()) for text in texts], profile_type)

    df = docs.drop(*profile_type.names)
    # Mark the UDF nondeterministic so that a downstream filter on its output does not evaluate it a second time.
    profile = profile_udf.asNondeterministic()(make_valid_utf8("text"))
    return df.select(struct("*").alias("row"), profile.alias("profile")).select(
        "row.*", "profile.*"
    )


def compute_token_totals(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum ``n_tokens`` by ``dimensions``. The result is sufficient to compute targets and fit mixtures."""
    return (
        docs.filter(col("n_tokens") > 0)
        .groupBy(*dimensions)
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )


def compute_tempered_targets(
    docs: DataFrame, dimensions: Sequence[str], power: float = 0.5
) -> Targets:
    """Compute targets proportional to each value's token count raised to ``power``.

    A power of 1 preserves the distribution and 0 makes it uniform. Every value with tokens gets its own target,
    including null.
    """
    weight = F.pow("n_tokens", lit(power)).alias("weight")
    return {
        name: compute_token_totals(docs, [name]).select(
            col(name).alias("value"), weight
        )
        for name in dimensions
    }


def _allocate_quotas(
    shares: np.ndarray, supply: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``shares``, capping quotas at ``supply`` and redistributing the excess."""
    quotas = np.zeros(len(shares))
    has_capacity = (shares > 0) & (supply > 0)
    while has_capacity.any():
        requested = (budget - quotas.sum()) * shares / shares[has_capacity].sum()
        is_exhausted = has_capacity & (requested >= supply)
        if not is_exhausted.any():
            return np.where(has_capacity, requested, quotas)
        quotas[is_exhausted] = supply[is_exhausted]
        has_capacity &= ~is_exhausted
    return quotas


def rake(
    cells: Sequence[np.ndarray],
    tokens: np.ndarray,
    shares: Sequence[np.ndarray],
    budget: float,
) -> tuple[list[np.ndarray], float]:
    """Fit sampling factors by iterative proportional fitting.

    Return each value's log factor per dimension, and the maximum marginal error as a fraction of ``budget``.
    For each dimension, ``cells`` holds the index of each cell's value in that dimension's ``shares``.
    """
    is_eligible = np.all(
        [share[cell] > 0 for cell, share in zip(cells, shares, strict=True)], axis=0
    )
    tokens = tokens * is_eligible
    quotas = [
        _allocate_quotas(share, np.bincount(cells[axis], tokens, len(share)), budget)
        for axis, share in enumerate(shares)
    ]
    log_factors = [np.where(share > 0, 0.0, -np.inf) for share in shares]

    def compute_marginal(axis: int) -> np.ndarray:
        probs = np.exp(
            np.minimum(
                0,
                sum(
                    factor[cell]
                    for cell, factor in zip(cells, log_factors, strict=True)
                ),
            )
        )
        return np.bincount(cells[axis], tokens * probs, len(shares[axis]))

    for _ in range(_MAX_ITERATIONS):
        for axis, quota in enumerate(quotas):
            marginal = compute_marginal(axis)
            log_factors[axis] += np.log(
                np.divide(
                    quota, marginal, out=np.ones(len(quota)), where=marginal * quota > 0
                )
            )
        max_error = max(
            np.abs(compute_marginal(axis) - quota).max()
            for axis, quota in enumerate(quotas)
        ) / max(budget, 1)
        if max_error < _TOLERANCE:
            break
    return log_factors, float(max_error)


def _with_quotas(df: DataFrame, budget: float) -> DataFrame:
    """Add ``quota``, computed from the ``weight`` and ``supply`` columns as in :func:`_allocate_quotas`."""
    df = checkpointed(df)
    weight = col("weight")
    supply = col("supply")
    scale, prev_allocated = 0.0, -1
    while True:
        is_exhausted = weight * scale >= supply
        allocated, remaining_weight = df.agg(
            F.sum(when(is_exhausted, supply).otherwise(0)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        if not remaining_weight or allocated <= prev_allocated:
            return df.withColumn("quota", least(weight * scale, supply))
        scale = (budget - allocated) / remaining_weight
        prev_allocated = allocated


def _rake_in_spark(
    cells: DataFrame, weights: Sequence[DataFrame], budget: float
) -> tuple[list[DataFrame], float]:
    """Run the :func:`rake` algorithm in Spark for tables of any size. Only scalar aggregates are collected."""
    axes = cells.drop("n_tokens").columns
    quota, marginal = col("quota"), col("reached")

    def apply_steps(cells: DataFrame, axis: str, steps: DataFrame) -> DataFrame:
        joined = lookup_join(cells, steps.toDF(axis, "step"), [axis], axes)
        return checkpointed(
            joined.withColumn("log_chance", col("log_chance") + col("step")).drop(
                "step"
            )
        )

    def with_marginal(
        df: DataFrame, cells: DataFrame, axis: str, output_col: str, tokens: Column
    ) -> DataFrame:
        sums = cells.groupBy(col(axis).alias("key")).agg(
            F.sum(tokens).alias(output_col)
        )
        return df.join(sums, "key", "left").fillna(0, output_col)

    factors = [
        table.withColumn("log_factor", when(table.weight > 0, 0.0).otherwise(-math.inf))
        for table in weights
    ]
    cells = cells.withColumn("log_chance", lit(0.0))
    for axis, table in zip(axes, factors, strict=True):
        cells = apply_steps(cells, axis, table.select("key", "log_factor")).filter(
            col("log_chance") > -math.inf
        )
    factors = {
        axis: _with_quotas(
            with_marginal(table, cells, axis, "supply", col("n_tokens")), budget
        )
        for axis, table in zip(axes, factors, strict=True)
    }
    expected = col("n_tokens") * exp(least("log_chance", lit(0.0)))
    step = when(marginal * quota > 0, log(quota / marginal)).otherwise(0.0)
    for _ in range(_MAX_ITERATIONS):
        for axis in axes:
            totals = with_marginal(
                factors[axis].select("key", "quota", "log_factor"),
                cells,
                axis,
                "reached",
                expected,
            )
            factors[axis] = _checkpoint_without_stats(
                totals.withColumns(
                    {"step": step, "log_factor": col("log_factor") + step}
                )
            )
            cells = apply_steps(cells, axis, factors[axis].select("key", "step"))
        marginals = (
            with_marginal(
                factors[axis].select("key", "quota"), cells, axis, "reached", expected
            )
            for axis in axes
        )
        max_error = max(
            df.agg(F.max(F.abs(marginal - quota))).first()[0] or 0 for df in marginals
        ) / max(budget, 1)
        if max_error < _TOLERANCE:
            break
    return [table.select("key", "log_factor") for table in factors.values()], max_error


def _checkpoint_without_stats(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and drop its size estimate, whose digit count would multiply with each iteration's joins."""
    return checkpointed(
        df.sparkSession.createDataFrame(df.rdd, df.schema, verifySchema=False)
    )


def _rake_in_memory(
    cells: DataFrame, weights: Sequence[DataFrame], budget: float
) -> tuple[list[DataFrame], float]:
    """Run :func:`rake` on the driver for tables that are small enough to collect."""
    axes = cells.drop("n_tokens").columns
    totals = cells.toArrow().sort_by([(axis, "ascending") for axis in axes])
    weight_tables = [table.toArrow().sort_by("key") for table in weights]
    indices = [
        pc.index_in(totals[axis], table["key"]).to_numpy()
        for axis, table in zip(axes, weight_tables, strict=True)
    ]
    shares = [table["weight"].to_numpy() for table in weight_tables]
    log_factors, max_error = rake(
        indices, totals["n_tokens"].to_numpy().astype(float), shares, budget
    )
    factor_tables = (
        pa.table({"key": table["key"], "log_factor": factor})
        for table, factor in zip(weight_tables, log_factors, strict=True)
    )
    return list(map(cells.sparkSession.createDataFrame, factor_tables)), max_error


def _null_safe_key(column: str) -> Column:
    """Encode ``column`` as a string join key that keeps null distinct from every other value."""
    return coalesce(concat(lit("="), F.hex(col(column).cast("string"))), lit(_NULL_KEY))


def _build_weights_table(
    spark: SparkSession, target: Mapping[str, float] | DataFrame
) -> DataFrame:
    """Convert one dimension's targets to a DataFrame of ``key`` and ``weight``."""
    if not isinstance(target, DataFrame):
        shares = np.array([round(1 - sum(target.values()), 9), *target.values()], float)
        if (shares < 0).any():
            raise ValueError(
                "the shares of a dimension must not be negative or add up to more than 1"
            )
        values = pa.array([None, *target], None if target else pa.string())
        target = spark.createDataFrame(pa.table({"value": values, "weight": shares}))
    return checkpointed(
        target.select(
            _null_safe_key("value").alias("key"), col("weight").cast("double")
        )
    )


def _sum_tokens_by_keys(docs: DataFrame, weights: Mapping[str, DataFrame]) -> DataFrame:
    """Sum ``n_tokens`` per combination of keys. Values not listed in the targets map to the null key."""
    axes = [f"axis{i}" for i in range(len(weights))]
    cells = compute_token_totals(
        docs.select(*map(_null_safe_key, weights), "n_tokens").toDF(*axes, "n_tokens"),
        axes,
    )
    for axis, table in zip(axes, weights.values(), strict=True):
        cells = lookup_join(
            cells, table.select("key", "key").toDF(axis, "named"), [axis], axes
        )
        cells = cells.withColumn(axis, coalesce("named", lit(_NULL_KEY))).drop("named")
    return checkpointed(compute_token_totals(cells, axes))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities: one DataFrame per dimension with the ``log_factor`` for each value's ``key``.

    ``miss`` is the maximum residual error between a marginal and its quota, as a fraction of the token budget.
    """

    log_factors: Mapping[str, DataFrame]
    miss: float


def fit_mixture(docs: DataFrame, targets: Targets, keep_share: float = 0.5) -> Mixture:
    """Fit a mixture that matches ``targets`` while sampling ``keep_share`` of the total ``n_tokens`` in ``docs``.

    Sampling is without replacement. Values with too few tokens for their share are kept in full, absent values are
    skipped, and the shortfall is redistributed proportionally within the dimension. Null token counts are treated as
    0, and if there are no tokens at all, every row is kept. Conflicting targets yield a best-effort fit and a warning.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "a mixture needs at least one dimension, and a share to keep above 0 and up to 1"
        )
    weights = {
        name: _build_weights_table(docs.sparkSession, target)
        for name, target in targets.items()
    }
    cells = _sum_tokens_by_keys(docs, weights)
    if not (total_tokens := compute_token_totals(cells, []).first().n_tokens):
        return Mixture({}, 0.0)
    rake_fn = (
        _rake_in_memory
        if all(map(fits_broadcast, [cells, *weights.values()]))
        else _rake_in_spark
    )
    factors, max_error = rake_fn(
        cells, list(weights.values()), keep_share * total_tokens
    )
    if max_error > 0.01:
        warnings.warn(
            f"the targets contradict each other: a marginal is off by {max_error:.1%} of the sample",
            stacklevel=2,
        )
    return Mixture(dict(zip(targets, factors, strict=True)), max_error)


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add or replace each row's calibrated sampling ``probability`` and its ``kept`` flag.

    Rows are shuffled only for dimensions whose factor table is too large to broadcast.

    Sampling hashes ``doc_id`` and ``seed``, so rows with the same id, including null, get the same random draw. Rows
    without tokens still get their cell's probability. Empty input yields empty output.
    """
    df = docs.withColumn("_log_chance", lit(0.0))
    for dimension, factors in mixture.log_factors.items():
        default_rows = factors.filter(col("key") == _NULL_KEY).collect()
        log_factor = coalesce(
            "_log_factor",
            lit(default_rows[0].log_factor if default_rows else -math.inf),
        )
        keyed = df.withColumn("_key", _null_safe_key(dimension))
        df = lookup_join(
            keyed, factors.toDF("_key", "_log_factor"), ["_key"], ["doc_id"]
        )
        df = df.withColumn("_log_chance", col("_log_chance") + log_factor).drop(
            "_key", "_log_factor"
        )
    probability = exp(least("_log_chance", lit(0.0)))
    output_cols = {
        "probability": probability,
        "kept": hash_to_uniform(f"mixture {seed}", "doc_id") < probability,
    }
    return df.withColumns(output_cols).drop("_log_chance")

"""Data quality checks (not null, accepted values, accepted range, unique) and batched failure counting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

Bound = int | Decimal | None


@dataclass(frozen=True)
class RowCheck:
    """Base class for row-level checks on a single column."""

    column_name: str

    def is_violated(self) -> Column:
        raise NotImplementedError

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the check."""
        return df.filter(self.is_violated())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column is not null. All other row-level checks allow nulls."""

    kind = "not_null"

    def is_violated(self) -> Column:
        return col(self.column_name).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column value is one of ``values``."""

    values: Sequence[str]
    kind = "accepted_values"

    def is_violated(self) -> Column:
        value = col(self.column_name)
        return value.isNotNull() & ~value.isin(list(self.values))


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that the column value is between ``low`` and ``high``. Both bounds are optional."""

    low: Bound = None
    high: Bound = None
    inclusive: bool = True
    kind = "accepted_range"

    def is_violated(self) -> Column:
        value = col(self.column_name)
        out_of_range = lit(False)
        if self.low is not None:
            out_of_range |= value < self.low if self.inclusive else value <= self.low
        if self.high is not None:
            out_of_range |= value > self.high if self.inclusive else value >= self.high
        return out_of_range


@dataclass(frozen=True)
class Unique:
    """Check that ``columns`` form a unique key, treating nulls as equal."""

    columns: Sequence[str]
    kind = "unique"

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each duplicate key with its ``count``."""
        return df.groupBy(*self.columns).count().filter(col("count") > 1)


Check = RowCheck | Unique


def _label_columns(label: Mapping[str, object]) -> list[Column]:
    return [lit(value).alias(name) for name, value in label.items()]


def _count_in_one_pass(
    df: DataFrame, checks: Sequence[tuple[Mapping[str, object], Check]]
) -> DataFrame:
    """Count failures grouped by the key of the single uniqueness check, if any, then sum across groups."""
    keys = next((check.columns for _, check in checks if isinstance(check, Unique)), [])
    per_key_aggs, total_aggs = [], []
    for index, (label, check) in enumerate(checks):
        failures = (
            (count("*") > 1).cast("long")
            if isinstance(check, Unique)
            else count_if(check.is_violated())
        )
        per_key_aggs.append(failures.alias(f"_failures_{index}"))
        total_aggs.append(
            struct(
                *_label_columns(label),
                coalesce(F.sum(f"_failures_{index}"), lit(0)).alias("failures"),
            )
        )
    return (
        df.groupBy(*keys)
        .agg(*per_key_aggs)
        .agg(array(*total_aggs).alias("counts"))
        .select(inline("counts"))
    )


def count_failures(
    df: DataFrame, checks: Sequence[tuple[Mapping[str, object], Check]]
) -> DataFrame:
    """Return one row per (label, check) pair with the label columns and a ``failures`` count.

    All row-level checks and the first uniqueness check share one scan. Each additional uniqueness check adds a scan.
    """
    row_checks = [
        (label, check) for label, check in checks if isinstance(check, RowCheck)
    ]
    unique_checks = [
        (label, check) for label, check in checks if isinstance(check, Unique)
    ]
    batches = [
        [*row_checks, *unique_checks[:1]],
        *([labeled_check] for labeled_check in unique_checks[1:]),
    ]
    return reduce(
        DataFrame.unionByName, [_count_in_one_pass(df, batch) for batch in batches]
    )


def _check_label(check: Check) -> dict[str, str]:
    return {"check_kind": check.kind, "column_name": check.column_name}


def run_checks(
    models: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per model and check with its ``failures`` count and ``passed`` flag. Empty models pass."""
    reports = [
        count_failures(
            models[model],
            [
                ({"model": model, **_check_label(check)}, check)
                for check in model_checks
            ],
        )
        for model, model_checks in checks.items()
    ]
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", col("failures") == 0
    )


def list_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per row-level check it violates, with ``check_kind`` and ``column_name`` added."""
    violation_labels = [
        when(check.is_violated(), struct(*_label_columns(_check_label(check))))
        for check in checks
        if isinstance(check, RowCheck)
    ]
    return df.filter(coalesce(*violation_labels).isNotNull()).select(
        "*", inline(array_compact(array(*violation_labels)))
    )

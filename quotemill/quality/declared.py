"""Evaluate user-defined data quality rules stored in a table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import NumericType, StringType, StructType

from quotemill.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Unique,
    count_failures,
)


def build_check(rule: Row, target_schema: StructType) -> Check | None:
    """Build the check for a rule, or return ``None`` if the rule is invalid for the target schema."""
    columns = rule.target_columns
    if not columns or not set(columns) <= set(target_schema.names):
        return None
    if rule.rule_kind == Unique.kind:
        return Unique(tuple(columns))
    if len(columns) > 1:
        return None
    column = target_schema[columns[0]]
    if rule.rule_kind == NotNull.kind:
        return NotNull(column.name)
    if rule.rule_kind == AcceptedValues.kind and isinstance(
        column.dataType, StringType
    ):
        return AcceptedValues(
            column.name,
            [value for value in rule.allowed_values or () if value is not None],
        )
    if rule.rule_kind == AcceptedRange.kind and isinstance(
        column.dataType, NumericType
    ):
        return AcceptedRange(
            column.name,
            rule.min_value,
            rule.max_value,
            inclusive=rule.is_inclusive is not False,
        )
    return None


def run_declared_rules(
    rules_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per rule with its ``failures`` and an ``outcome`` of 'pass', 'fail' or 'error' (invalid rule).

    Rules are hand-written configuration, so they are collected to the driver and converted to expressions. Invalid
    rules are excluded from the query plan and cannot block the others.
    """
    rules = rules_df.collect()
    failure_counts = []
    for table_name, df in tables.items():
        checks = [
            ({"rule_id": rule.rule_id}, check)
            for rule in rules
            if rule.target_table == table_name
            and (check := build_check(rule, df.schema))
        ]
        if checks:
            failure_counts.append(count_failures(df, checks))

    report_df = rules_df.select("rule_id", "target_table", "rule_kind")
    if failure_counts:
        report_df = report_df.join(
            reduce(DataFrame.unionByName, failure_counts), "rule_id", "left"
        )
    else:
        report_df = report_df.withColumn("failures", lit(None).cast("long"))
    failures = col("failures")
    return report_df.withColumn(
        "outcome",
        when(failures == 0, "pass").when(failures > 0, "fail").otherwise("error"),
    )

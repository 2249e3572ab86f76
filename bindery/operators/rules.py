"""Row-level validation rules: report violations as issues with reason codes, and filter for valid rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

REJECT_RECORD = "reject_record"
NULL_FIELD = "null_field"


@dataclass(frozen=True)
class IssueReason:
    """The reason for a validation issue, and whether it rejects the row or only nulls the field."""

    code: str
    detail: str
    disposition: str = REJECT_RECORD


# Maps each reason to its violation condition. A condition that evaluates to null is not a violation.
Rules = Mapping[IssueReason, Column]


def passes_rules(rules: Rules) -> Column:
    """Return a predicate that is true for rows that violate no ``REJECT_RECORD`` rule."""
    checks = [
        ~violated.eqNullSafe(True)
        for reason, violated in rules.items()
        if reason.disposition == REJECT_RECORD
    ]
    return reduce(lambda left, right: left & right, checks, lit(True))


def find_issues(df: DataFrame, rules: Rules, id_column: str) -> DataFrame:
    """Return one issue per row and violated rule, evaluating the rules independently in a single scan."""
    rule_index = explode(
        array(
            *(when(condition, index) for index, condition in enumerate(rules.values()))
        )
    )
    violations = df.select(
        "ingestion_run_id", id_column, rule_index.alias("rule")
    ).filter(col("rule").isNotNull())
    return violations.select(
        col(id_column).alias("source_record_id"),
        lit([reason.code for reason in rules])[col("rule")].alias("reason_code"),
        "ingestion_run_id",
        lit([reason.disposition for reason in rules])[col("rule")].alias("disposition"),
        lit([reason.detail for reason in rules])[col("rule")].alias("reason_detail"),
    )

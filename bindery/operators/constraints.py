"""Declarative constraints, validated over full tables because Parquet does not enforce them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, when

from bindery.sources.tables import create_inline_table, union_all

TableLoader = Callable[[str], DataFrame]


@dataclass(frozen=True, eq=False)
class Check:
    """A row-level predicate, as a Column or SQL expression. Each row where it is false is a violation; null passes."""

    name: str
    table: str
    holds: Column | str
    kind: str = "check"


@dataclass(frozen=True, eq=False)
class Unique:
    """A uniqueness constraint. Violations are counted per duplicated key, not per row; keys containing a null pass."""

    name: str
    table: str
    key: Sequence[Column | str]
    kind: str = "unique"


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """A referential integrity constraint. Each orphaned row is a violation; null keys pass.

    The parent column must have the same type as the child column and defaults to the same name.
    """

    name: str
    table: str
    column: str
    parent: str
    parent_column: str | None = None
    kind: str = "foreign_key"


Constraint = Check | Unique | ForeignKey


class ConstraintError(Exception):
    """Raised when constraints are violated. ``violations`` maps each ``(kind, name)`` to its violation count."""

    def __init__(self, violations: dict[tuple[str, str], int]):
        super().__init__(
            "; ".join(
                f"{kind} {name}: {count}"
                for (kind, name), count in sorted(violations.items())
            )
        )
        self.violations = violations


def not_null(table: str, *columns: str) -> list[Check]:
    """Build a not-null constraint for each column."""
    return [
        Check(f"{table}.{column}", table, f"{column} IS NOT NULL", "not_null")
        for column in columns
    ]


def max_length(table: str, column: str, max_chars: int) -> Check:
    """Build a check that limits the length of a string column."""
    return Check(f"{table}.{column}", table, f"length({column}) <= {max_chars}")


def one_of(table: str, column: str, allowed_values: Sequence[str]) -> Check:
    """Build a check that restricts a column to the allowed values."""
    return Check(f"{table}.{column}", table, col(column).isin(*allowed_values))


def primary_key(table: str, column: str) -> list[Constraint]:
    """Build the not-null and uniqueness constraints for a primary key column."""
    return [*not_null(table, column), Unique(f"{table}.{column}", table, [column])]


def count_violations(
    load_table: TableLoader, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return ``kind``, ``constraint_name`` and ``violation_count`` for every constraint, including those that pass.

    Each table is scanned once for row checks and once for key constraints, and all key constraints share one
    shuffle. Keys are pre-aggregated map-side, so even a heavily skewed key shuffles only one row per task.
    """
    indexed_rules = list(enumerate(constraints))
    violations = _count_check_violations(
        load_table,
        [(rule_id, rule) for rule_id, rule in indexed_rules if isinstance(rule, Check)],
    )
    violations += _count_key_violations(
        load_table,
        [
            (rule_id, rule)
            for rule_id, rule in indexed_rules
            if not isinstance(rule, Check)
        ],
    )
    totals = (
        union_all(violations)
        .groupBy("number")
        .agg(F.sum("found").alias("violation_count"))
    )

    metadata_rows = [(rule_id, rule.kind, rule.name) for rule_id, rule in indexed_rules]
    metadata_df = create_inline_table(
        totals.sparkSession,
        metadata_rows,
        "number int, kind string, constraint_name string",
    )
    return metadata_df.join(totals, "number", "left").drop("number").fillna(0)


def enforce(violation_counts: DataFrame) -> None:
    """Raise ``ConstraintError`` if the output of ``count_violations`` reports any violations."""
    failed_constraints = violation_counts.filter("violation_count > 0").collect()
    if failed_constraints:
        raise ConstraintError(
            {
                (row.kind, row.constraint_name): row.violation_count
                for row in failed_constraints
            }
        )


def _count_check_violations(
    load_table: TableLoader, checks: Sequence[tuple[int, Check]]
) -> list[DataFrame]:
    exprs_by_table = defaultdict(list)
    for rule_id, check in checks:
        predicate = expr(check.holds) if isinstance(check.holds, str) else check.holds
        exprs_by_table[check.table].append(when(~predicate, rule_id))
    return [
        load_table(table)
        .select(explode(array(*exprs)))
        .dropna()
        .selectExpr("col AS number", "1L AS found")
        for table, exprs in exprs_by_table.items()
    ]


def _count_key_violations(
    load_table: TableLoader, constraints: Sequence[tuple[int, Unique | ForeignKey]]
) -> list[DataFrame]:
    """Count unique and foreign key violations from a single aggregation of ``rows`` and ``parents`` per key.

    A foreign key already counts the values of its child and parent columns, so a uniqueness constraint on
    either column reuses those counts.
    """
    if not constraints:
        return []
    key_specs_by_table = defaultdict(list)
    count_sources = {}
    violation_specs = []
    for rule_id, rule in constraints:
        if isinstance(rule, ForeignKey):
            sides = {
                "rows": (rule.table, rule.column),
                "parents": (rule.parent, rule.parent_column or rule.column),
            }
            for count_col, (table, column) in sides.items():
                key_specs_by_table[table].append(
                    (rule_id, count_col == "parents", [column])
                )
                count_sources[table, column] = rule_id, count_col
            violation_specs.append(
                (rule_id, f"number = {rule_id} AND parents = 0", "rows")
            )
    for rule_id, rule in constraints:
        if isinstance(rule, Unique):
            column = (
                rule.key[0]
                if len(rule.key) == 1 and isinstance(rule.key[0], str)
                else None
            )
            group_id, count_col = count_sources.get(
                (rule.table, column), (rule_id, "rows")
            )
            if group_id == rule_id:
                key_specs_by_table[rule.table].append((rule_id, False, rule.key))
            violation_specs.append(
                (rule_id, f"number = {group_id} AND {count_col} > 1", "1L")
            )

    tagged_keys = union_all(
        (
            _extract_tagged_keys(load_table(table), key_specs)
            for table, key_specs in key_specs_by_table.items()
        ),
        allow_missing=True,
    )
    key_counts = tagged_keys.groupBy(*tagged_keys.drop("is_parent").columns).agg(
        count_if(~col("is_parent")).alias("rows"),
        count_if("is_parent").alias("parents"),
    )
    violating_keys = key_counts.filter(
        " OR ".join(condition for _, condition, _ in violation_specs)
    )
    stack_args = ", ".join(
        f"{rule_id}, if({condition}, {count_expr}, 0L)"
        for rule_id, condition, count_expr in violation_specs
    )
    return [
        violating_keys.selectExpr(f"stack({len(violation_specs)}, {stack_args})").toDF(
            "number", "found"
        )
    ]


def _extract_tagged_keys(
    df: DataFrame, key_specs: Sequence[tuple[int, bool, Sequence[Column | str]]]
) -> DataFrame:
    """Unpivot a table's keys into rows tagged by constraint, dropping keys that contain a null.

    Key columns are named by data type and position so that different keys can share one schema.
    """
    key_cols = [column for _, _, key in key_specs for column in key]
    keys_df = df.select(*key_cols).toDF(
        *(f"part_{index}" for index in range(len(key_cols)))
    )
    dtypes = iter(keys_df.dtypes)
    typed_keys = [list(islice(dtypes, len(key))) for _, _, key in key_specs]
    column_mappings = [
        {f"{dtype}_{position}": name for position, (name, dtype) in enumerate(key)}
        for key in typed_keys
    ]
    output_cols = sorted({column for mapping in column_mappings for column in mapping})
    stack_args = []
    for (rule_id, is_parent, _), mapping in zip(key_specs, column_mappings):
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in mapping.values())
        stack_args += [
            f"if({all_not_null}, {rule_id}, null)",
            str(is_parent),
            *(mapping.get(column, "null") for column in output_cols),
        ]
    unpivoted = keys_df.selectExpr(
        f"stack({len(key_specs)}, {', '.join(stack_args)})"
    ).toDF("number", "is_parent", *output_cols)
    return unpivoted.dropna(subset=["number"])

"""Checks for the constraints a database would enforce on insert, since Parquet enforces none."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.errors import ConstraintError
from dinescope.operators.joins import union_all
from dinescope.schema import DIMENSIONS, FACT, STAR_TABLES, Table
from dinescope.warehouse.members import count_key_usage, get_stored_members
from dinescope.warehouse.star import Star


def check_constraints(star: Star) -> DataFrame:
    """Count the `violations` of every schema constraint, including constraints with none."""
    return union_all(
        [
            *(_check_table_constraints(star, table) for table in STAR_TABLES),
            _check_foreign_keys(star),
        ]
    )


def require_no_violations(report: DataFrame) -> None:
    """Raise if a `check_constraints` report (one row per constraint) contains any violations."""
    failed_checks = report.filter("violations > 0").collect()
    if failed_checks:
        details = (
            f"{r.table_name}.{r.column_name} {r.rule} ({r.violations})"
            for r in failed_checks
        )
        raise ConstraintError(f"the warehouse breaks its rules: {', '.join(details)}")


def _check_table_constraints(star: Star, table: Table) -> DataFrame:
    """Count a table's primary key, not-null and max-length violations in a single scan."""
    counts = {}
    for field in table.fields:
        if field.primary_key:
            counts[field.name, "primary_key"] = F.count("*") - F.count_distinct(
                field.name
            )
        elif field.required:
            counts[field.name, "not_null"] = F.count_if(F.isnull(field.name))
        if field.max_length:
            counts[field.name, "max_length"] = F.count_if(
                F.length(field.name) > field.max_length
            )
    return _build_violation_report(star[table], table, counts)


def _check_foreign_keys(star: Star) -> DataFrame:
    orphan_keys = count_key_usage(star).join(
        get_stored_members(star), ["dimension", "member_id"], "left_anti"
    )
    counts = {
        (d.key, "foreign_key"): F.sum(
            F.when(F.col("dimension") == d.name, F.col("facts"))
        )
        for d in DIMENSIONS
    }
    return _build_violation_report(orphan_keys, FACT, counts)


def _build_violation_report(
    df: DataFrame, table: Table, counts: dict[tuple[str, str], Column]
) -> DataFrame:
    report_rows = [
        F.struct(
            F.lit(table.name), F.lit(column), F.lit(rule), F.zeroifnull(violations)
        )
        for (column, rule), violations in counts.items()
    ]
    return df.agg(F.array(*report_rows).alias("lines")).select(
        F.inline("lines").alias("table_name", "column_name", "rule", "violations")
    )

"""Table profiling and data quality checks that run in a single scan, regardless of the number of columns or rules."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstide.functions.stats import HLL_LG_CONFIG_K
from newstide.operators.grouping import union_table_reports, sum_by
from newstide.session import create_local_dataframe


def compute_control_totals(
    tables: Mapping[str, DataFrame], id_cols: Collection[str] = ()
) -> DataFrame:
    """Return ``table_name, row_count, control_total`` for each table, for reconciliation between runs.

    The control total is the sum of all bigint columns except ``id_cols``, or 0 if there is nothing to sum.
    """

    def compute_row_totals(rows: DataFrame) -> DataFrame:
        measure_cols = [
            name
            for name, dtype in rows.dtypes
            if dtype == "bigint" and name not in id_cols
        ]
        total_expr = " + ".join(
            ["0L", *(f"coalesce(`{name}`, 0)" for name in measure_cols)]
        )
        return rows.selectExpr("1L AS row_count", f"{total_expr} AS control_total")

    row_totals = union_table_reports(tables, compute_row_totals)
    zeros = create_local_dataframe(
        row_totals.sparkSession,
        [(name, 0, 0) for name in tables],
        row_totals.schema.toDDL(),
    )
    return sum_by(row_totals.union(zeros), ["table_name"], "row_count", "control_total")


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count`` for each table without reading any columns."""
    return compute_control_totals(tables).drop("control_total")


def describe_tables(tables: Mapping[str, DataFrame], counts: DataFrame) -> DataFrame:
    """Return ``table_name, position, column_name, data_type`` for each column, joined to its table's ``counts``."""
    columns = (
        (table, position, name, dtype)
        for table, rows in tables.items()
        for position, (name, dtype) in enumerate(rows.dtypes, start=1)
    )
    schema = "table_name string, position int, column_name string, data_type string"
    return create_local_dataframe(counts.sparkSession, columns, schema).join(
        counts, "table_name"
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's name, data type, row count, null count and approximate distinct count."""
    # Hash in a projection to benefit from codegen; sketch arguments would be interpreted row by row.
    hashed = rows.selectExpr(
        *(
            f"IF(`{name}` IS NULL, NULL, xxhash64(`{name}`)) AS `{name}`"
            for name in rows.columns
        )
    )
    profile_exprs = ", ".join(
        f"struct('{name}', '{dtype}', count(`{name}`), hll_sketch_agg(`{name}`, {HLL_LG_CONFIG_K}))"
        for name, dtype in rows.dtypes
    )
    return (
        hashed.selectExpr(
            "count(*) AS row_count", f"array({profile_exprs}) AS profiles"
        )
        .selectExpr(
            "row_count", "inline(profiles) AS (column_name, data_type, filled, sketch)"
        )
        .selectExpr(
            "column_name",
            "data_type",
            "row_count",
            "row_count - filled AS null_count",
            "hll_sketch_estimate(sketch) AS approx_distinct",
        )
    )


def count_violations(
    rows: DataFrame, expectations: Mapping[str, Column], unique_key: str | None
) -> DataFrame:
    """Return ``rule, violations, row_count``, counting the rows where each expectation is false or null.

    If ``unique_key`` is set, the ``repeated_id`` rule counts duplicates beyond the first row for each key.
    """
    violations = {
        rule: F.count("*") - F.count_if(condition)
        for rule, condition in expectations.items()
    }
    if unique_key:
        violations["repeated_id"] = F.count("*") - F.count_distinct(unique_key)
    totals = rows.agg(
        F.count("*").alias("row_count"),
        *(count.alias(rule) for rule, count in violations.items()),
    )
    return totals.unpivot("row_count", None, "rule", "violations").select(
        "rule", "violations", "row_count"
    )

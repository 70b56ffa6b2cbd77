"""Data profiling and data quality trends."""

from __future__ import annotations

from decimal import Decimal
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse import datasets as d
from tillhouse.contracts.exports import ALL_CONTRACTS, Contract
from tillhouse.execution import create_literal_df
from tillhouse.functions.columns import month_start, safe_divide
from tillhouse.functions.predicates import (
    UPDATED_BEFORE_CREATED,
    any_null,
    any_of,
    is_in,
    null_or_not_in,
)
from tillhouse.operators.copies import count_duplicate_rows
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.sources import Source, SourceLike, open_source
from tillhouse.sources.lookups import CodeLists, load_code_lists
from tillhouse.storage import WarehouseLike, open_warehouse

# Categorical fields with an expected distribution defined by the business.
DISTRIBUTION_FIELDS = {
    d.CUSTOMERS: ["customer_status"],
    d.PRODUCTS: ["product_status"],
    d.ORDER_HEADERS: ["order_status"],
    d.PAYMENTS: ["payment_method"],
    d.CAMPAIGNS: ["channel", "campaign_status"],
}

# Scorecard checks that flag unusual but possibly valid data; all others are errors.
WARNING_CHECKS = ("before_signup",)


def column_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile each column of every ingested table: row count, null count, exact distinct count and skew.

    ``top_count`` is the number of rows with the most frequent value. ``is_unique`` is true when no
    value, including null, occurs more than once. Each table is scanned once.
    """
    source = open_source(spark, source)
    columns, unpivoted_dfs = [], []
    for dataset in d.INGESTED_TABLES:
        value_exprs = ", ".join(
            _comparable_value_expr(name, dtype) for name, dtype in dataset.types.items()
        )
        unpivoted_dfs.append(
            source.read(dataset)
            .selectExpr(f"posexplode(array({value_exprs})) AS (position, value)")
            .selectExpr(f"position + {len(columns)} AS column_no", "value.*")
        )
        columns += [(dataset.name, name) for name in dataset.columns]
    is_not_null = "(text IS NOT NULL OR number IS NOT NULL)"
    profiles_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "text", "number")
        .agg(expr("count(*) AS n"))
        .groupBy("column_no")
        .agg(
            expr("sum(n) AS row_count"),
            expr(f"sum(IF({is_not_null}, 0, n)) AS null_count"),
            expr(f"count_if({is_not_null}) AS distinct_count"),
            expr(f"max(IF({is_not_null}, n, 0)) AS top_count"),
        )
    )
    indexed_columns = [(index, *column) for index, column in enumerate(columns)]
    return (
        create_literal_df(
            spark, indexed_columns, "column_no int, dataset string, column_name string"
        )
        .join(profiles_df, "column_no", "left")
        .drop("column_no")
        .fillna(0)
        .selectExpr("*", "greatest(null_count, top_count) <= 1 AS is_unique")
    )


def _comparable_value_expr(column: str, dtype: str) -> str:
    """Return SQL that losslessly encodes a value as string or bigint, so all types share one aggregation."""
    if dtype == d.TEXT:
        return f"struct({column} AS text, bigint(NULL) AS number)"
    numeric_expr = {
        d.DATE: f"unix_date({column})",
        d.TIMESTAMP: f"CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS decimal(18,6)) * 1000000",
        d.MONEY: f"{column} * 100",
        d.PERCENT: f"{column} * 100",
    }.get(dtype, column)
    return f"struct(string(NULL) AS text, bigint({numeric_expr}) AS number)"


def value_distribution_check(
    spark: SparkSession, source: SourceLike, tolerance: Decimal = Decimal("0.02")
) -> DataFrame:
    """Compare the observed and declared share of each status, payment method and channel.

    The result includes values outside the accepted list, as well as accepted values that never occur.
    ``drifted`` is true when the shares differ by more than ``tolerance``, using exact arithmetic.
    """
    source = open_source(spark, source)
    observed_dfs = [
        source.current(dataset, *fields)
        .unpivot([], fields, "field_name", "field_value")
        .filter("field_value IS NOT NULL")
        for dataset, fields in DISTRIBUTION_FIELDS.items()
    ]
    expected_df = (
        source.read(d.ACCEPTED_VALUES)
        .filter(is_in("field_name", chain(*DISTRIBUTION_FIELDS.values())))
        .selectExpr(
            "field_name",
            "accepted_value AS field_value",
            "declared_share",
            "1 AS listing",
        )
    )
    deviation = "abs(row_count - coalesce(declared_share, 0) * total)"
    return (
        union_all([*observed_dfs, expected_df])
        .groupBy("field_name", "field_value")
        .agg(
            expr("count_if(listing IS NULL) AS row_count"),
            expr("count(listing) > 0 AS accepted"),
            F.max("declared_share").alias("declared_share"),
        )
        .selectExpr(
            "*", "greatest(sum(row_count) OVER (PARTITION BY field_name), 1) AS total"
        )
        .selectExpr(
            "field_name",
            "field_value",
            "row_count",
            "row_count / total AS observed_share",
            "accepted",
            "declared_share",
            f"{deviation} > {tolerance} * total AS drifted",
        )
    )


def quality_scorecard(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    run_id: str = "latest",
) -> DataFrame:
    """Build a scorecard of the quality checks common to all exports, by table and batch month.

    The checks cover null keys, duplicate rows, updates timestamped before creation and invalid codes.
    Orders placed before customer signup are reported as warnings. The result is written to
    ``quality/scorecard/run_id=<run_id>``, and a rerun overwrites only its own partition.
    """
    source, warehouse = open_source(spark, source), open_warehouse(spark, warehouse)
    codes = load_code_lists(source)
    scorecard_df = union_all(
        _aggregate_monthly_checks(source, dataset, codes) for dataset in d.EXPORTS
    ).select(
        "dataset",
        "month_start",
        "check_name",
        "row_count",
        "violations",
        safe_divide("violations", "row_count").alias("violation_share"),
        expr(f"IF({is_in('check_name', WARNING_CHECKS)}, 'warn', 'error') AS severity"),
    )
    return warehouse.table(
        f"quality/scorecard/run_id={quote(str(run_id), safe='')}"
    ).save(scorecard_df)


def contract_violations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count violations of each rule in each table's data contract, including rules with none.

    This is a dry run of the silver layer and writes no output. ``sole_violations`` counts the rows
    that violate only that rule, and so would become valid if its root cause were fixed.
    """
    source = open_source(spark, source)
    counts_df = union_all(
        _count_violations_per_rule(source, contract) for contract in ALL_CONTRACTS
    )
    return counts_df.withColumn(
        "violation_share", safe_divide("violations", "row_count")
    )


def _count_violations_per_rule(source: Source, contract: Contract) -> DataFrame:
    rule_structs = ", ".join(
        f"""struct('{rule}' AS rule,
                   coalesce(sum(count), 0) AS row_count,
                   coalesce(sum(IF(find_in_set('{rule}', reasons) > 0, count, 0)), 0) AS violations,
                   coalesce(sum(IF(reasons = '{rule}', count, 0)), 0) AS sole_violations)"""
        for rule in contract.reasons
    )
    return (
        contract.check(source.read(contract.dataset), source)
        .groupBy("reasons")
        .count()
        .selectExpr(f"array({rule_structs}) AS rules")
        .selectExpr(f"'{contract.dataset.name}' AS dataset", "inline(rules)")
    )


def _aggregate_monthly_checks(
    source: Source, dataset: d.Dataset, codes: CodeLists
) -> DataFrame:
    df = count_duplicate_rows(source.read(dataset))
    checks = {
        "missing_key": any_null(dataset.key),
        "reversed": UPDATED_BEFORE_CREATED,
        "bad_code": any_of(
            null_or_not_in(name, codes.accepted(name))
            for name in codes.fields_of(dataset)
        ),
    }
    if dataset == d.ORDER_HEADERS:
        by_customer = source.read(d.CUSTOMERS).groupBy("customer_id")
        df = join_lookup(
            df, by_customer.agg(F.min("signup_date").alias("signed_up")), "customer_id"
        )
        checks["before_signup"] = "order_date < signed_up"
    violation_aggs = {
        name: f"sum(IF({condition}, copies, 0))" for name, condition in checks.items()
    }
    violation_aggs["repeated_row"] = "sum(copies - 1)"
    map_entries = ", ".join(f"'{name}', {agg}" for name, agg in violation_aggs.items())
    return (
        df.groupBy(month_start("batch_date"))
        .agg(F.sum("copies").alias("row_count"), expr(f"map({map_entries}) AS checks"))
        .selectExpr(
            "*",
            f"'{dataset.name}' AS dataset",
            "explode(checks) AS (check_name, violations)",
        )
        .drop("checks")
    )

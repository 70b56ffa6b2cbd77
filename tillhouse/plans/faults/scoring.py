"""Measure the precision and recall of data quality checks against injected faults."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, count_if, expr, struct, when

from tillhouse.contracts import exports as contracts
from tillhouse.datasets import EXPORTS, ORDER_ITEMS
from tillhouse.execution import run_concurrently, create_literal_df
from tillhouse.functions.columns import concat_true_condition_names, safe_divide
from tillhouse.functions.literals import literal
from tillhouse.functions.predicates import any_of
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.sampling import ticket
from tillhouse.operators.validation import validate
from tillhouse.operators.versions import get_latest_rows
from tillhouse.plans.faults.catalog import ORDER_ITEM_FAULTS, resolve_faults
from tillhouse.plans.faults.effects import RANDOM_COLUMN
from tillhouse.plans.faults.injector import DEFAULT_SEED, Fault, inject_faults
from tillhouse.sources import Source, SourceLike, open_source
from tillhouse.storage import WarehouseLike, open_warehouse

# Maps each standard fault that updates a row to the contract rule expected to detect it.
DETECTION_RULE_BY_FAULT = {
    "null_email": "missing",
    "invalid_email_format": "bad_email",
    "invalid_phone": "bad_phone",
    "timestamp_reversal": "reversed",
    "null_unit_price": "missing",
    "invalid_discount": "bad_discount",
    "invalid_category_combo": "bad_pair",
    "invalid_status": "bad_status",
    "null_customer_id": "missing",
    "invalid_order_status": "bad_status",
    "negative_total_amount": "nonpositive_total",
    "invalid_product_id": "orphan_product",
    "invalid_order_id": "orphan_order",
    "zero_negative_quantity": "nonpositive_quantity",
    "incorrect_total_price": "line_mismatch",
    "amount_mismatch": "amount_mismatch",
    "invalid_payment_status": "bad_status",
    "null_payment_method": "missing",
    "invalid_date_sequence": "date_order",
    "invalid_shipment_status": "bad_status",
    "missing_delivered_date": "delivered_without_date",
    "invalid_date_range": "end_before_start",
    "invalid_budget": "nonpositive_budget",
    "invalid_campaign_id": "orphan_campaign",
    "invalid_customer_id": "orphan_customer",
    "invalid_conversion_date": "converted_before_target",
    "false_converted_with_date": "unconverted_with_date",
}

_REFERENCES = contracts.ORDER_ITEMS.references
_IS_CLEAN_LINE = (
    "quantity > 0 AND unit_price > 0 AND total_price = quantity * unit_price"
    " AND known_order AND known_product"
)


def score_checks_against_faults(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Return the precision and recall of the order line checks, one row per fault type.

    Faults are injected into clean order lines, and every line is saved to ``scoring/ledger`` with its
    fault labels as ground truth. The contract rules then validate the lines without those labels.
    A check also flags the side effects of other faults, which lowers its precision.
    """
    source = open_source(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    faults = [
        fault for fault in ORDER_ITEM_FAULTS if fault.name in DETECTION_RULE_BY_FAULT
    ]
    labeled_df = warehouse.table("scoring/ledger").save(
        _inject_line_faults(_read_clean_lines(source), faults, source)
    )
    checks = {
        fault.name: contracts.ORDER_ITEMS.rules[DETECTION_RULE_BY_FAULT[fault.name]]
        for fault in faults
    }
    validated_df = validate(labeled_df.drop("faults"), checks, _REFERENCES, source.read)
    return score(
        _explode_fault_names(labeled_df, "faults"),
        _explode_fault_names(validated_df, "reasons"),
        list(checks),
    )


def fault_detection_recall(
    spark: SparkSession, source: SourceLike, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the recall and precision of the contracts for each standard fault of each export.

    Faults are injected into rows that the silver layer would accept, so they cause every violation. A fault is
    ``effective`` unless it is a no-op (such as scaling a zero) or is masked by another fault in the same row.
    An effective fault is ``caught`` if its row violates the expected ``rule`` or, for a duplicate, if its key
    is not unique. Any fault is ``kept_out`` if its row fails at least one check. Precision is the fraction of
    rows ``flagged`` by the rule that have the fault; side effects of other faults lower it.
    """
    source = open_source(spark, source)
    export_names = {dataset.name for dataset in EXPORTS}
    tasks = [
        partial(_evaluate_fault_detection, source, c, seed)
        for c in contracts.ALL_CONTRACTS
        if c.dataset.name in export_names
    ]
    metrics = {
        "recall": safe_divide("caught", "effective"),
        "precision": safe_divide("rightly_flagged", "flagged"),
    }
    return (
        union_all(run_concurrently(spark, *tasks))
        .withColumns(metrics)
        .drop("rightly_flagged")
    )


def _evaluate_fault_detection(
    source: Source, contract: contracts.Contract, seed: int
) -> DataFrame:
    dataset = contract.dataset
    clean_df = get_latest_rows(
        contract.check(source.read(dataset), source).filter("reasons = ''"), dataset
    )
    faults = resolve_faults(dataset, source, None)
    updated_columns = dict.fromkeys(
        column for fault in faults for column in fault.changes
    )
    dirty_df = inject_faults(
        clean_df.withColumn("was", struct(*updated_columns)), faults, seed
    )
    # Any row sharing a key could be the duplicate, so split the key's excess row count across its faulty rows.
    surplus = expr("try_divide(count(*) - 1, count_if(faults <> '')) AS surplus")
    duplicate_keys_df = (
        dirty_df.groupBy(*dataset.key).agg(surplus).filter("surplus > 0")
    )
    faulty_df = join_lookup(
        contract.check(dirty_df.filter("faults <> ''"), source),
        duplicate_keys_df,
        dataset.key,
    )
    count_exprs = [_detection_counts_expr(fault, faults, contract) for fault in faults]
    counts_df = faulty_df.selectExpr(f"array({', '.join(count_exprs)}) AS faults")
    return counts_df.selectExpr(f"'{dataset.name}' AS dataset", "inline(faults)")


def _detection_counts_expr(
    fault: Fault, faults: Sequence[Fault], contract: contracts.Contract
) -> str:
    def has_fault(candidate: Fault) -> str:
        return f"find_in_set('{candidate.name}', faults) > 0"

    rule = DETECTION_RULE_BY_FAULT[fault.name] if fault.changes else "repeated_key"
    violates_rule = (
        f"find_in_set('{rule}', reasons) > 0" if fault.changes else "surplus > 0"
    )
    flagged_count = (
        f"count_if({violates_rule})"
        if fault.changes
        else "bigint(round(coalesce(sum(surplus), 0)))"
    )
    is_masked = any_of(
        map(has_fault, _find_masking_faults(fault, faults, contract, rule))
    )
    is_changed = (
        any_of(f"NOT {column} <=> was.{column}" for column in fault.changes)
        if fault.changes
        else "true"
    )
    is_injected = has_fault(fault)
    is_effective = f"{is_injected} AND {is_changed} AND NOT {is_masked}"
    return f"""struct('{fault.name}' AS fault, '{rule}' AS rule, count_if({is_injected}) AS injected,
                      count_if({is_effective}) AS effective, count_if({is_effective} AND {violates_rule}) AS caught,
                      count_if({is_injected} AND ({violates_rule} OR reasons <> '')) AS kept_out,
                      {flagged_count} AS flagged, count_if({is_injected} AND {violates_rule}) AS rightly_flagged)"""


def _find_masking_faults(
    fault: Fault, faults: Sequence[Fault], contract: contracts.Contract, rule: str
) -> list[Fault]:
    """Return the other faults that can undo ``fault`` in a row or break a foreign key its rule depends on."""
    rule_tokens = set(re.findall(r"\w+", contract.rules.get(rule, "")))
    join_keys = {
        column
        for ref in contract.references
        if ref.name in rule_tokens
        for column in ref.on
    }
    index = faults.index(fault)
    earlier = [
        other
        for other in faults[:index]
        if (join_keys - fault.changes.keys()) & other.changes.keys()
    ]
    return earlier + [
        other
        for other in faults[index + 1 :]
        if {*rule_tokens, *join_keys, *fault.changes} & other.changes.keys()
    ]


def score(
    injected_df: DataFrame, flagged_df: DataFrame, fault_names: Sequence[str]
) -> DataFrame:
    """Compute precision and recall per fault from the injected and flagged ``(record_id, fault)`` pairs."""
    dfs = [
        injected_df.selectExpr("*", "true AS injected"),
        flagged_df.selectExpr("*", "true AS flagged"),
        create_literal_df(
            injected_df.sparkSession, [(name,) for name in fault_names], "fault string"
        ),
    ]
    return (
        union_all(dfs)
        .groupBy("record_id", "fault")
        .agg(bool_or("injected").alias("injected"), bool_or("flagged").alias("flagged"))
        .groupBy("fault")
        .agg(
            count_if("injected").alias("injected"),
            count_if("flagged").alias("flagged"),
            expr("count_if(injected AND flagged) AS true_positives"),
        )
        .select(
            "*",
            safe_divide("true_positives", "flagged").alias("check_precision"),
            safe_divide("true_positives", "injected").alias("check_recall"),
        )
    )


def _read_clean_lines(source: Source) -> DataFrame:
    columns = [
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_price",
    ]
    lines_df = source.current(ORDER_ITEMS, *columns)
    validated_df = validate(
        lines_df,
        {"unclean": f"({_IS_CLEAN_LINE}) IS NOT TRUE"},
        _REFERENCES,
        source.read,
    )
    return validated_df.filter("reasons = ''").drop("reasons")


def _inject_line_faults(
    lines_df: DataFrame, faults: Sequence[Fault], source: Source
) -> DataFrame:
    """Inject each fault into each line with probability ``rate``, using MD5 hash-based sampling.

    The sample is reproducible in any engine, and adding or removing lines does not affect the others.
    """
    sample_exprs = [f"{ticket('order_item_id')} AS {RANDOM_COLUMN}"]
    updates = {
        "faults": concat_true_condition_names(
            {fault.name: fault.name for fault in faults}
        )
    }
    for fault in faults:
        digest = f"md5(concat({literal(fault.name + '|')}, order_item_id))"
        sample_exprs.append(
            f"left({digest}, 8) < '{int(fault.rate * 2**32):08x}' AS {fault.name}"
        )
        for column, value_expr in fault.changes.items():
            fault_value = _build_fault_value(column, value_expr, source)
            updates[column] = when(col(fault.name), fault_value).otherwise(col(column))
    return (
        lines_df.selectExpr("*", *sample_exprs)
        .withColumns(updates)
        .selectExpr(*lines_df.columns, "faults")
    )


def _build_fault_value(column: str, value_expr: str, source: Source) -> Column:
    """Build the value to inject. Foreign keys are prefixed with the parent's maximum ID so they never match."""
    fault_value = expr(f"try_cast({value_expr} AS {ORDER_ITEMS.types[column]})")
    parent = next((ref.parent for ref in _REFERENCES if column in ref.on), None)
    return (
        concat(source.read(parent).agg(F.max(column)).scalar(), fault_value)
        if parent
        else fault_value
    )


def _explode_fault_names(lines_df: DataFrame, names_column: str) -> DataFrame:
    nonempty_df = lines_df.filter(f"{names_column} <> ''")
    return nonempty_df.selectExpr(
        "order_item_id AS record_id", f"explode(split({names_column}, ',')) AS fault"
    )

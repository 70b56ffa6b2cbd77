"""Count duplicate rows and assign them deterministic ids, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.storage import scratch_warehouse

BLOCK_ROWS = 20_000
MAX_BROADCAST_IDS = 2_000_000


def count_duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return df.groupBy(*df.columns).agg(expr(f"count(*) AS {count_col}"))


def repeat_rows(row_counts: DataFrame, count_col: str = "copies") -> DataFrame:
    """Invert :func:`count_duplicate_rows`, exploding each row in blocks to spread the work across tasks."""
    blocks = row_counts.selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {BLOCK_ROWS}L)) AS _first"
    ).hint("rebalance")
    sequence_expr = f"sequence(_first, least(_first + {BLOCK_ROWS} - 1, {count_col}))"
    return blocks.selectExpr("*", f"explode({sequence_expr}) AS _number").drop(
        count_col, "_first", "_number"
    )


def with_content_ids(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add an ``_id`` column that hashes each row's content and its occurrence number among its duplicates.

    Rows are written to the shared directory so that later passes can read only the ids. Duplicates are detected
    by hash and are the only rows shuffled in full, unless there are too many duplicate hashes to broadcast.
    """
    scratch = scratch_warehouse(df.sparkSession)
    hashed = scratch.table("hashed").save(
        df.selectExpr("*", _content_id_expr(df.columns, "1L"))
    )
    id_counts = hashed.select("_id").repartition("_id").groupBy("_id").count()
    duplicate_ids_table = scratch.table("repeated")
    num_duplicate_ids = duplicate_ids_table.write(
        id_counts.filter("count > 1").select("_id")
    )["rows"]
    if not num_duplicate_ids:
        return hashed
    if num_duplicate_ids > MAX_BROADCAST_IDS:
        return _number_duplicates(hashed.drop("_id"), block_rows)
    duplicate_ids = broadcast(duplicate_ids_table.read())
    duplicates = _number_duplicates(
        hashed.join(duplicate_ids, "_id", "left_semi").drop("_id"), block_rows
    )
    return duplicates.unionByName(hashed.join(duplicate_ids, "_id", "left_anti"))


def _content_id_expr(columns: list[str], occurrence_expr: str) -> str:
    # xxhash64 skips nulls, so hash the null flags too: (x, null) must differ from (null, x).
    hash_inputs = ", ".join([*columns, *(f"{name} IS NULL" for name in columns)])
    return f"xxhash64({hash_inputs}, {occurrence_expr}) AS _id"


def _number_duplicates(df: DataFrame, block_rows: int) -> DataFrame:
    """Assign ids to duplicates by counting instead of sorting. Blocks after a row's first are repartitioned."""
    columns = df.columns

    def explode_blocks(blocks: DataFrame) -> DataFrame:
        sequence_expr = f"sequence(_first, least(_first + {block_rows} - 1, _copies))"
        numbered = blocks.selectExpr("*", f"explode({sequence_expr}) AS _number")
        return numbered.selectExpr(
            *columns, "_copies", "_number", _content_id_expr(columns, "_number")
        )

    scratch = scratch_warehouse(df.sparkSession)
    first_blocks_table = scratch.table("first_blocks")
    row_counts = count_duplicate_rows(df, "_copies").selectExpr("*", "1L AS _first")
    write_metrics = first_blocks_table.write(
        explode_blocks(row_counts), overflows=f"bool_or(_copies > {block_rows})"
    )
    with_ids = first_blocks_table.read()
    if write_metrics["overflows"]:
        overflow_blocks = (
            with_ids.filter(f"_copies > {block_rows} AND _number = 1")
            .selectExpr(
                *columns,
                "_copies",
                f"explode(sequence(1L, _copies, {block_rows}L)) AS _first",
            )
            .filter("_first > 1")
            .repartition(df.sparkSession.sparkContext.defaultParallelism)
        )
        with_ids = with_ids.unionByName(
            scratch.table("further_blocks").save(explode_blocks(overflow_blocks))
        )
    return with_ids.drop("_copies", "_number")

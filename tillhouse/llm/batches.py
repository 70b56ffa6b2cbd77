"""Running array code over a text column, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import lengths_to_offsets

SLICE_BYTES = 2 << 20

Columns = Mapping[str, Any]


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into consecutive slices of at most so many bytes, or list elements.

    A longer text is a slice of its own.
    """
    lengths = (
        texts.value_lengths()
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    bounds = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which replace any of the same names.

    ``compute`` gets a slice of each input as an Arrow array, the texts first, and returns the new
    columns by name. Only the inputs travel to Python, and nothing is shuffled.
    """
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def apply(*arrays: pa.Array) -> pa.Array:
        parts = (
            compute(*(array[part] for array in arrays))
            for part in iter_slices(arrays[0], slice_bytes)
        )
        return pa.concat_arrays(
            [_to_record_batch(columns, fields).to_struct_array() for columns in parts]
        )

    # Without the mark, a filter on one of the new columns would run the function a second time.
    function = arrow_udf(apply, declared).asNondeterministic()
    holder = unique_column_name(rows, "computed")
    computed = rows.withColumn(holder, function(*inputs))
    return computed.withColumns(
        {name: col(holder)[name] for name in declared.names}
    ).drop(holder)


def map_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Turn each slice of the rows, cut by their column ``text``, into any number of new rows."""
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch["text"], slice_bytes):
                yield _to_record_batch(compute(batch[part]), fields)

    return rows.mapInArrow(apply, declared)


def apply_document_filter(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The rows that an operator returns, in the documents' own columns.

    The operator sees ``doc_id``, ``text`` and ``lang``. All other columns travel in one struct, so they
    keep their values even if the operator adds columns of the same names.
    """
    others = [
        name for name in documents.columns if name not in ("doc_id", "text", "lang")
    ]
    packed = documents.withColumn(
        "_others", struct("doc_id", *map(_quoted_col, others))
    )
    return operator(packed.drop(*set(others) - {"_others"})).select(
        *(
            col("_others")[name].alias(name) if name in others else name
            for name in documents.columns
        )
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """The name, with as many underscores in front as it takes to differ from all columns."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in fields], schema=fields
    )

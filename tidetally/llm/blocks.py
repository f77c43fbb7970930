"""Column functions that process text in size-bounded blocks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidetally.session import add_library_to_worker_path

# Sized so that the arrays built from one block fit in the CPU cache.
_BLOCK_BYTES = 2**18
# Fixed overhead added to each row's text size, which also caps the number of rows per block.
_ROW_BYTES = 2**8

BlockFunction = Callable[[list[str]], pa.Array | np.ndarray | list]


def map_texts(text: Column | str, func: BlockFunction, return_type: str) -> Column:
    """Apply `func` to blocks of texts in an Arrow UDF. It must return one result per text.

    Nulls are passed as empty strings. Texts are never split, so a task's working memory depends
    only on the longest text.
    """
    add_library_to_worker_path(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_blocks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_blocks(batch):
                yield pa.array(func(texts), arrow_type)

    return map_blocks_udf(text_or_empty(text))


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def iter_text_blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield blocks from an array of non-null texts, replacing invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary())
    block_ids = np.cumsum(pc.binary_length(raw).to_numpy() + _ROW_BYTES) // _BLOCK_BYTES
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    for start, end in pairwise([*block_starts, len(raw)]):
        yield [text.decode(errors="replace") for text in raw[start:end].to_pylist()]


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    offsets[1:] = np.cumsum(lengths)
    return pa.ListArray.from_arrays(offsets, values)

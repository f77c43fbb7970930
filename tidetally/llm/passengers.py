"""Pass input columns through an operator without name collisions with its working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

_PASSTHROUGH_COLUMN = "passengers"


def pack_passthrough_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into one struct and add the working columns alongside it."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return df.select(struct("*").alias(_PASSTHROUGH_COLUMN), *aliased_cols)


def unpack_passthrough_columns(df: DataFrame, **results: Column | str) -> DataFrame:
    """Restore the input columns and append the results, replacing columns with the same names."""
    packed_names = df.schema[_PASSTHROUGH_COLUMN].dataType.names
    input_cols = [
        col(_PASSTHROUGH_COLUMN)[name].alias(name)
        for name in packed_names
        if name.lower() not in results
    ]
    # Compute results in a separate select: a name in a lambda could otherwise resolve to a
    # lateral column alias defined earlier in the same select.
    with_results = df.select(
        _PASSTHROUGH_COLUMN, struct(*results.values()).alias("results")
    )
    result_fields = with_results.schema["results"].dataType.names
    result_cols = [
        col("results")[field].alias(name) for field, name in zip(result_fields, results)
    ]
    return with_results.select(*input_cols, *result_cols)

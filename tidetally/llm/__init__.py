"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library depends on this package. `queries` applies each operator to a data
directory. Per-document operators are column functions, so they work on any column of any
DataFrame. Operators that compare documents take a DataFrame with `doc_id` and `text` columns.

Column functions read only their input column and return one result per row, so duplicate rows
produce identical results and empty input produces empty output.

Text offsets are zero-based and measured in code points. Span ends are exclusive.
"""

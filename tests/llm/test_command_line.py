"""Tests for the corpus query CLI."""

from __future__ import annotations

import pytest

from tests.frames import read_table_rows
from tidetally.llm import __main__ as command_line


def test_writes_query_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["page_texts", "--data", small_dir, "--output", f"{tmp_path}/texts.parquet"]
    )
    assert len(read_table_rows(tmp_path, "texts")) == len(
        read_table_rows(small_dir, "pages")
    )


def test_requires_output_argument(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["page_texts", "--data", "in"])
    assert "--output" in capsys.readouterr().err

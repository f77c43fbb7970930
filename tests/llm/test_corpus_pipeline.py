"""The whole pipeline on a small corpus with planted faults. All of it is made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from tests.frames import make_df
from tests.llm.samples import DOCUMENTS_SCHEMA, make_prose, collect_sorted, words

BENCHMARK_ITEM = make_prose("item", 20)
CONFLICTING_COLUMNS = ["score", "digest", "spans", "tokens", "passengers", "results"]


def write_corpus(spark, data_dir, documents, labels):
    extra_columns = (f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    df = make_df(spark, DOCUMENTS_SCHEMA, documents)
    tables = {
        "documents": df.selectExpr(
            "*", "bigint(length(text)) AS n_chars", *extra_columns
        ),
        "labels": make_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = [(n, make_prose(n, 80 + 3 * n)) for n in range(40)] + [
        (41, make_prose(41, 30_000))
    ]
    clean += [(42, None), (None, make_prose("unnamed", 90))]
    low_quality = [(100 + n, " $$$ ".join(words(n, 40 + n))) for n in range(20)]
    duplicates = [
        (200, clean[0][1]),
        (201, clean[1][1] + " Extra."),
        clean[2],
        (202, ""),
    ]
    contaminated_doc = (300, f"{make_prose(300, 90)} {BENCHMARK_ITEM}")
    pii_doc = (400, f"{make_prose(400, 300)} ann@x.test")
    labels = [
        (row[0], int(row not in low_quality))
        for row in clean + duplicates + low_quality[:15]
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean, *low_quality, *duplicates, contaminated_doc, pii_doc],
        labels,
    )

    result = corpus_pipeline.run(spark, data_dir)
    token_columns = ["token_ids", "n_tokens", "decoded"]
    assert result.columns == [
        "doc_id",
        "text",
        "n_chars",
        *CONFLICTING_COLUMNS,
        *token_columns,
    ]
    expected = [*clean, (400, pii_doc[1].replace("ann@x.test", "[EMAIL]"))]
    assert collect_sorted(result.drop(*token_columns)) == collect_sorted(
        [
            (doc_id, text, text and len(text), *["mine"] * len(CONFLICTING_COLUMNS))
            for doc_id, text in expected
        ]
    )
    encoded = result.filter("doc_id = 400").first()
    assert encoded.decoded.endswith("[</w> email</w> ]</w>")
    assert encoded.n_tokens == len(encoded.token_ids) == len(encoded.decoded.split())


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )

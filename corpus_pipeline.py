"""Filter, deduplicate, decontaminate, redact and tokenise raw documents.

Every stage takes the session, the previous stage's output, and the data directory. Only `doc_id`
and the full `text` are read; other columns pass through. Null text is treated as empty and stays
null. Rows are keyed on both id and text, so null and duplicate ids are safe. Empty input produces
empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tidetally.llm.bpe import BytePairCodec
from tidetally.llm.decontamination import drop_contaminated
from tidetally.llm.near_duplicates import drop_near_duplicates
from tidetally.llm.passengers import (
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tidetally.llm.queries import (
    MIN_QUALITY,
    VOCABULARY,
    fit_and_score_quality,
    read_corpus_table,
)
from tidetally.llm.sanitising import sanitise
from tidetally.session import build_session
from tidetally.storage.workspace import save, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`; keep all if it is empty.

    The `MIN_QUALITY` threshold is inclusive. Empty texts are scored like any other, and duplicate
    rows are kept or dropped together.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return docs.filter(fit_and_score_quality(docs, labels) >= MIN_QUALITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the lowest id per group.

    Null and empty texts form one group. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` passage, verbatim or with substituted values.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and the terms that disclose them, and recompute `n_chars`.

    No rows are dropped. Null and empty texts are unchanged, and a null text has a null `n_chars`.
    """
    sanitised = sanitise(
        pack_passthrough_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    n_chars = length("sanitised_text").cast("bigint")
    redacted_docs = unpack_passthrough_columns(
        sanitised, text="sanitised_text", n_chars=n_chars
    )
    return redacted_docs.select(*(f"`{name}`" for name in docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the text, adding or overwriting the `token_ids`, `n_tokens` and `decoded` columns.

    No rows are dropped. Null and empty texts have no tokens.
    """
    encoded = pack_passthrough_columns(
        docs, tokens=BytePairCodec(spark, VOCABULARY).encode_and_decode("text")
    )
    n_tokens = size("tokens.ids").cast("bigint")
    return unpack_passthrough_columns(
        encoded, token_ids="tokens.ids", n_tokens=n_tokens, decoded="tokens.decoded"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written to shared storage and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

import textwrap

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from eventmart.sources import scratch
from tests.llm import corpora
from tests.llm.corpora import generate_text
from tests.rows import collect_rows, collect_values

pytestmark = pytest.mark.usefixtures("vocabulary_path")

# Synthetic corpus in which "grobnak" is a placeholder for toxic language.
CLEAN_DOCS = {
    doc_id: f"{generate_text(doc_id, 200)}\nAll rights reserved."
    for doc_id in range(100, 160)
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 200)} grobnak" for doc_id in range(200, 220)
}
LOW_QUALITY_DOCS = {300: generate_text(300).upper()}
# A duplicate with different line breaks is not caught by line deduplication.
REWRAPPED_DOCS = {400: textwrap.fill(generate_text(101, 200))}


def write_labelled_corpus(data_dir, texts_by_id):
    labels = pa.table(
        [list(texts_by_id), [int(doc_id in TOXIC_DOCS) for doc_id in texts_by_id]],
        schema=pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    )
    documents = corpora.make_documents_table(texts_by_id.items())
    return corpora.write_corpus(data_dir, documents=documents, labels=labels)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_labelled_corpus(tmp_path, CLEAN_DOCS | TOXIC_DOCS)
    rows = [
        *corpora.EDGE_CASE_ROWS,
        *(CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | REWRAPPED_DOCS).items(),
    ]
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    expected_dtypes = docs_df.dtypes
    input_ids = set(dict(rows))
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        assert docs_df.filter(col("n_chars") != length("text")).isEmpty()
        corpora.assert_columns_preserved(docs_df)
        footer_count = docs_df.filter(
            col("text").contains("All rights reserved.")
        ).count()
        docs_df = scratch.materialize(stage(spark, docs_df, data_dir))
        output_ids = set(collect_values(docs_df, "doc_id"))
        dropped_by_stage[name], input_ids = input_ids - output_ids, output_ids

    assert footer_count == 1
    assert dropped_by_stage == {
        "toxicity": set(TOXIC_DOCS),
        "quality_rules": {*LOW_QUALITY_DOCS, *range(len(corpora.EDGE_CASE_TEXTS) - 1)},
        "line_dedup": set(),
        "simhash_near_dedup": set(REWRAPPED_DOCS),
        "packing": set(),
    }
    assert docs_df.filter("doc_id = 60 AND start = 0").count() == 1


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_labelled_corpus(tmp_path, {})))
        == []
    )

"""End-to-end tests for the corpus pipeline. The low-quality text and credential are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from skylift.llm.corpus import DOCUMENTS
from skylift.llm.secret_scan import REDACTION_PLACEHOLDER
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import values

QUESTION = generate_text(500, 20)


def write_side_tables(data_dir: Path, labels: dict[int, int]) -> str:
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: generate_text(n, 200) for n in range(100)}
    low_quality = {
        n: generate_text(n, 200).replace(" ", "$$$ ") for n in range(100, 150)
    } | {150: None, 151: ""}
    duplicates = {200: clean[0], 201: f"{clean[1]} {generate_text(201, 5)}"}
    contaminated = {202: f"{generate_text(202, 180)} {QUESTION}"}
    with_secret = {203: f"{generate_text(203, 200)} password=hunter2hunter2"}
    rows = (clean | low_quality | duplicates | contaminated | with_secret).items()
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    data_dir = write_side_tables(tmp_path, {n: int(n < 100) for n in range(10, 140)})

    packed_df = corpus_pipeline.run(spark, data_dir, output_dir=f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == DOCUMENTS.columns for df in stage_dfs[:-1])
    assert [sorted(set(values(df, "doc_id")) ^ set(clean)) for df in stage_dfs] == [
        [200, 201, 202, 203],
        [202, 203],
        *[[203]] * 3,
    ]
    assert dict(values(stage_dfs[3], "doc_id", "text")) == clean | {
        203: f"{generate_text(203, 200)} {REDACTION_PLACEHOLDER}"
    }
    assert stage_dfs[3].filter("n_chars <> length(text)").count() == 0
    assert packed_df.filter("octet_length(ids) = 4 * length").count() == 101


def test_every_stage_handles_edge_case_rows_with_extra_columns(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    data_dir = write_side_tables(tmp_path, {})
    *filtered_dfs, packed_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.columns == DOCUMENTS.columns for df in filtered_dfs)
    assert [len(df.collect()) for df in filtered_dfs] == [6, 9, 10, 10]
    assert packed_df.filter("piece = 0").count() == 10


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(documents(spark, []).toArrow(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, write_side_tables(tmp_path, {})).count() == 0

"""End-to-end pipeline tests on synthetic data, and query plan checks for JVM-only operators."""

import os
import struct
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

import corpus_pipeline
from airtally.llm import queries
from airtally.llm.paragraph_sketch import compare_versions
from airtally.llm.tokenizing import tokenizer_path
from airtally.scratch import materialize
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    write_dataset,
)


def test_pipeline_runs_end_to_end_without_package_installed_on_executors(tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(20)]
    # Fake credential, used only for this test.
    text_with_secret = (
        clean_texts.pop() + ' token = "5b1c9e07d2a4f68310e7c5b9a2d4f6081c3e5a79" end'
    )
    digits_and_marks = " ".join(f"{i}\u0301\u0302\u0303" for i in range(100))
    texts = [
        *clean_texts,
        text_with_secret,
        clean_texts[0],
        clean_texts[1].replace("\n", " "),
        "too short",
        None,
        digits_and_marks,
    ]
    data_dir = write_dataset(tmp_path, make_document_rows(texts))
    output_dir = tmp_path / "sequences"

    # The script's directory is on the driver's sys.path only, not on that of the Python workers.
    submit_args = f"--master local[2] -c spark.sql.shuffle.partitions=2 -c spark.checkpoint.dir={tmp_path}"
    environment = os.environ | {
        "PYTHONPATH": "",
        "PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell",
    }
    command = [
        sys.executable,
        Path(corpus_pipeline.__file__).resolve(),
        data_dir,
        output_dir,
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    actual = {}
    for row in pq.read_table(output_dir).to_pylist():
        ids = [token_id for (token_id,) in struct.iter_unpack("<I", row["token_ids"])]
        for doc_id, start, stop in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], len(ids)]
        ):
            actual[doc_id] = tokenizer.decode(ids[start : stop - 1])
    assert actual == dict(
        enumerate([*clean_texts, generate_text(19, 200) + ' token = "[SECRET]" end'])
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, name, stage):
    data_dir = write_dataset(tmp_path, make_edge_case_rows())
    docs_df = queries.read_documents(spark, data_dir)
    result_df = materialize(stage(spark, docs_df, data_dir), name)
    assert result_df.dtypes == docs_df.dtypes
    assert {generate_text(2), generate_text(4)} <= {
        row.text for row in result_df.collect()
    }


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()


def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, monkeypatch
):
    plans, original_write = [], DataFrame.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_plan))
    for query in (
        queries.secret_findings,
        queries.quality_verdicts,
        queries.url_verdicts,
    ):
        capture_plan(query(spark, sample_dir))
    capture_plan(
        compare_versions(queries.read_documents(spark, sample_dir), "text", "source")
    )
    for operator in ("Python", "Arrow", "ExistingRDD", "Cartesian", "NestedLoop"):
        assert not any(operator in plan for plan in plans)

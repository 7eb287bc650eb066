"""Tests that results are unchanged when running tasks are killed and retried."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

import corpus_pipeline
from airtally.llm import queries
from tests.faults import killing_tasks
from tests.llm.corpora import count_by_columns


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.chat_transcripts,
        queries.language_model_scores,
        queries.url_verdicts,
    ],
)
def test_task_retries_do_not_change_results(spark, sample_dir, query):
    def run_query():
        df = query(spark, sample_dir)
        # Round doubles because the last digits of floating-point sums depend on task completion order.
        rounded_df = df.withColumns(
            {name: F.round(name, 4) for name, dtype in df.dtypes if dtype == "double"}
        )
        return count_by_columns(rounded_df.select(to_json(struct("*"))))

    baseline = run_query()
    with killing_tasks(spark):
        assert run_query() == baseline

"""Tests for query plan scalability: few scans and shuffles, balanced partitions and no unbounded operations."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    nullifzero,
    spark_partition_id,
    when,
)

from airtally import decode_messages, mediate
from airtally.operators.graph import Adjacency
from airtally.operators.groups import prefilter_smallest_n, top_n_per_group
from airtally.operators.rating import compute_mean_volume
from airtally.operators.running import with_last_preceding_value, with_preceding_sum
from airtally.operators.skew import (
    HOT_KEY_SETTING,
    ReusableLookupJoin,
    build_hot_key_filter,
    join_lookup,
)
from airtally.reports import get_all_reports
from airtally.scratch import CHECKPOINT_DIR_SETTING, materialize, new_scratch_path
from airtally.session import session_settings
from airtally.sources.dataset import read_table
from airtally.streaming.callbacks import match_returned_calls
from tests.builders import DAY
from tests.comparison import assert_same_rows

REPORTS = get_all_reports()
# The JVM does not JIT-compile methods above this size, which makes the enclosing stage several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    full_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with session_settings(spark, full_plan_conf):
        yield get_plan


@pytest.fixture
def lopsided(spark, as_if_large):
    """Yield a skewed DataFrame of 24,000 rows, half of them identical, with shuffle partition coalescing off."""
    with session_settings(
        spark, {HOT_KEY_SETTING: "1000", "spark.sql.adaptive.enabled": "false"}
    ):
        odd_id = when(col("id") % 2 == 1, col("id"))
        key = coalesce(odd_id % 1000, lit(0))
        yield spark.range(0, 24_000, 1, 16).select(key.alias("key"), odd_id.alias("n"))


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_mediation_uses_single_scan_with_predicate_pushdown(spark, sample_dir, explain):
    plan = explain(mediate(read_table(spark, sample_dir, "raw_cdrs"), DAY))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert "GreaterThanOrEqual(event_ts" in plan and "In(record_type" in plan


def test_message_json_is_parsed_once(spark, sample_dir, explain):
    plan = explain(
        mediate(decode_messages(read_table(spark, sample_dir, "cdr_messages")), DAY)
    )
    assert plan.count("JsonToStructs") + plan.count("from_json") == 1


def test_rating_does_not_shuffle_usage_when_lookups_are_small(
    spark, sample_dir, explain
):
    plan = explain(REPORTS["reported_charges"](spark, sample_dir))
    assert "SortMergeJoin" not in plan and plan.count("cdr_history") == 2
    assert "cell_id" not in plan


def test_mean_volume_prunes_partitions_and_columns(spark, sample_dir, explain):
    plan = explain(compute_mean_volume(REPORTS["history_via_store"](spark, sample_dir)))
    assert re.search(r"PartitionFilters: \[[^\]]*= data", plan)
    assert "ReadSchema: struct<user_id:string,data_volume_mb:double>" in plan


def test_rating_does_not_broadcast_large_lookups(
    spark, awkward_dir, as_if_large, explain
):
    plan = explain(REPORTS["reported_charges"](spark, awkward_dir))
    assert "Broadcast" not in plan and "_salt" in plan


@pytest.mark.parametrize(
    ("threshold", "strategy"),
    [(8000, "BroadcastHash"), (7999, "ShuffledHash"), (999, "SortMerge")],
)
def test_lookup_size_determines_join_strategy(spark, explain, threshold, strategy):
    fact_df = spark.range(100_000)
    lookup_8000_bytes_df = spark.range(1000)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    ):
        assert strategy in explain(join_lookup(fact_df, lookup_8000_bytes_df, ["id"]))


@pytest.mark.parametrize("source", ["id", "id % 2"], ids=["no hub", "hubs"])
def test_graph_iteration_shuffles_nodes_but_not_edges(
    spark, as_if_large, explain, source
):
    edges_df = materialize(
        spark.range(200).selectExpr(f"{source} AS src", "id + 1 AS dst"), "edges"
    )
    with Adjacency(edges_df) as adjacency:
        plan = explain(adjacency.follow(spark.range(200).toDF("node")))
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, explain):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        explain(REPORTS["top_spenders"](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "cheapest_plan",
        "field_quality_profile",
        "rate_per_started_minute",
        "rate_pooled_allowance",
        "rating_audit_trail",
        "record_reconciliation",
        "rerate_next_tariff",
        "rate_with_tariff_changes",
        "unknown_callee_exposure",
    ],
)
def test_complex_plans_avoid_udfs_and_cross_joins_and_fit_jit_limit(
    spark, sample_dir, explain, name
):
    result_df = REPORTS[name](spark, sample_dir)
    assert not re.search("Python|Cartesian|NestedLoop", explain(result_df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(result_df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_skewed_allowance_pools_do_not_recompute_mean_volumes(
    spark, awkward_dir, as_if_large, explain
):
    plan = explain(REPORTS["rate_pooled_allowance"](spark, awkward_dir))
    assert (
        "hot-slices" in plan
        and "sum(volume" not in plan
        and plan.count("cdr_history") == 1
    )


def test_anomaly_ranking_is_distributed_at_any_input_size(
    spark, awkward_dir, either_size, explain
):
    plan = explain(REPORTS["score_usage_anomalies"](spark, awkward_dir))
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert "hot-slices" in plan and all(
        "HashAggregate(keys=[_slice" in child for child in single_partition_inputs
    )


@pytest.mark.parametrize(
    ("threshold", "strategy"), [("1m", "BroadcastNestedLoop"), ("10", "Cartesian")]
)
def test_tariff_coverage_cross_join_respects_broadcast_threshold(
    spark, sample_dir, explain, threshold, strategy
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = explain(REPORTS["tariff_coverage"](spark, sample_dir))
    assert re.findall("BroadcastNestedLoop|Cartesian|Python|Generate", plan) == [
        strategy
    ]


def test_detects_thousands_of_hot_keys(spark):
    df = spark.range(25_000).select((col("id") % 2_500).alias("key"))
    with session_settings(
        spark, {HOT_KEY_SETTING: "10", "spark.sql.shuffle.partitions": "1000"}
    ):
        is_hot_key = build_hot_key_filter(df, ["key"])
    assert df.where(~is_hot_key).isEmpty()


def test_reusable_lookup_is_not_reshuffled(spark, lopsided, explain):
    lookup = ReusableLookupJoin(
        spark.range(1000).toDF("key"), ["key"], "inner", lopsided
    )
    assert explain(lookup.join(lopsided)).count("ENSURE_REQUIREMENTS") == 1
    assert largest_partition_share(lookup.join(lopsided)) < 0.3
    lookup.release()


@pytest.mark.parametrize("single", [0, 23_999], ids=["called first", "called back"])
def test_skewed_caller_callee_pair_is_spread_across_partitions(spark, lopsided, single):
    calls_df = spark.range(0, 24_000, 1, 16).selectExpr(
        *(
            "id AS message_id",
            "timestamp_millis(id) AS event_ts",
            "1 AS duration_sec",
            "true AS is_new",
        ),
        *(
            f"if(id = {single}, 'a', 'b') AS caller_id",
            f"if(id = {single}, 'b', 'a') AS callee_id",
        ),
    )
    pairs_df = match_returned_calls(calls_df, 900)
    assert pairs_df.count() == 23_999 and largest_partition_share(pairs_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(0, 1000, 3).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    assert_same_rows(
        join_lookup(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, lopsided):
    lookup_df = spark.range(1000).toDF("key")
    assert largest_partition_share(lopsided.join(lookup_df, "key")) > 0.5
    assert largest_partition_share(join_lookup(lopsided, lookup_df, ["key"])) < 0.3


def test_running_total_avoids_skew_and_matches_window_function(lopsided):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = with_preceding_sum(lopsided, "before", lit(2), ["key"], ["n"])
    assert_same_rows(
        totals_df, lopsided.withColumn("before", 2 * count("*").over(preceding_window))
    )
    assert largest_partition_share(totals_df.where("before >= 0")) < 0.11


def test_last_preceding_value_forward_fills_across_all_null_slices(spark, as_if_large):
    df = spark.range(900).select(
        when(col("id") < 700, None).otherwise(1).alias("key"), "id"
    )
    sparse_value = when(col("id").isin(5, 650, 890), col("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_last_preceding_value(
        df, "last", sparse_value, ["key"], [desc("id")]
    )
    assert_same_rows(
        actual_df,
        df.withColumn(
            "last", last(sparse_value, ignorenulls=True).over(preceding_window)
        ),
    )


def test_prefilter_reduces_candidates_and_preserves_top_n(spark):
    group_key = when(col("id") < 9, "tiny").when(col("id") < 5000, "large")
    input_df = spark.range(20_000).select(
        group_key.alias("key"), nullifzero(F.hash("id") % 900).alias("n")
    )
    candidates_df = prefilter_smallest_n(input_df, ["key"], col("n"), 10, fraction=0.1)
    assert candidates_df.count() < 500
    order_by = [asc_nulls_last("n")]
    assert_same_rows(
        *(
            top_n_per_group(df, ["key"], order_by, 10, "place")
            for df in (candidates_df, input_df)
        )
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    configured_session = make_cluster_session(
        {CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "work").startswith(
        "hdfs:///shared/airtally/work-"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        new_scratch_path(make_cluster_session({}), "work")

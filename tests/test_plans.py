"""The physical plans: pruned scans, one shuffle per view, no Python in the hot path."""

from contrail.operators import events as ev
from contrail.operators import views
from contrail.plans import history, live, serving
from contrail.plans.history import history_lines


def executed_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_batch_views_scan_and_shuffle_the_input_once(spark, test_data_dir):
    lines = spark.read.parquet(f"{test_data_dir}/sf0.001/history_lines.parquet")
    df = views.batch_views(ev.typed_events(ev.history_records(lines)))
    plan = executed_plan(df)
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan


def test_plans_do_not_depend_on_the_size_of_the_scan(spark, test_data_dir):
    df = views.batch_views(ev.typed_events(ev.history_records(history_lines(spark, f"{test_data_dir}/sf0.001"))))
    plan = executed_plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "RoundRobinPartitioning" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<value:string>" in plan


def test_scans_read_only_the_needed_columns(spark, test_data_dir):
    d = f"{test_data_dir}/sf0.001"
    assert "ReadSchema: struct<value:string>" in executed_plan(history.avg_delay_by_airline(spark, d))
    assert "ReadSchema: struct<value:binary>" in executed_plan(live.stream_counter_reconciliation(spark, d))


def test_cutover_filter_reaches_the_topic_scan(spark, test_data_dir):
    plan = executed_plan(serving.merge_batch_and_speed(spark, f"{test_data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(timestamp,2026-03-16" in plan


def test_no_python_evaluation_in_any_batch_plan(spark, test_data_dir):
    d = f"{test_data_dir}/sf0.001"
    for df in (
        history.typed_history_events(spark, d),
        live.payload_routes(spark, d),
        live.typed_live_events(spark, d),
        serving.route_lookup_merged(spark, d),
    ):
        plan = executed_plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rejected_requests_never_enter_the_join(spark, test_data_dir):
    plan = executed_plan(serving.route_lookup_live(spark, f"{test_data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(origin), IsNotNull(destination)]" in plan
    assert "PushedFilters: [Or(IsNull(origin),IsNull(destination))]" in plan


def test_filters_on_parsed_fields_do_not_parse_again(spark, test_data_dir):
    d = f"{test_data_dir}/sf0.001"
    for df in (
        history.windowed_route_counts(spark, d),
        history.cancelled_history_events(spark, d),
        live.live_windowed_route_counts(spark, d),
    ):
        plan = executed_plan(df)
        filters = [line for line in plan.splitlines() if "Filter " in line]
        assert filters and not any("from_json(" in line for line in filters), plan

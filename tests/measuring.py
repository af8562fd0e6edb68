"""Helpers for counting scanned, broadcast and shuffled rows using Spark SQL metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def count_scanned_rows(
    spark: SparkSession, description_filter: str, action: Callable[[], object]
) -> int:
    """Run `action` and return the output row count of scans whose description contains `description_filter`."""
    return _sum_plan_metric(
        spark, "Scan", "number of output rows", action, description_filter
    )


def count_broadcast_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows broadcast."""
    return _sum_plan_metric(spark, "BroadcastExchange", "number of output rows", action)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written."""
    return _sum_plan_metric(spark, "Exchange", "shuffle records written", action)


def _sum_plan_metric(
    spark: SparkSession,
    node_prefix: str,
    metric_name: str,
    action: Callable[[], object],
    description_filter: str = "",
) -> int:
    """Run `action` and sum a metric over the plan nodes matching a name prefix and a description substring."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_execution_id = run_marker_query()
    result = action()
    if isinstance(result, DataFrame):
        result.write.format("noop").mode("append").save()
    counts = {}
    for execution_id in range(start_execution_id + 1, run_marker_query()):
        if status_store.execution(execution_id).isEmpty():
            continue
        nodes = [
            node
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if node.name().startswith(node_prefix)
        ]
        metrics = [
            metric
            for node in nodes
            if description_filter in node.desc()
            for metric in as_java(node.metrics())
        ]
        accumulator_ids = {
            metric.accumulatorId() for metric in metrics if metric.name() == metric_name
        }
        values = (
            as_java(status_store.executionMetrics(execution_id).toSeq())
            if accumulator_ids
            else []
        )
        counts |= {
            pair._1(): int(pair._2().replace(",", ""))
            for pair in values
            if pair._1() in accumulator_ids
        }
    return sum(counts.values())

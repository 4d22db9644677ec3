"""Output row counts for executed Spark plan nodes."""

from contextlib import contextmanager


@contextmanager
def rows_made_by(spark, node_suffix):
    """Capture the output row count of each plan node run in the block whose name ends with ``node_suffix``.

    The yielded list is only populated when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    yield row_counts
    for execution_id in get_execution_ids() - previous_ids:
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toList())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().endswith(node_suffix):
                metric_ids = (
                    m.accumulatorId()
                    for m in as_java(node.metrics())
                    if m.name() == "number of output rows"
                )
                row_counts += [
                    int(metric_values.get(metric_id, "0").replace(",", ""))
                    for metric_id in metric_ids
                ]

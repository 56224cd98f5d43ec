"""Helpers for inspecting query plans, shuffle metrics and per-stage task counts."""

from contextlib import contextmanager


def measure_shuffle_rows(df):
    """Execute ``df`` and return the column names and row count of each shuffle."""
    return [
        (list(node.schema().names()), _get_metric(node, "shuffleRecordsWritten"))
        for node in _execute_and_get_exchanges(df)
    ]


def measure_shuffle_bytes(df):
    """Execute ``df`` and return the total compressed shuffle write size in bytes."""
    return sum(
        _get_metric(node, "shuffleBytesWritten")
        for node in _execute_and_get_exchanges(df)
    )


def measure_buffered_rows(df):
    """Execute ``df`` and return the number of rows buffered in memory by shuffle writers."""
    return sum(
        _get_metric(node, "shuffleRecordsWritten")
        for node in _execute_and_get_exchanges(df)
        if "Bypass"
        not in node.shuffleDependency().shuffleHandle().getClass().getSimpleName()
    )


def measure_sort_rows(df):
    """Execute ``df`` and return the input row count of each Sort operator."""
    metric_names = ("numOutputRows", "shuffleRecordsWritten")
    return [
        next(
            _get_metric(node, name)
            for node in _walk_plan(sort)
            for name in metric_names
            if node.metrics().contains(name)
        )
        for sort in _execute_and_get_nodes(df)
        if sort.nodeName() == "Sort"
    ]


def get_task_counts(spark, job_group):
    """Return the distinct task counts across the stages of a job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return {stage.numTasks for stage in stages if stage}


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the operator names of each query in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    plans, previous_id = [], get_last_execution_id()
    yield plans
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        plans.append(
            [nodes.apply(index).name().strip() for index in range(nodes.size())]
        )


def _execute_and_get_nodes(df):
    df.collect()
    return _walk_plan(df._jdf.queryExecution().executedPlan())


def _execute_and_get_exchanges(df):
    return (
        node for node in _execute_and_get_nodes(df) if node.nodeName() == "Exchange"
    )


def _get_metric(node, name):
    return node.metrics().apply(name).value()


def _walk_plan(node):
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    if name.endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))

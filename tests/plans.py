"""Test helpers for inspecting executed Spark physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UNSCALABLE_PLAN_PATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python on the executors": r"EvalPython|InPandas|InArrow",
    "a window over all rows": r"windowspecdefinition\((specifiedwindowframe|[^,]+ NULLS )",
}


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with every plan the block executed, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sql("SELECT 1 WHERE false").collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    plans, start_id = [], get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(start_id + 1, get_last_execution_id())
    )
    plans += [
        execution.get().physicalPlanDescription() or ""
        for execution in executions
        if execution.isDefined()
    ]


@contextmanager
def unscalable_operators(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the unscalable operators the block executed."""
    violations = []
    with executed_plans(spark) as plans:
        yield violations
    violations += [
        description
        for description, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, "".join(plans))
    ]


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the local session so far."""
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


def find_file_scans(plans: list[str], location: str) -> list[str]:
    """Return the details of every file scan of `location`, ignoring AQE initial plans."""
    scans = []
    for plan in plans:
        final_plan = re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan)
        scan_node_ids = tuple(set(re.findall(r"Scan \w+ +(\(\d+\))", final_plan)))
        nodes = (node.strip() for node in plan.split("\n\n"))
        scans += [node for node in nodes if node.startswith(scan_node_ids)]
    return [
        scan for scan in scans if re.search(f"Location: .*{re.escape(location)}", scan)
    ]

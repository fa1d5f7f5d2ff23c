"""Shuffle and broadcast metrics from a job's executed plans."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row

from tests.support import rows


class PlanMetrics:
    """Track collected DataFrames in ``frames`` and expose their physical plan metrics."""

    def __init__(self):
        self.frames: list[DataFrame] = []

    def rows(self, df: DataFrame) -> list[Row]:
        self.frames.append(df)
        return rows(df)

    def metric(self, operator: str, metric_name: str) -> list[int]:
        plans = (df._jdf.queryExecution().executedPlan() for df in self.frames)
        nodes = (
            node
            for plan in plans
            for node in _walk_plan(plan)
            if node.nodeName() == operator
        )
        return [node.metrics().apply(metric_name).value() for node in nodes]


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))

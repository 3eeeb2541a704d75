"""Helpers for reading shuffle sizes from the metrics of executed plans."""

from typing import NamedTuple

from dinelens.sources import storage
from tests.helpers import collect_tuples


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def run_with_shuffle_metrics(compute, monkeypatch):
    """Return the rows of ``compute()`` and the shuffle metrics for its plan and every materialized step."""
    original_write, shuffles = storage.write_new, []

    def collect_with_metrics(df):
        rows = collect_tuples(df)
        shuffles.extend(_iter_shuffles(df._jdf.queryExecution().executedPlan()))
        return rows

    def write_with_metrics(df, *args):
        result = original_write(df, *args)
        collect_with_metrics(df)
        return result

    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_new", write_with_metrics)
        return collect_with_metrics(compute()), shuffles


def _iter_shuffles(plan):
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_shuffles(plan.plan())
    elif name == "Exchange":
        yield ShuffleMetrics(
            *(
                plan.metrics().apply(metric).value()
                for metric in ("shuffleRecordsWritten", "dataSize")
            )
        )
    children = plan.children()
    for i in range(children.size()):
        yield from _iter_shuffles(children.apply(i))

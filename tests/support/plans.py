"""Helpers for inspecting shuffles in physical plans."""

from contextlib import contextmanager


@contextmanager
def settings(spark, changed):
    """Give the session other settings until the block ends."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffled_columns(df):
    """Return the column names of each shuffle in the initial plan, before adaptive query execution."""

    def seq_to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def iter_shuffles(node):
        if node.nodeName() == "Exchange":
            yield [column.name() for column in seq_to_list(node.output())]
        for child in seq_to_list(node.children()):
            yield from iter_shuffles(child)

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        iter_shuffles(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )

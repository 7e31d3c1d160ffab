from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def get_max_task_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition in the final stage."""
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    )
    return max(partition_sizes.field("counts").to_pylist())


def get_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute `df` and return the column names and row count of each shuffle in its plan."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((list(node.schema().fieldNames()), row_count))
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return shuffles

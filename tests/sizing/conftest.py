import pytest

from tests.helpers import session_settings


@pytest.fixture
def small_tasks(spark):
    """Lower the per-task value limit so that even a small table needs many partitions."""
    with session_settings(spark, {"spark.clickodds.maxTaskValues": 10_000}):
        yield


@pytest.fixture
def no_automatic_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def clicks(spark):
    """Return 10,000 synthetic clicks on the target day, with uniformly distributed keys."""
    return spark.range(10_000, numPartitions=1).selectExpr(
        "id AS instance_id",
        "id * 7919 % 86400 AS context_timestamp",
        "id % 5003 AS user_id",
        "id % 1009 AS item_id",
        "id % 211 AS shop_id",
        "id % 101 AS item_brand_id",
        "7 AS day",
        "0 AS is_trade",
    )


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Record the physical plan of every collect, count and checkpoint that the test triggers."""
    dataframe_cls, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    for name in ("collect", "count", "checkpoint"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    return plans

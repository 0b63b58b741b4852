"""The physical plans keep the properties the jobs rely on at scale."""
from tickhouse.operators.alerts import watchlist_alert_backtest
from tickhouse.plans import queries
from tests.util import gold_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_is_parsed_once_per_message(spark, data_root):
    text = plan(queries.window_metrics(spark, f"{data_root}/sf0.01"))
    assert text.count("from_json") == 1
    assert "Python" not in text


def _batch_jobs():
    import inspect

    helpers = {"tick_records", "silver", "gold", "gold_flat", "stored_gold", "stored_gold_flat"}
    return sorted(
        name for name, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and not name.startswith("_") and name not in helpers
        and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
    )


def test_no_job_plans_a_cross_join_or_python(spark, data_root):
    banned = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")
    for name in _batch_jobs():
        text = plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
        assert not [b for b in banned if b in text], name


def test_alerts_are_worded_before_they_meet_the_watchlists(spark):
    """A shuffle lies between the two; without one, Spark words a window again for every list."""
    gold = gold_rows(spark, [("bitcoin", 0, 60, 100.0, 90.0, 110.0)])
    lists = spark.createDataFrame([(n, "bitcoin") for n in range(3)], "watchlist_id long, coin_id string")
    alerts = watchlist_alert_backtest(gold, lists)
    assert alerts.count() == 3
    plan = alerts._jdf.queryExecution().sparkPlan().toString()
    assert "Volatility Alert" in plan.split("REPARTITION_BY_COL")[1]

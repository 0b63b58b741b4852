import os

from tickhouse.sources.commits import committed_steps, read_committed, write_once


def test_a_committed_step_is_reused_and_a_dead_attempt_ignored(spark, scratch):
    base = scratch + "/step"
    os.makedirs(base + "/attempt=0dead")
    open(base + "/attempt=0dead/part-0.parquet", "w").close()
    assert read_committed(spark, base) is None
    first = write_once(spark.range(3), base)
    again = write_once(spark.range(100), base)
    assert sorted(r.id for r in first.collect()) == sorted(r.id for r in again.collect()) == [0, 1, 2]


def test_committed_steps_lists_one_attempt_per_step(spark, scratch):
    for n in (0, 1):
        write_once(spark.range(n, n + 1), f"{scratch}/root/batch={n}")
    os.makedirs(f"{scratch}/root/batch=2/attempt=x")
    steps = committed_steps(spark, f"{scratch}/root")
    assert len(steps) == 2
    assert sorted(r.id for r in spark.read.parquet(*steps).collect()) == [0, 1]

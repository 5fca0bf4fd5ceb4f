import random

from lodestar.operators.versions import latest_versions, merge_latest

SCHEMA = "k int, v1 int, v2 string, payload string"


def test_merge_in_any_batches_equals_one_run(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, *range(30)]), rnd.randint(0, 5), rnd.choice("ab"), rnd.choice(["x", "y", None]))
            for _ in range(400)]
    whole = latest_versions(spark.createDataFrame(rows, SCHEMA), "k", ["v1", "v2"])
    rnd.shuffle(rows)
    cut = [0, 90, 91, 250, 400]
    current = latest_versions(spark.createDataFrame(rows[:90], SCHEMA), "k", ["v1", "v2"])
    for a, b in zip(cut[1:], cut[2:]):
        batch = spark.createDataFrame(rows[a:b], SCHEMA)
        current = merge_latest(current, batch, "k", ["v1", "v2"])
    assert current.count() == whole.count() == len({r[0] for r in rows if r[0] is not None})
    assert current.exceptAll(whole).count() == 0

"""Changes between two versions of a table turn the old one into the new one."""

from __future__ import annotations

import random
from collections import Counter

from retail_star.operators.changes import apply_changes, row_changes


def test_changes_give_the_new_version_without_counting_rows_that_stay(spark):
    pick = random.Random(3)
    rows = lambda n: [(pick.choice([None, "a", "b"]), pick.choice([None, 0.0, -0.0, 1.5]), pick.randrange(4)) for _ in range(n)]
    first, second = rows(60), rows(50)
    schema = "text string, price double, n bigint"
    old, new = spark.createDataFrame(first, schema), spark.createDataFrame(second, schema)
    found = apply_changes(old, row_changes(old, new))
    assert Counter(map(tuple, found.collect())) == Counter(second)
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()

"""What later runs must leave alone: ids that events name, and committed runs; all request bodies are made up."""

from __future__ import annotations

import datetime as dt
import random

from tourbillon.plans import shop_job


def test_first_free_range_equals_a_search(spark):
    rng = random.Random(2)
    for used in [[], [100], [99, 104], [rng.randrange(90, 200) for _ in range(60)], [(1 << 63) - 1, 101]]:
        ids = spark.createDataFrame([(i,) for i in [*used, None]], "customer_id long")
        wanted = next(s for s in range(100, 10_000, 4) if not any(s <= i < s + 4 for i in used))
        assert shop_job.first_free_range(ids, 100, 4) == wanted

"""CSV ingest and export round trips with odd rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from pyspark.sql import types as T


def test_parallel_jobs_publish_side_by_side(spark, sf001):
    """Jobs that publish the same tables at once all succeed, and earlier results stay readable."""
    from concurrent.futures import ThreadPoolExecutor

    from civicsift import jobs

    held = jobs.clean_local_authorities(spark, sf001)
    published = [jobs.clean_local_authorities, jobs.clean_region, jobs.quarantine_invalid_projects, jobs.publish_spending_by_year]
    with ThreadPoolExecutor(len(published)) as pool:
        counts = list(pool.map(lambda job: job(spark, sf001).count(), published))
    assert all(counts) and held.count() == counts[0]


def shuffled_bytes(df) -> int:
    """What the shuffles of ``df`` have written, once it has run without adaptive execution."""
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().get("dataSize").get().value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total

"""Tables of parts: changes, removals and NULL keys, over more changes than the folders that are kept."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from civicsift.sources import parts

SCHEMA = "k int, day int, v int, gone boolean"


def test_many_changes_equal_a_dictionary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "MOST_FOLDERS", 3)
    pick, root, want, folders = random.Random(5), str(tmp_path), {}, []
    for _ in range(7):
        keys = pick.sample([None, *range(12)], 3)
        rows = [(k, (k or 0) % 4, pick.randint(0, 99), pick.random() < 0.3) for k in keys]
        changes = spark.createDataFrame(rows, SCHEMA)
        touched = parts.upsert_parts(changes, ["k"], F.col("day"), root, removed="gone")
        assert {str(r[1]) for r in rows} <= set(touched)
        for k, day, v, gone in rows:
            want.pop(k, None)
            if not gone:
                want[k] = (day, v)
        got = parts.read_parts(spark, root, changes.drop("gone").schema)
        assert {r.k: (r.day, r.v) for r in got.collect()} == want and got.count() == len(want)
        folders.append(len(set(parts.current_parts(spark, root).values())))
    assert max(folders) <= 3
    assert parts.upsert_parts(changes.limit(0), ["k"], F.col("day"), root, removed="gone") == []

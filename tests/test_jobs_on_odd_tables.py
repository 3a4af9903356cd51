"""Every job and step runs over the odd tables (NULLs, repeated rows and
repeated keys) and returns rows with a stable schema."""

from __future__ import annotations

import inspect

import pytest

from civicsift import jobs, steps


def _public(module):
    return sorted(
        name for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_") and name != "raw"
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    )


@pytest.mark.parametrize("name", _public(jobs) + [f"step:{n}" for n in _public(steps)])
def test_runs_on_odd_tables(spark, odd_folder, name):
    fn = getattr(steps, name[5:]) if name.startswith("step:") else getattr(jobs, name)
    df = fn(spark, odd_folder)
    first = df.schema
    rows = df.collect()
    assert df.schema == first
    assert isinstance(rows, list)

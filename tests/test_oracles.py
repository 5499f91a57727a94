"""Each report job against an independent DuckDB statement of its result.

A plan module states a job ``<name>_job`` and, where SQL can say what it
returns, a constant ``<NAME>_SQL`` over the raw tables.  Every such pair is
run at sf0.01 and on the odd tables (nulls, repeats, malformed text).
"""

import importlib
import os
import pkgutil

import pytest

import playlens.plans
from tests.oracle import assert_matches


def _cases():
    cases = []
    for info in pkgutil.iter_modules(playlens.plans.__path__):
        mod = importlib.import_module(f"playlens.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                job = getattr(mod, attr[:-4].lower() + "_job", None)
                if job is not None:
                    cases.append((job, getattr(mod, attr)))
    return cases


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_matches(job(spark, root), sql, root)

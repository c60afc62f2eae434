"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

import importlib
import importlib.util
import re

import pytest

from tests.support import assert_matches_sql, physical_plan
from wardlens.catalog import discover_jobs


def _load_sql_definitions() -> dict[str, str]:
    """Map each job name to the matching upper-case constant in its sibling ``_sql`` module, if there is one."""
    definitions = {}
    for name, job in discover_jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            definitions[name] = sql
    return definitions


SQL_DEFINITIONS = _load_sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_sql_definition(spark, messy_dir, name):
    result = discover_jobs()[name](spark, messy_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
    assert_matches_sql(result, messy_dir, SQL_DEFINITIONS[name])

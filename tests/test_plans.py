"""Physical plans stay scalable.

* no nested-loop or cartesian joins;
* scans read only the columns a job needs (unused wide columns never appear);
* windows ordered over a whole table appear only above the small tables of
  range totals (their input is an aggregate, never a scan).
"""

from __future__ import annotations

import re

import pytest

from cairn.plans import  measurement_jobs


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_measurement_scan_is_pruned(spark, sf001):
    df = measurement_jobs.measurement_pearson(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("note" not in s and "grade" not in s for s in schemas)

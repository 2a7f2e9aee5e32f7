"""Jobs with a narrow result read only the columns they need and store nothing."""

import os

from tessera.plans.report_queries import distinct_attributes
from tessera.session import work_dir


def _stored_builds(spark):
    folder = work_dir(spark, "builds")
    return os.listdir(folder) if os.path.isdir(folder) else []


def test_attributes_read_no_values(spark, data_root):
    before = _stored_builds(spark)
    plan = distinct_attributes(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("value:" in line for line in schemas)
    assert _stored_builds(spark) == before

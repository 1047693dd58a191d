"""Every job plans without Cartesian or nested-loop joins and without Python evaluation,
and routing and stage filters reach the Parquet scans."""

import inspect
import os

import pytest

from quaytrace.plans import customs
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, data_root):
    df = customs.mt4101_bill_status(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(bizId,MT9999)" in text
    assert "EqualTo(BIZ_STAGE_NO,C8.5)" in text

"""Plan checks: the main jobs stay in the JVM and never funnel all rows into one task."""

import contextlib
import io
import re

import pytest

from quayside import jobs
from quayside.plans import cleaning
from quayside.sources.tables import FEATURE_INPUTS, read_tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    text = out.getvalue()
    return text[text.index("== Physical Plan =="):]


def test_cleaned_rows_are_grouped_by_key_without_another_shuffle(spark, sf0001):
    customers = read_tables(spark, sf0001, ["customers"])["customers"]
    plan = _plan(cleaning.clean_customers(customers).groupBy("customer_id").count())
    assert plan.count("Exchange hashpartitioning") == 1

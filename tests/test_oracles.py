"""Each job against its plain-SQL statement, on a regular and a deliberately dirty folder."""

import os

import pytest

from tests.oracle import assert_same
from tidewater.plans import  combined_sql
from tidewater.plans import  prices


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_failures_match_sql_but_for_the_wording(spark, root, folder):
    path = os.path.join(root, folder)
    failures = prices.price_api_failures(spark, path)
    assert failures.filter("coalesce(error_msg, '') = ''").isEmpty()
    assert_same(failures.drop("error_msg"), path, combined_sql.PRICE_API_FAILURES_SQL)

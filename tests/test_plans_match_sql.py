import pytest

from quayside.plans import all_plans
from quayside.plans.sql import plan_sql
from tests.tables import assert_matches_sql


@pytest.mark.parametrize("name", plan_sql())
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(all_plans()[name](spark, data_dir), data_dir, plan_sql()[name])

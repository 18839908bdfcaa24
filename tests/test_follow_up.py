"""Survival, days at home and compared mortality."""

from __future__ import annotations

import pytest

from neurocohort import jobs
from neurocohort.plans import follow_up
from tests.helpers import assert_matches_sql

QUERIES = {
    "days_at_home": follow_up.DAYS_AT_HOME_SQL,
    "group_survival_curves": follow_up.GROUP_SURVIVAL_CURVES_SQL,
    "unit_standardised_mortality": follow_up.UNIT_STANDARDISED_MORTALITY_SQL,
    "icu_ward_matched_mortality": follow_up.ICU_WARD_MATCHED_MORTALITY_SQL,
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, medium, name):
    assert_matches_sql(getattr(jobs, name)(spark, medium), QUERIES[name], medium)

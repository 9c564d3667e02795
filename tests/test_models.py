"""Hospital models on made-up measures whose answer is known."""

from __future__ import annotations

import numpy as np
import pytest

from carepulse.plans import jobs

VALUES = "facility_id string, kind string, measure string, value double"


@pytest.mark.parametrize("name", ["hospital_peer_groups", "star_rating_model", "rating_imputation", "penalty_risk_model"])
def test_models_on_odd_rows(spark, odd_dir, name):
    assert getattr(jobs, name)(spark, odd_dir).count() > 0

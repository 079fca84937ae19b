"""Daily tracker ranges against hulls computed directly from the clean reports."""

from __future__ import annotations

import time

import numpy as np
import pytest
from geoweave.plans import ranges
from geoweave.plans import tables as tb


def test_concave_ranges_lie_within_convex_ranges(spark, tiny):
    conv = {(r.device_id, r.day): r.area_deg2 for r in ranges.device_range_hulls(spark, tiny).collect()}
    conc = ranges.device_concave_ranges(spark, tiny).collect()
    assert {(r.device_id, r.day) for r in conc} == set(conv)
    for r in conc:
        assert r.area_deg2 <= conv[(r.device_id, r.day)] * (1 + 1e-9) + 1e-15

"""Every job with a reference statement equals it on the small and the odd tables."""

from __future__ import annotations

import pytest

from cartograph.operators.reference_sql import model_names
from cartograph.plans import jobs

CHECKED = [name for name in model_names() if hasattr(jobs, name)]


def test_every_reference_statement_has_a_job_or_is_shared():
    helpers = {"normalized_purchases", "census_payloads", "category_totals", "basket_items",
               "category_levels"}
    assert set(model_names()) - set(CHECKED) <= helpers

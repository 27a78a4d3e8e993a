"""Approximate jobs against exact brute-force answers within their error bounds."""

from __future__ import annotations

import math

import pytest

from table_checks import duck_for, normalized, tables_dir
from ratelens.plans import approximate as ap


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_are_exactly_the_words_above_support(spark, folder):
    path = tables_dir(folder)
    got = normalized([tuple(r) for r in ap.run_frequent_words_approx(spark, path).collect()])
    want = normalized(duck_for(path).execute(ap.FREQUENT_WORDS_APPROX_SQL).fetchall())
    assert got == want and len(got) > 0

"""The anonymous export and the review digest: details shared by enough raters, plain versions."""

from __future__ import annotations

from collections import Counter

import pytest

from table_checks import assert_same_rows, duck_for, tables_dir
from ratelens.plans import review_digest as rd
from ratelens.sources.tables import REVIEWS_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_digest_matches_reference_sql(spark, folder):
    path = tables_dir(folder)
    assert_same_rows(rd.run_aspect_review_digest(spark, path), duck_for(path), rd.ASPECT_REVIEW_DIGEST_SQL)


def test_digest_ranks_equal_texts_once(spark):
    # reviews made up for the test
    texts = ["phòng sạch đẹp", "phòng sạch đẹp", "phòng sạch", "ồn", "the", None]
    reviews = spark.createDataFrame([(i, text, None, None, " Positive", i) for i, text in enumerate(texts)], REVIEWS_SCHEMA)
    got = rd.aspect_review_digest(reviews, spark.createDataFrame([("the",)], "word string")).collect()
    mean = (3 + 3 + 2 + 1) / 4
    assert [(r.aspect, r["rank"], r.line_no) for r in got] == [(None, 1, 0), (None, 2, 2), (None, 3, 3)]
    assert [round(r.score, 9) for r in got] == [round(2 * shared / 4 / (size + mean), 9) for shared, size in ((8, 3), (6, 2), (1, 1))]


def details_kept_plainly(raters: dict[str, tuple], k: int) -> dict[str, tuple]:
    kept, left = {}, dict(raters)
    for count in (4, 3, 2):
        alike = Counter(details[:count] for details in left.values())
        done = {user: details[:count] + (None,) * (4 - count) for user, details in left.items() if alike[details[:count]] >= k}
        kept |= done
        left = {user: details for user, details in left.items() if user not in done}
    return kept | {user: (None,) * 4 for user in left}

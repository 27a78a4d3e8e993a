"""Blocked running windows give the same rows whatever the block size, so a
movie or file with very many lines can be spread over many tasks."""

from __future__ import annotations

from table_checks import normalized, tables_dir
from ratelens.plans import catalog
from ratelens.sources.tables import Tables


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_catalog_versions_do_not_depend_on_block_size(spark):
    movies = Tables(spark, tables_dir("odd")).movies
    assert _rows(catalog.movie_catalog_versions(movies, block_lines=3)) == \
        _rows(catalog.movie_catalog_versions(movies))


def test_late_lines_do_not_depend_on_block_size(spark):
    ratings = Tables(spark, tables_dir("odd")).ratings
    assert _rows(catalog.out_of_order_rating_lines(ratings, block_lines=7)) == \
        _rows(catalog.out_of_order_rating_lines(ratings))


def test_history_extended_by_later_lines_equals_history_of_all_lines(spark):
    movies = Tables(spark, tables_dir("odd")).movies
    cut = movies.agg({"line_no": "max"}).first()[0] // 2
    first, later = movies.where(f"line_no <= {cut}"), movies.where(f"line_no > {cut}")
    extended = catalog.extend_catalog_history(catalog.movie_catalog_versions(first), later)
    assert _rows(extended) == _rows(catalog.movie_catalog_versions(movies))

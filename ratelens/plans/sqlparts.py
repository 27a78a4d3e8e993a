"""Shared pieces of the DuckDB reference SQL that tests compare jobs with.

The reference SQL reads the raw tables as views named ``ratings``, ``movies``,
``users``, ``reviews`` and ``stopwords`` and states each result plainly,
without regard for speed.
"""

from __future__ import annotations


def trim(expr: str) -> str:
    """Trim characters up to U+0020 from both ends."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def is_decimal(expr: str) -> str:
    return f"coalesce(regexp_full_match({trim(expr)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)"


def genre_items(expr: str) -> str:
    field = trim(expr)
    return (f"CASE WHEN {field} IS NULL THEN NULL "
            f"WHEN regexp_full_match({field}, '[|]+') THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({field}, '[|]+$', ''), '|') END")


def age_band(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL OR {expr} = -1 THEN NULL WHEN {expr} <= 18 THEN '0-18' "
            f"WHEN {expr} <= 35 THEN '18-35' WHEN {expr} <= 50 THEN '35-50' ELSE '50+' END")


def whole_number(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({trim(expr)}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({trim(expr)} AS INTEGER) END")


COUNTED = f"""counted AS (
  SELECT {trim('user_id')} AS user_id, {trim('movie_id')} AS movie_id,
         TRY_CAST({trim('rating')} AS DOUBLE) AS rating, ts, source_file, line_no
  FROM ratings WHERE {is_decimal('rating')})"""

CURRENT_MOVIES = f"""cur_movies AS (
  SELECT {trim('movie_id')} AS movie_id, title, genres, line_no FROM movies
  QUALIFY row_number() OVER (PARTITION BY {trim('movie_id')} ORDER BY line_no DESC) = 1)"""

CURRENT_USERS = f"""cur_users AS (
  SELECT {trim('user_id')} AS user_id, {trim('gender')} AS gender,
         {whole_number('age')} AS age, {trim('occupation')} AS occupation,
         {trim('zip')} AS zip, line_no FROM users
  QUALIFY row_number() OVER (PARTITION BY {trim('user_id')} ORDER BY line_no DESC) = 1)"""

def clean_text(expr: str) -> str:
    """Lower-cased text without digits and the marks that cleaning deletes."""
    return f"""regexp_replace(lower({expr}), '[0-9,.&@!%+/\\\\?'':()>^~*#=\\[\\]{{}}"-]', '', 'g')"""


CLEAN_WORDS = f"""words AS (
  SELECT w.word, r.category, r.aspect, r.sentiment, r.id, r.line_no, r.rid
  FROM (SELECT *, row_number() OVER () AS rid FROM reviews) r,
       unnest(string_split({clean_text('r.review')}, ' ')) AS w(word)
  WHERE w.word <> '' AND w.word NOT IN (SELECT word FROM stopwords))"""


def two_decimals(total: str, n: str) -> str:
    """total / n printed with two decimals, half rounded up.

    Exact for sums of half-point ratings: 200 * total is then a whole number.
    """
    return (f"printf('%.2f', CAST((CAST(round(200 * ({total})) AS BIGINT) + ({n})) "
            f"// (2 * ({n})) AS DOUBLE) / 100)")

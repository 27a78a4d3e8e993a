"""Review cleaning and number parsing agree with plain-Python versions on
generated strings, including marks, digits, tabs, accents and emoji."""

from __future__ import annotations

import re

from hypothesis import given, settings, strategies as st

from ratelens.functions.numeric import is_finite_decimal
from ratelens.functions.text import text_words

MARKS = set(",.&@!%+/\\?':()>^~*#=[]{}\"-")
ALPHABET = st.sampled_from(list("abcXYZ áàảãạăắằẳẵặâấầẩẫậđéèẻẽẹêếềểễệÔỚ 0189\t$;<_`|")
                           + sorted(MARKS) + ["😀"])


def python_words(text):
    if text is None:
        return []
    lowered = text.lower()
    kept = "".join(ch for ch in lowered if not (ch in MARKS or "0" <= ch <= "9"))
    return [w for w in kept.split(" ") if w != ""]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=40), min_size=60, max_size=60))
def test_text_words_match_python(spark, texts):
    rows = [(t,) for t in texts] + [(None,)]
    df = spark.createDataFrame(rows, "review string")
    got = [r.w for r in df.select(text_words("review").alias("w")).collect()]
    assert got == [python_words(t) for (t,) in rows]


DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("0123456789.+-eE naNIfity\t")), max_size=8),
                min_size=80, max_size=80))
def test_finite_decimal_test_matches_python(spark, values):
    rows = [(v,) for v in values] + [(None,), (" 3.5 ",), ("NaN",), ("Infinity",), ("4.",)]
    df = spark.createDataFrame(rows, "rating string")
    got = [r.ok for r in df.select(is_finite_decimal("rating").alias("ok")).collect()]
    want = [v is not None and DECIMAL.fullmatch(v.strip("".join(chr(c) for c in range(33))))
            is not None for (v,) in rows]
    assert got == want

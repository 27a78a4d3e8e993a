"""Word document frequencies where review lines and ids repeat."""

from __future__ import annotations

from ratelens.plans.review_words import _marked_repeats, word_document_frequency


def test_repeated_lines_and_ids_count_once(spark):
    # Made-up reviews: line 1 came twice, once with other words; id 7 is on two lines.
    reviews = spark.createDataFrame(
        [(1, 5, "Good good, the food"), (1, 6, "good the bad"), (2, 7, "food"), (3, 7, "food good"), (4, None, "good  food food"),
         (5, 8, None), (6, 9, ""), (7, 10, "the 12 !")], "line_no bigint, id bigint, review string")
    found = word_document_frequency(reviews, spark.createDataFrame([("the",)], "word string"))
    assert sorted(map(tuple, found.collect())) == [("bad", 1, 1, 1), ("food", 5, 4, 2), ("good", 5, 3, 3)]


def test_only_repeated_lines_and_ids_are_compared_in_pairs(spark):
    reviews = spark.range(0, 20_000, 1, 2).selectExpr("id div 2 * 2 + if(id < 10, 0, id % 2) as line_no", "id")
    marked = _marked_repeats(reviews, "line_no", "id")
    assert marked.where("id < 10 and not line_no_repeats").count() == 0
    assert marked.where("id_repeats or line_no_repeats").count() < 20

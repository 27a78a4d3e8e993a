"""Exact and near duplicates, repeated passages and line links on small made-up texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_rows import DOCUMENTS, documents, sentence
from ratelens.llm.exact_duplicates import exact_duplicates, owners, without_exact_duplicates
from ratelens.llm.line_links import linked_lines, segment_keys, within_edits, without_repeated_lines
from ratelens.llm.near_duplicates import fewest_matches, marked_rows, near_duplicates, signed, suspects, without_near_duplicates
from ratelens.llm.radix_trie import RadixTrie
from ratelens.llm.repeated_passages import without_repeated_passages
from ratelens.llm.suffix_ranks import suffix_ranks


def test_equal_texts_keep_the_smallest_id(spark):
    docs = documents(spark, "b  c", "a", "b\tc", None, "", "b c ", "é" * 50_000).unionByName(
        documents(spark, "b c")).unionByName(spark.createDataFrame([(None, "a", None, None, None)], DOCUMENTS))
    got = exact_duplicates(docs).collect()
    assert sorted((r.id is None, r.id or 0, r.keep_id, r.group_size) for r in got) == [
        (False, 0, 0, 3), (False, 0, 0, 3), (False, 1, 1, 2), (False, 2, 0, 3), (False, 3, 3, 2), (False, 4, 3, 2),
        (False, 5, 5, 1), (False, 6, 6, 1), (True, 0, 1, 2)]
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 3, 5, 6]


def test_shed_subtrees_wait_for_another_pass(spark):
    docs = documents(spark, *[sentence(i % 40) for i in range(80)])
    got = exact_duplicates(docs, held_bytes=2_000).collect()
    assert sorted((r.id, r.keep_id, r.group_size, r.kept) for r in got) == [(i, i % 40, 2, i < 40) for i in range(80)]


def test_owner_without_room_sheds_what_it_cannot_hold():
    texts = [sentence(i % 40) for i in range(80)]
    batch = pa.RecordBatch.from_pydict({"representative": list(range(80)), "text": texts})
    rows = [row for out in owners(2_000)(iter([batch])) for row in out.to_pylist()]
    assert sorted(row["representative"] for row in rows) == list(range(80))
    shed = [row for row in rows if row["text"] is not None]
    assert 0 < len(shed) < 80 and all(row["text"] == texts[row["representative"]] for row in shed)
    assert all(texts[row["owner"]] == texts[row["representative"]] for row in rows if row["text"] is None)


def test_trie_gives_equal_strings_one_slot():
    trie = RadixTrie()
    keys = [b"", b"ab", b"abc", b"abd", b"b", b"abcde"]
    for number, key in enumerate(keys * 2):
        assert trie.slot(key, number + 1) == number % len(keys) + 1
    shed = dict(trie.shed())
    assert shed and all(trie.slot(key, 99) is None for key in shed)
    assert dict(trie.items()) == {key: n + 1 for n, key in enumerate(keys) if key not in shed}


def test_near_duplicates_link_through_a_shared_neighbour(spark):
    base = sentence(1, 100).split()
    first, second = list(base), list(base)
    first[10:13], second[60:63] = ["x", "y", "z"], ["p", "q", "r"]
    docs = documents(spark, " ".join(first), " ".join(second), " ".join(base).upper(), sentence(2), None, " \n", "one", "one")
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=3, percent=90).collect()}
    assert got == {0: (98, 0, True), 1: (98, 0, False), 2: (98, 0, False), 3: (58, 3, True), 4: (0, 4, True),
                   5: (0, 5, True), 6: (1, 6, True), 7: (1, 6, False)}
    assert without_near_duplicates(docs).columns == docs.columns


def test_blocks_do_not_change_the_groups(spark):
    base = sentence(3, 80).split()
    docs = documents(spark, *[" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(30)], " ".join(base))
    for rows in (4, 1024):
        got = near_duplicates(docs, words=3, percent=92, block_rows=rows).collect()
        assert {r.component_id for r in got} == {0}


def smallest_reachable(texts: list[str], words: int, percent: int) -> list[int]:
    """Each text's smallest index over links, by comparing all pairs."""
    split = [text.lower().split() for text in texts]
    sets = [{tuple(own[i:i + words]) for i in range(len(own) - words + 1)} for own in split]
    least = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if 100 * len(one & other) >= percent * len(one | other):
                    least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("block_rows", [7, 1024])
def test_pages_of_one_template_are_compared_by_signature_only(spark, block_rows):
    template = sentence(500, 120)
    texts = [f"{template} {sentence(i, 90)}" for i in range(60)]
    texts += [texts[i].replace(" ", " again ", 1) for i in range(0, 60, 10)]
    docs = documents(spark, *texts)
    got = near_duplicates(docs, words=3, percent=85, block_rows=block_rows).collect()
    assert [r.component_id for r in sorted(got, key=lambda r: r.id)] == smallest_reachable(texts, 3, 85)
    rows = docs.selectExpr("struct(doc_id) as document", "doc_id as id", "doc_id as row", "text").mapInArrow(
        signed(3), "document struct<doc_id:bigint>, id bigint, row bigint, shingles bigint, content binary, "
        "bands array<bigint>, signature binary")
    near = suspects(rows, fewest_matches(0.85, 1e-6), block_rows)
    assert {r.node for r in near.collect()} == {*range(0, 60, 10), *range(60, 66)}


def test_repeated_passages_are_judged_on_the_input(spark):
    texts = ["abcdefgh12", "xxcdefghyy", None, "", "é" + "cdefgh", "ab", "a" * 40, "b" + "a" * 9, "xxcdefghyy"]
    docs = documents(spark, *texts)
    got = {r.document.doc_id: (r.spans, bytes(r.kept_bytes)) for r in without_repeated_passages(docs, length=5).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[at:at + 5] for at in range(len(data) - 4)]
        gone = np.zeros(len(data) + 2, int)
        for at, string in enumerate(strings):
            gone[at + 1:at + 6] |= string in seen
        spans = np.flatnonzero(np.diff(gone)).reshape(-1, 2).tolist()
        assert got[i] == (spans, bytes(b for b, g in zip(data, gone[1:]) if not g)), i
        seen |= set(strings)


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_suffix_ranks_equal_sorted_prefixes(letters):
    text = np.random.default_rng(letters).integers(97, 97 + letters, 400).astype(np.uint8)
    padded = text.tobytes() + b"\0" * 50
    for depth in (3, 8, 13, 50):
        heads = [padded[i:i + depth] for i in range(len(text))]
        order = {head: at for at, head in reversed(list(enumerate(sorted(heads))))}
        assert suffix_ranks(text, depth).tolist() == [order[head] for head in heads]


def test_lines_link_within_two_edits(spark):
    line = "the quick brown fox jumps over the lazy dog again"
    docs = documents(spark, f"{line}\nshort", f" {line.replace('quick', 'quack')}\nshort\n\n", f"{line}!!", None,
                     line.replace("brown", "green"), "shirt")
    got = {r.line: (r.doc_id, r.copies, r.n_links) for r in linked_lines(docs).collect()}
    assert got == {line: (0, 1, 2), line.replace("quick", "quack"): (1, 1, 1), f"{line}!!": (2, 1, 1),
                   line.replace("brown", "green"): (4, 1, 0), "short": (0, 2, 0), "shirt": (5, 1, 0)}


def test_repeated_lines_leave_every_document_but_the_first(spark):
    line = "the quick brown fox jumps over the lazy dog again"
    near = line.replace("quick", "quack")
    docs = documents(spark, f"one\n{line}\n\ntwo", f" {line} \nthree", f"four\n{near}\n{near}", None, "", line)
    got = {r.document.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert {i: r.kept_text for i, r in got.items()} == {0: f"one\n{line}\n\ntwo", 1: "three", 2: "four", 3: None, 4: "", 5: ""}
    assert {i: [(mark.position, mark.kept) for mark in r.repeated] for i, r in got.items()} == {
        0: [(1, True)], 1: [(0, False)], 2: [(1, False), (2, False)], 3: [], 4: [], 5: [(0, False)]}
    assert len({mark.class_id for r in got.values() for mark in r.repeated}) == 1


def test_links_of_a_large_group_equal_brute_force(spark):
    base = "aaaaaaaaaaaaaaaaaaaa bbbbbbbbbbbbbbbbbbbb cccccccccccccccccccc"
    lines = sorted({base[:i] + change + base[i + skip:] for i in range(0, 60, 4)
                    for change, skip in (("x", 1), ("", 1), ("yz", 0), ("q", 0))})
    expected = {a: sum(a != b and within_edits(a.encode(), b.encode(), 2) for b in lines) for a in lines}
    for rows in (5, 256):
        got = linked_lines(documents(spark, *lines), block_rows=rows).collect()
        assert {r.line: r.n_links for r in got} == expected
        assert len({r.class_id for r in got}) == 1


def test_few_keys_per_line_let_all_linked_lines_meet():
    rng = np.random.default_rng(7)
    lines = []
    for length in [*range(20, 45), 61, 62, 63, 64, 97, 98, 99, 100, 121, 122, 123, 300]:
        base = bytes(rng.integers(97, 123, length).astype(np.uint8))
        lines.append(base)
        for _ in range(25):
            line = bytearray(base)
            for _ in range(2):
                at = int(rng.integers(0, len(line)))
                line[at:at + int(rng.integers(0, 2))] = b"xy"[:int(rng.integers(0, 2))]
            lines.append(bytes(line))
    lines = sorted({line for line in lines if len(line) >= 20})
    batch = pa.RecordBatch.from_pydict({"line_id": list(range(len(lines))), "line": [line.decode() for line in lines]})
    rows = [row for out in segment_keys(iter([batch, batch])) for row in out.to_pylist()]
    assert len(rows) <= 8 * len(lines)
    keys = [set() for _ in lines]
    for row in rows:
        keys[row["line_id"]].add(row["key"])
    linked = [(a, b) for b in range(len(lines)) for a in range(b) if within_edits(lines[a], lines[b], 2)]
    assert len(linked) > 2000 and all(keys[a] & keys[b] for a, b in linked)


def test_bit_parallel_distance_equals_dynamic_programming():
    rng = np.random.default_rng(5)
    for _ in range(1500):
        a, b = (bytes(rng.integers(97, 100, rng.integers(0, 9)).astype(np.uint8)) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert all(within_edits(a, b, k) == (row[-1] <= k) for k in range(3))


def test_empty_tables_give_no_rows(spark):
    empty = documents(spark)
    for operator in (exact_duplicates, near_duplicates, without_repeated_passages, linked_lines, without_repeated_lines):
        assert operator(empty).count() == 0


def test_marked_rows_are_found_without_moving_the_table(spark):
    table = spark.range(0, 200_000, 1, 3).select(F.monotonically_increasing_id().alias("row"), "id")
    wanted = table.where("id % 997 = 0 or id in (1, 32767, 32768, 32769, 199999)").select("row")
    found = marked_rows(table, wanted)
    assert {r.id for r in found.collect()} == {*range(0, 200_000, 997), 1, 32767, 32768, 32769, 199999}
    assert found.columns == table.columns

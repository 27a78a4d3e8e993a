"""Sharding, ranked search and phrase mining against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpus_rows import documents, sentence
from ratelens.llm import lexical_search, phrases
from ratelens.llm.lexical_search import ranked_documents, run_ranked_documents
from ratelens.llm.phrases import collocations
from ratelens.llm.sharding import least_loaded, run_sharded_documents, sharded, write_shards

ODD_TEXTS = (None, "", " ", "...", "  \x00 \x1f")


def shard_loads(rows) -> list[int]:
    loads = Counter()
    for r in rows:
        loads[r.shard] += r.size
    return sorted(loads.values())


def check_places(rows, texts) -> None:
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text in enumerate(texts))
    slots, shard_of = defaultdict(list), {}
    for r in rows:
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_groups_go_to_the_least_loaded_shard_longest_first(spark):
    texts = [*ODD_TEXTS, *[sentence(i % 70, 3 + i * i % 50) for i in range(200)], *[sentence(5, 40)] * 30, "é" * 5000]
    rows = sharded(documents(spark, *texts), shards=4).collect()
    check_places(rows, texts)
    groups = Counter()
    for text in texts:
        groups[text or ""] += len((text or "").encode()) + 1
    loads = [0] * 4
    for size in sorted(groups.values(), reverse=True):
        loads[loads.index(min(loads))] += size
    assert shard_loads(rows) == sorted(loads)
    assert sharded(documents(spark)).count() == 0


def test_many_groups_are_placed_over_several_levels(spark):
    from ratelens.llm.sharding import placed_groups
    sizes = [1 + i * 7919 % 1000 for i in range(3000)]
    groups = spark.createDataFrame(list(enumerate(sizes)), "key bigint, size bigint")
    placed = placed_groups(groups, 4, held_groups=200, lots=40).collect()
    assert sorted(r.key for r in placed) == list(range(3000))
    loads = Counter()
    for r in placed:
        loads[r.shard] += sizes[r.key]
    assert max(loads.values()) - min(loads.values()) < 0.02 * sum(sizes)
    assert least_loaded(np.array([1, 0]), np.array([3, 3]), 2).tolist() == [1, 0]


def test_written_shards_hold_every_document(spark, tmp_path):
    docs = documents(spark, *ODD_TEXTS, *[sentence(i % 9) for i in range(40)])
    write_shards(docs, str(tmp_path / "shards"), shards=3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(back.select("document.*").collect(), key=str) == sorted(docs.collect(), key=str)
    assert {r.shard for r in back.collect()} == {0, 1, 2}


def test_sharding_job_covers_all_documents(spark, odd):
    rows = run_sharded_documents(spark, odd).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert {r.shard for r in rows} == set(range(16)) and {r.law for r in rows} == {"bytes"}
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


def ranked_plainly(texts: dict, items: dict, k: int) -> set[tuple]:
    counts = {i: Counter(TERM.findall(ascii_lower(text or ""))) for i, text in texts.items()}
    documents, length = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holding = Counter(term for c in counts.values() for term in c)
    best = set()
    for item, text in items.items():
        scores = []
        for i, own in counts.items():
            m = 50 + 50 * own.total() * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                        * (10 ** 9 * own[term] // (1000 * own[term] + 20 * m))
                        for term in set(TERM.findall(ascii_lower(text or ""))) if own[term])
            scores += [(-score, i)] if score > 0 else []
        best |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return best


@pytest.mark.parametrize("block_terms", [10_000, 20])
def test_ranking_equals_a_plain_search(spark, block_terms):
    texts = [*ODD_TEXTS, *[f"W{i % 7} w{i % 5}-w{i % 3} É{i % 4} w1" for i in range(60)], "w1 " * 500, "w3", "w3"]
    items = ["w1 W2, w3 é1 É1", None, "nothing", "w3 w3 w4", *[f"w{i} w{i + 1}" for i in range(9)]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = ranked_documents(documents(spark, *texts), table.unionAll(table), k=7, block_terms=block_terms).collect()
    assert {tuple(r) for r in got} == ranked_plainly(dict(enumerate(texts)), dict(enumerate(items)), 7)
    assert len(got) == len({(r.item_id, r.rank) for r in got})
    assert ranked_documents(documents(spark), table).count() == 0
    assert ranked_documents(documents(spark, *texts), table.limit(0)).count() == 0


def test_long_texts_are_split_between_terms(monkeypatch):
    text = " ".join(["Ab-c", "É9", "long" * 30] * 50).encode()
    whole = list(lexical_search.terms(text))
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 50)
    parts = list(lexical_search.terms(text))
    assert len(whole) == 1 and len(parts) >= 50 and sum(parts, []) == whole[0]


def test_search_job_equals_a_plain_search(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()}
    assert {tuple(r) for r in run_ranked_documents(spark, odd).collect()} == ranked_plainly(texts, items, 50)


def mined_plainly(rows, min_count: int, top: int) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", ascii_lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    best = set()
    for lang, own in counts.items():
        candidates = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= min_count}
        dropped = {longer[i:i + size] for longer, count in candidates.items() for size in range(2, len(longer))
                   for i in range(len(longer) - size + 1) if 100 * count >= 80 * own[longer[i:i + size]]}
        ranked = []
        for phrase, a in candidates.items():
            if phrase not in dropped:
                score, _, left, right = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                            for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        best |= {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return best


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "".join(f"New York {i % 7} city{'.' if i % 5 else ' '}" for i in range(400))
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de", "en"], "text": [text, None, text[:999]]})

    def counted() -> Counter:
        found = Counter()
        for rows in phrases.phrase_counts(np.full(2, -1, np.int64).view(np.uint64))(iter([batch])):
            for row in rows.to_pylist():
                found[row["lang"], row["phrase"]] += row["count"]
        return +found

    whole = counted()
    monkeypatch.setattr(phrases, "RUN_BYTES", 300)
    monkeypatch.setattr(phrases, "HASH_BYTES", 64)
    assert counted() == whole and whole["en", "new york"] > 400


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(4)
    marks = [" ", " ", " ", "  ", "\t", " ", ", ", ".\n", " \x01", "\x0b", " "]
    texts = ["".join(rng.choice(["New", "York", "city", "the", "of", "é", "É", "a-b", "x\x01"]) + rng.choice(marks)
                     for _ in range(rng.randrange(80))) for _ in range(150)]
    rows = [(rng.choice(["en", "de", None, "und"]), text) for text in [*texts, *ODD_TEXTS, "the new york city " * 99]]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, count int, phrase string")
    want = mined_plainly(rows, 5, 40)
    got = collocations(docs, min_count=5, top=40).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 60
    assert collocations(docs.limit(0)).count() == 0

"""Whole jobs over the small tables, every column compared with a plain version."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from table_checks import tables_dir
from ratelens.llm.exact_duplicates import run_exact_duplicates
from ratelens.llm.language import run_languages
from ratelens.llm.mixing import run_source_mix
from ratelens.llm.near_duplicates import run_near_duplicates
from ratelens.llm.packing import TOKENIZER_FILE, run_packed_sequences
from ratelens.llm.page_text import run_page_texts
from ratelens.llm.repeated_passages import run_repeated_passages
from ratelens.llm.toxicity import run_toxicity_scores

SPACES = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def small() -> str:
    return tables_dir("sf0.001")


def texts_of(spark, folder: str) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def words_of(text: str) -> list[str]:
    return [word for word in re.split(SPACES, text) if word]


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def test_exact_duplicates_job(spark, odd):
    texts = {doc: re.sub(SPACES, " ", text) for doc, text in texts_of(spark, odd).items()}
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[text].append(doc)
    want = {(doc, min(groups[text]), len(groups[text]), doc == min(groups[text]), hashlib.sha256(text.encode()).hexdigest())
            for doc, text in texts.items()}
    assert {tuple(r) for r in run_exact_duplicates(spark, odd).collect()} == want


def test_near_duplicates_job(spark, small):
    sets = {}
    for doc, text in texts_of(spark, small).items():
        words = words_of(lowered(text))
        size = min(3, len(words))
        sets[doc] = {tuple(words[at:at + size]) for at in range(len(words) - size + 1)} if words else set()
    component = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {doc: low if own == high else own for doc, own in component.items()}
    want = {(doc, len(sets[doc]), component[doc], component[doc] == doc) for doc in sets}
    assert {tuple(r) for r in run_near_duplicates(spark, small).collect()} == want


def test_repeated_passages_job(spark, small):
    seen: set[bytes] = set()
    want = set()
    for doc, text in sorted(texts_of(spark, small).items()):
        data = text.encode()
        strings = [data[at:at + 50] for at in range(len(data) - 49)]
        gone = bytearray(len(data))
        for at, string in enumerate(strings):
            if string in seen:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(byte for byte, cut in zip(data, gone) if not cut)
        want.add((doc, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
        seen.update(strings)
    assert {tuple(r) for r in run_repeated_passages(spark, small).collect()} == want


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight; what a source can't take within three times its size goes to the others."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[at % 3] for at, source in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[source] for source in full)
        total = sum(weight for source, weight in weights.items() if source not in full)
        targets = {source: 3 * sizes[source] if source in full else left * weights[source] / total for source in order}
        over = {source for source in order if targets[source] > 3 * sizes[source]}
        if not over:
            return targets
        full |= over


def test_source_mix_job(spark, odd):
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    words = {doc: len(words_of(text)) for doc, text in texts_of(spark, odd).items()}
    sizes, taken = Counter(), Counter()
    for doc, source in sources.items():
        sizes[source] += words[doc]
    targets = plain_targets(sizes)
    rows = run_source_mix(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(words)
    for r in rows:
        source = sources[r.doc_id]
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[source]) and 0 <= r.taken <= 3 * r.size
        assert abs(r.target - targets[source]) < 1e-6 * max(r.target, 1)
        taken[source] += r.taken
    assert all(abs(taken[source] - target) <= 0.01 * target + 50 for source, target in targets.items())


def check_sequences(rows) -> None:
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(length for _, length in places[:i]) for i in range(len(places))]
        assert sum(length for _, length in places) <= 4096
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 4096 + 1


def test_packing_job(spark, small):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    want = set()
    for doc, text in texts_of(spark, small).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            want.add((doc, piece, start, len(part), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))))
    rows = run_packed_sequences(spark, small).collect()
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    check_sequences(rows)


def test_toxicity_job(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = run_toxicity_scores(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts_of(spark, sf001))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(unseen) >= 0.95 * len(unseen) > 0


def test_language_and_page_text_jobs(spark, small):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    rows = run_languages(spark, small).collect()
    assert sorted(r.page_id for r in rows if r.doc_id is None) == sorted(urls)
    found = {r.doc_id: r.lang for r in rows if r.doc_id is not None}
    known = [found[doc] == lang for doc, lang in langs.items() if lang]
    assert found.keys() == langs.keys() and sum(known) >= 0.98 * len(known)
    pages = run_page_texts(spark, small).collect()
    assert {r.page_id: r.url for r in pages} == urls and all(r.n_chars == len(r.text) for r in pages)


def test_pipeline_packs_clean_distinct_documents(spark, small):
    texts = texts_of(spark, small)
    left = spark.read.parquet(f"{small}/documents.parquet")
    columns = left.columns
    for _, stage in corpus_pipeline.STAGES[:-2]:
        left = stage(spark, left, small)
        assert left.columns == columns
    kept = {r.doc_id for r in left.select("doc_id").collect()}
    rejected = {r.doc_id for r in run_toxicity_scores(spark, small).where("predicted = 1").collect()}
    assert rejected and not rejected & kept
    clean = {re.sub(SPACES, " ", text) for doc, text in texts.items() if doc not in rejected}
    assert {re.sub(SPACES, " ", texts[doc]) for doc in kept} <= clean
    assert len({re.sub(SPACES, " ", texts[doc]) for doc in kept}) == len(kept) > 0.5 * len(texts)
    rows = corpus_pipeline.run(spark, small).collect()
    assert {r.id for r in rows} <= kept
    check_sequences(rows)

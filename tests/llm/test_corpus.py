"""Toxicity, language, page text, mixing, packing and vector search on small made-up rows."""

from __future__ import annotations

import os

import numpy as np

from corpus_rows import documents, sentence
from ratelens.llm.language import identified, trigram_model
from ratelens.llm.mixing import mix_documents, mixed_sources
from ratelens.llm.nearest_vectors import nearest_vectors
from ratelens.llm.packing import TOKENIZER_FILE, packed_sequences
from ratelens.llm.page_text import main_text, page_texts
from ratelens.llm.term_automaton import DEAD, EXACT, FUZZY, TermAutomata, characters
from ratelens.llm.toxicity import learned_stems, learned_terms, toxicity_model, toxicity_scores
from pyspark.sql import functions as F

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_toxicity_finds_endings_and_misspellings(spark):
    def calm(seed: int) -> str:
        return sentence(seed, 12).translate({ord(str(digit)): letter for digit, letter in enumerate("abcdefghij")})

    rows = [(f"{calm(i)} grumbler{'s' * (i % 2)} {calm(i + 99)} grumbler", 1) for i in range(30)]
    rows += [(calm(i + 500), 0) for i in range(60)]
    model = toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.automaton.terms == ["grumbler"]
    copied = toxicity_model(spark.createDataFrame(rows + rows[-1:] * 500, "text string, toxic int"))
    assert np.allclose(copied.weights, model.weights)
    docs = documents(spark, "such a GRUMBLERISH grumbler", "a calm text", None, "", 'he said "a grumbler" there')
    score = {r.document.doc_id: r.score for r in toxicity_scores(docs, model).collect()}
    assert score[0] > 0.5 > score[4] and score[1] == score[2] == score[3] < 0.5
    assert model.automaton.words(np.frombuffer(b"grumbler grumbller grumbled crumb", np.uint8))[1].tolist() == [2, 1, 1, 0]


def test_toxicity_reads_words_between_any_marks_and_misspelled_ones(spark):
    # Made-up words; each stands for a term of abuse.
    words = ["grumbler", "snorkler", "wobblehead"]
    rows = [(f"{sentence(i, 9)} such a {words[i % 3]} and {'no' * (i % 9)} {words[i % 2]}", 1) for i in range(60)]
    rows += [(f"{sentence(i + 100, 12)} of all {'go' * (i % 7)} the snorkles", 0) for i in range(120)]
    model = toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    whole = model.scores([" ".join(words)])[0]
    assert whole > 0.5 and all(model.scores([mark.join(words)])[0] == whole for mark in ("\u2014", "\u2026", "\u00a0", "7", "🙂"))
    assert model.scores(["such a grmbler and wbblehead"])[0] > 0.5 > model.scores(["of all the snorkles"])[0]


def test_misspelled_terms_may_have_endings():
    automaton = TermAutomata(["grumbler", "abcdefghijkl", "crétin", "mump"])
    said = {"grumblers": EXACT, "grummblers": FUZZY, "grumlerish": FUZZY, "abcdxfghijklmno": FUZZY, "abxdxfghijklmno": DEAD,
            "cretins": FUZZY, "crétins": EXACT, "mumps": EXACT, "mumqs": DEAD, "grxmblxrs": DEAD, "grum": DEAD, "日本": DEAD}
    assert automaton.words(characters(" ".join(said)))[1].tolist() == list(said.values())


def test_toxicity_learns_every_term_that_passes():
    # Made-up words; each stands for a term of abuse.
    words = [f"{chr(97 + i // 26)}{chr(97 + i % 26)}qqq" for i in range(500)]
    texts = [" ".join(f"{before} {word}" for word in words) for before in ("ra", "re", "ri", "ro", "ru", "ry")]
    terms = learned_terms(texts + ["a calm text"] * 30, [1] * 6 + [0] * 30)
    assert len(terms) == 500
    assert (TermAutomata(terms).words(np.frombuffer(" ".join(words).encode(), np.uint8))[1] == EXACT).all()


def test_toxicity_reads_new_words_with_a_stem_that_toxic_texts_repeat(spark):
    """Made-up words: 'grolan' begins several words of each toxic text, but one word of a clean text at most."""
    endings = [a + b + c for b in "aeiou" for c in "lm" for a in "bdfgkptvzchj"]
    toxic = [" ".join([sentence(i, 20), *("grolan" + ending for ending in endings[4 * i:4 * i + 4])]) for i in range(12)]
    clean = [f"{sentence(i, 20)} {'grolan' + endings[i] if i % 9 == 0 else 'calm'}" for i in range(20, 110)]
    assert learned_stems(toxic + clean, [1] * 12 + [0] * 90, []) == ["grolan"]
    model = toxicity_model(spark.createDataFrame([(text, int(i < 12)) for i, text in enumerate(toxic + clean)], "text string, toxic int"))
    docs = documents(spark, "so grolanxy a grolanzu the grolanwe then grolanqi", "one grolanxy alone", "grolanxy " * 50, "calm words")
    assert [r.score >= 0.5 for r in toxicity_scores(docs, model).orderBy("document.doc_id").collect()] == [True, False, False, False]


def test_toxicity_without_labels_rejects_nothing(spark):
    model = toxicity_model(spark.createDataFrame([], "text string, toxic int"))
    assert [r.score < 0.5 for r in toxicity_scores(documents(spark, "a", None), model).collect()] == [True, True]


def test_language_uses_markup_and_host_where_text_is_missing(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en")],
                                  "text string, lang string")
    languages, model = trigram_model(known)
    rows = [(i, "und der hund", "de", "a.de") for i in range(20)] + [(i, "and the dog", "en", "b.com") for i in range(20, 40)]
    rows += [(40, None, "de", None), (41, "", None, "a.de"), (42, "the cat", None, None)]
    got = {r.row.n: r.lang for r in identified(spark.createDataFrame(rows, "n int, text string, declared string, host string"),
                                               languages, model).collect()}
    assert got == {i: "de" if i < 20 or i in (40, 41) else "en" for i in range(43)}


def test_language_leaves_extra_columns_alone(spark):
    languages, model = trigram_model(spark.createDataFrame([("the cat", "en"), ("der hund", "de")], "text string, lang string"))
    names = ["declared", "host", "suffix", "by_text", "likelihood", "evidence", "lang", "counts", "row"]
    rows = spark.createDataFrame([("der hund " * 30_000, *["De.X"] * len(names)), (None, *[None] * len(names))],
                                 ", ".join(f"{name} string" for name in ["text", *names]))
    got = sorted((tuple(r.row), r.lang) for r in identified(rows, languages, model).where("row.host is not null").collect())
    assert got == [(("De.X",) * len(names), "de")]
    assert identified(rows, languages, model).count() == 2 and identified(rows.limit(0), languages, model).count() == 0


def test_page_text_keeps_short_lines_of_the_article(spark):
    long = "Plain words in a row make up this paragraph of the story, and more of them follow. " * 3
    page = (f"<html><head><title>T</title></head><body class='has-sidebar'><header><h1>Site</h1></header><nav><a>Home</a></nav>"
            f"<article><h1>Head &amp; tail</h1><p>{long}<p>Yes.</p><div class='ad'>Buy</div><p>a<br>b  c</p>"
            f"<form>Sign up</form><section id='comments'><p>{long}</p></section></article><aside>Side</aside>"
            f"<script>x = '<p>no</p>'</script><footer>End</footer></body></html>")
    want = f"Head & tail\n{long.strip()}\nYes.\na b c"
    assert main_text(page) == want
    assert main_text(page.replace("article", "div")) == want
    got = page_texts(spark.createDataFrame([(1, page, "t"), (2, None, "t"), (3, "<p", "t")], "page_id int, html string, text string"))
    assert {r.page.page_id: r.text for r in got.collect()} == {1: want, 2: "", 3: ""}


def test_page_text_keeps_an_article_whatever_is_around_it():
    long = "Plain words in a row make up this paragraph of the story, and more of them follow."
    story = f"<h1>Head</h1><p>{long}</p><div class='share-price'>Shares rose.</div><p>{long}</p>"
    want = f"Head\n{long}\nShares rose.\n{long}"
    for around in ("<div class='layout has-sidebar'>{}</div><p>Short.</p>", "<div class='page no-footer'>{}</div>",
                   "<nav><a>Home</a><article>{}</article>", "<div id='banner'><article>{}</article></div>",
                   "<nav>Home</nav><div class='site-footer cookieNotice'>We use cookies</div><article>{}</article>",
                   "<article>{}</article><section class='post-comments'><article><p>First!</p></article></section>"):
        assert main_text(f"<body>{around.format(story)}</body>").removesuffix("\nShort.") == want, around


def test_page_text_without_an_article_keeps_text_beside_the_longest_part():
    long = "Plain words in a row make up this paragraph of the story, and more of them follow."
    body = "".join(f"<p>{long}</p>" for _ in range(20))
    story = "\n".join([long] * 20)
    closing = "The closing part of the story stands in a section of its own."
    assert main_text(f"<body><section><h1>Head</h1>{body}</section><section><p>{closing}</p></section></body>") == (
        f"Head\n{story}\n{closing}")
    for tag in ("section", "blockquote"):
        assert main_text(f"<body><p>{closing}</p><{tag}>{body}</{tag}></body>") == f"{closing}\n{story}"


def test_mix_reaches_its_targets(spark):
    docs = documents(spark, *[sentence(i, 5 + i % 7) for i in range(300)], None, sources="a" * 200 + "b" * 60 + "c" * 40)
    rows = mixed_sources(docs).collect()
    assert len(rows) == 301 and all(0 <= r.copies <= 3 for r in rows)
    for source in "abc":
        own = [r for r in rows if r.document.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 5
    assert abs(sum({r.document.source: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1e-6
    assert mix_documents(docs).columns == docs.columns
    assert mixed_sources(documents(spark)).count() == 0


def balanced_rates(sizes: np.ndarray, target: float, most: float) -> np.ndarray:
    """Exponential tilts of all sizes that add up to the target, by bisection."""
    low, high = -200.0, 200.0
    for _ in range(200):
        middle = (low + high) / 2
        rates = np.exp(np.minimum(middle * sizes, np.log(most)))
        low, high = (middle, high) if (sizes * rates).sum() < target else (low, middle)
    return rates


def test_mix_tilts_documents_by_their_size(spark):
    texts = [sentence(i, 1 + i * i % 97) for i in range(240)] + [sentence(7, 2000), None, ""]
    sources = "a" * 60 + "b" * 100 + "c" * 80 + "bcc"
    rows = mixed_sources(documents(spark, *texts, sources=sources)).collect()
    assert all(0 <= r.copies <= 3 and abs(r.copies - r.rate) <= 1 + 1e-9 for r in rows if r.size)
    for source in "abc":
        own = [r for r in rows if r.document.source == source and r.size]
        sizes = np.array([r.size for r in own], float)
        assert np.allclose([r.rate for r in own], balanced_rates(sizes, own[0].target, 3.0), atol=1e-3)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 5


def test_mix_takes_a_long_document_when_that_comes_closer(spark):
    texts = [sentence(i, 20) for i in range(6)] + [sentence(9, 400), sentence(10, 518)]
    rows = mixed_sources(documents(spark, *texts, sources="aaaaaaab"), weights=(1, 1)).collect()
    for source in "ab":
        own = [r for r in rows if r.document.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 20


def test_packed_tokens_equal_the_tokenizers(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    texts = ["It's THE end, isn't it? 'sunny 123", None, "", "ÀÉ é ΑΣ İ x\u0085y z \x1c", "a<|endoftext|>b", sentence(1, 900)]
    rows = packed_sequences(documents(spark, *texts), TOKENIZER, length=64).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1], text
        assert [r.start for r in pieces] == list(range(0, len(ids), 64))
    for number in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert sum(r.length for r in own) <= 64
    assert packed_sequences(documents(spark), TOKENIZER).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (60, 5)).astype(float)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(60, None), (61, [0.0] * 5), (62, [float("nan")] * 5), (63, [1.0, None, 1.0, 1.0, 1.0]), (65, [float("inf")] * 5)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = nearest_vectors(table, F.col("vec_id") % 5 == 0, k=4, query_rows=5, block_rows=9).collect()
    usable = [i for i in range(60) if vectors[i].any()]
    want = {(q, rank, i, float(vectors[q] @ vectors[i])) for q in usable if q % 5 == 0 for rank, i in enumerate(
        sorted((i for i in usable if i != q), key=lambda i: (-(vectors[q] @ vectors[i]), i))[:4], 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == want
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0

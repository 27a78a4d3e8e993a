"""Toxicity scores from a learned lexicon, misspellings and the words around a hit.

The lexicon comes from labelled texts: beginnings of words that toxic texts use
in many contexts and clean texts hardly ever. An automaton finds these terms
with any ending, also after one edit. Each hit is weighed by its surroundings: other
hits close by speak for abuse, quotation marks around it for a quotation. A
logistic regression turns a text's sums of such hits into its score.

Labelled texts hold few misspellings, so toxic ones are also learned from with
their terms misspelled.

The model is fitted on about ``sample_rows`` labelled texts, chosen by hash;
copies of a text with the same label count once.
Every document is scored over its whole text, by nothing but its text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.store import read_table
from ratelens.llm.term_automaton import EXACT, FUZZY, TermAutomata, TermAutomaton, characters

WINDOW = 10  # words on either side of a hit
WORD = re.compile(r"[^\W\d_]+")


def plain(text: Column) -> Column:
    """Lower case, with one kind of quotation mark; null is empty."""
    return F.translate(F.lower(F.coalesce(text.cast("string"), F.lit(""))), "“”„«»", '"""""')


def learned_terms(texts: Sequence[str], toxic: Sequence[bool], contexts: int = 5, odds: float = 30.0) -> list[str]:
    """Word beginnings of 3 to 12 letters that mark toxic texts.

    A term must follow at least ``contexts`` different words in toxic texts, so
    that copies of one text add nothing, and be ``odds`` times as frequent there
    as in clean texts. Of beginnings that always occur together the longest
    stays, else the shortest.
    """
    before: dict[str, set[str]] = defaultdict(set)
    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic):
        if label:
            words = WORD.findall(text)
            seen = set()
            for previous, word in zip(["", *words], words):
                for stop in range(3, min(len(word), 12) + 1):
                    before[word[:stop]].add(previous)
                    seen.add(word[:stop])
            bad.update(seen)
    candidates = {term for term, words in before.items() if len(words) >= contexts}
    for text, label in zip(texts, toxic):
        if not label:
            good.update({word[:stop] for word in set(WORD.findall(text)) for stop in range(3, min(len(word), 12) + 1)}
                        & candidates)
    toxic_count = sum(map(bool, toxic))
    clean_count = len(toxic) - toxic_count
    marks = {term for term in candidates
             if bad[term] / max(toxic_count, 1) >= odds * (good[term] + 0.5) / (clean_count + 1)}
    longest = {term for term in marks
               if not any(len(before[longer]) >= 0.9 * len(before[term])
                          for longer in marks if len(longer) == len(term) + 1 and longer.startswith(term))}
    return sorted(term for term in longest if not any(term[:stop] in longest for stop in range(3, len(term))))


def learned_stems(texts: Sequence[str], toxic: Sequence[bool], terms: Sequence[str], texts_with: int = 3, odds: float = 30.0) -> list[str]:
    """Word beginnings of 3 to 12 letters that mark toxic texts when several different words share them.

    Such a beginning also occurs in clean texts, but hardly ever in two words of
    one text. It must do so in ``texts_with`` toxic texts at least, and ``odds``
    times as frequently there as in clean texts. Terms are left out, and of
    beginnings that occur together the longest stays, else the shortest.
    """
    def shared(text: str) -> set[str]:
        words = Counter(word[:stop] for word in set(WORD.findall(text)) for stop in range(3, min(len(word), 12) + 1))
        return {stem for stem, count in words.items() if count > 1}

    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic):
        if label:
            bad.update(shared(text))
    candidates = {stem for stem, count in bad.items() if count >= texts_with}
    for text, label in zip(texts, toxic):
        if not label:
            good.update(shared(text) & candidates)
    toxic_count = sum(map(bool, toxic))
    clean_count = len(toxic) - toxic_count
    marks = {stem for stem in candidates if not stem.startswith(tuple(terms))
             and bad[stem] / max(toxic_count, 1) >= odds * (good[stem] + 0.5) / (clean_count + 1)}
    longest = {stem for stem in marks
               if not any(bad[longer] >= 0.9 * bad[stem] for longer in marks if len(longer) == len(stem) + 1 and longer.startswith(stem))}
    return sorted(stem for stem in longest if not any(stem[:stop] in longest for stop in range(3, len(stem))))


def misspelled(text: str, terms: set[str], fuzzy_from: int = 5) -> str:
    """The text with a letter missing from each term of at least ``fuzzy_from`` letters."""
    def shortened(found: re.Match) -> str:
        word = found[0]
        known = any(word[:stop] in terms for stop in range(fuzzy_from, len(word) + 1))
        return word[:2] + word[3:] if known else word

    return WORD.sub(shortened, text)


def common_lookalikes(texts: Sequence[str], automaton: TermAutomata, share: float = 0.001) -> set[str]:
    """Terms that resemble words of more than ``share`` of these clean texts: an edit there says nothing."""
    words = Counter()
    for at in range(0, len(texts), 500):
        joined = "\n".join([*texts[at:at + 500], ""])
        starts, said = automaton.words(characters(joined))
        near = starts[said == FUZZY]
        of = np.searchsorted(np.cumsum([len(text) + 1 for text in texts[at:at + 500]]), near, "right")
        words.update(word for _, word in {(text, WORD.match(joined, start)[0]) for text, start in zip(of.tolist(), near.tolist())})
    if not words:
        return set()
    buffer, users = characters(" ".join(words)), np.array(list(words.values()))
    return {term for term in automaton.terms
            if users[TermAutomaton([term]).words(buffer)[1] == FUZZY].sum() > max(1, share * len(texts))}


def features(texts: Sequence[str], automaton: TermAutomata, stems: TermAutomata) -> np.ndarray:
    """Per text: abusive, quoted and misspelled hits, the densest window, hits per word, and further words with a stem (as logarithms)."""
    joined = "\n".join([*texts, ""])
    buffer = characters(joined)
    starts, said = automaton.words(buffer)
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    first = np.searchsorted(starts, bounds)
    hit = np.flatnonzero(said)
    place = starts[hit]
    of = np.searchsorted(bounds, place, "right") - 1
    quotes = np.cumsum(buffer == ord('"'))
    lines = np.r_[-1, np.flatnonzero(buffer == ord("\n"))]
    at_line = np.searchsorted(lines, place)
    line_start, line_end = lines[at_line - 1], lines[np.minimum(at_line, len(lines) - 1)]
    opened = quotes[place] - np.where(line_start >= 0, quotes[line_start], 0)
    quoted = (opened % 2 == 1) & (quotes[line_end] > quotes[place])  # opened before it, closed after it
    near = np.searchsorted(hit, np.minimum(hit + WINDOW + 1, first[of + 1])) - np.searchsorted(
        hit, np.maximum(hit - WINDOW, first[of]))
    sums = np.zeros((len(texts), 6))
    np.add.at(sums[:, 0], of, (said[hit] == EXACT) & ~quoted)
    np.add.at(sums[:, 1], of, (said[hit] == EXACT) & quoted)
    np.add.at(sums[:, 2], of, (said[hit] == FUZZY) & ~quoted)
    np.maximum.at(sums[:, 3], of, np.where((said[hit] == EXACT) & ~quoted, near, 0))
    sums[:, 4] = 100 * sums[:, 0] / np.maximum(np.diff(first), 1)
    stem_starts, said = stems.words(buffer)
    place = stem_starts[said == EXACT]
    of = np.searchsorted(bounds, place, "right") - 1
    words = Counter(text for text, _ in {(text, WORD.match(joined, start)[0]) for text, start in zip(of.tolist(), place.tolist())})
    for text, count in words.items():
        sums[text, 5] = count - 1  # one word alone says nothing
    return np.log1p(sums)


def fitted_weights(rows: np.ndarray, toxic: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression with an intercept (last), by Newton's method."""
    x, weights = np.c_[rows, np.ones(len(rows))], np.zeros(rows.shape[1] + 1)
    shrink = np.diag([ridge] * rows.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink, x.T @ (toxic - p) - shrink @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    automaton: TermAutomata
    stems: TermAutomata
    weights: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(texts, self.automaton, self.stems) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def toxicity_model(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   sample_rows: int = 10_000, hash_col: str | None = None) -> ToxicityModel:
    """Fit on labelled texts (label 1 or 0; rows with another or no label are left out).

    Without a toxic or a clean example no term is learned, and all texts get
    the same score: near 1 if all examples are toxic, else near 0. ``hash_col``
    names a column with a hash of the text; one made before the labels were
    joined lets the texts be counted without moving them.
    """
    text_hash = F.xxhash64(text_col) if hash_col is None else F.col(hash_col)
    usable = (labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull())
              .select(F.col(text_col).alias("text"), text_hash.alias("text_hash"), F.col(label_col).cast("int").alias("label")))
    share = sample_rows / max(usable.select("text_hash", "label").distinct().count(), 1)
    sample = (usable.where(F.pmod("text_hash", F.lit(1_000_000)) < share * 1_000_000).distinct()
              .select(plain(F.col("text")).alias("text"), "label").toPandas())
    toxic = sample["label"].to_numpy(int)
    texts = sample["text"].tolist()
    if len(set(toxic)) < 2:
        return ToxicityModel(TermAutomata([]), TermAutomata([]), np.array([0, 0, 0, 0, 0, 0, 30.0 if toxic.sum() else -30.0]))
    automaton = TermAutomata(learned_terms(texts, toxic))
    exact = common_lookalikes([text for text, label in zip(texts, toxic) if not label], automaton)
    automaton, terms = TermAutomata(automaton.terms, exact=exact), set(automaton.terms) - exact
    beginnings = learned_stems(texts, toxic, automaton.terms)
    stems = TermAutomata(beginnings, exact=beginnings)
    copies = [copy for text, label in zip(texts, toxic) if label and (copy := misspelled(text, terms)) != text]
    texts, toxic = texts + copies, np.r_[toxic, np.ones(len(copies), int)]
    rows = np.concatenate([features(texts[i:i + 500], automaton, stems)
                           for i in range(0, len(texts), 500)])
    return ToxicityModel(automaton, stems, fitted_weights(rows, toxic))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """One row per input row: ``document`` (the row as a struct) and ``score`` between 0 and 1.

    Null and empty texts get the score of a text without hits.
    """
    rows = docs.select(F.struct("*").alias("document"), plain(F.col(text_col)).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [text.as_py().decode(errors="replace") for text in part.column("text").cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("document"), pa.array(model.scores(texts), pa.float64())],
                                                 names=["document", "score"])

    return rows.mapInArrow(run, f"document {rows.schema['document'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a row belongs to the fifth of ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts, their hashes and toxicity labels of the documents that models may learn from."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return read_table(spark, tables_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(labels, "doc_id")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The input's rows and columns, without rows that score 0.5 or more."""
    return toxicity_scores(docs, model, text_col).where("score < 0.5").select("document.*")


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    model = toxicity_model(labelled_documents(spark, tables_dir), hash_col="text_hash")
    scored = toxicity_scores(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return scored.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

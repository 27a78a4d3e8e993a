"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised, closed by an end token and packed whole; only those
longer than a sequence are cut. Groups of pieces, dealt out by hash, start from
a best-fit placement. A local search then works on the sequences that are not
full: it moves a piece, exchanges it for a smaller one or for two smaller ones,
and accepts what raises the sum of squared fills. That drains the emptiest
sequences until they can be dropped. A group leaves about one sequence partly
filled, so the number of groups, not their content, bounds the waste.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.store import read_table, stored

TOKENIZER_FILE = "word_bpe_49k.json"
# Printable ASCII characters and the Western European letters, which have one normal form.
PLAIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# Splits lower-case plain words the way the vocabulary's own pre-tokeniser does.
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
WORD_CACHE = 800_000  # words, and parts of words, that a task remembers; about 300 MB


def byte_letters() -> dict[int, str]:
    """Each accented letter as the vocabulary spells it: one character per UTF-8 byte.

    Bytes that are printable in Latin-1 stand for themselves, the others follow from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in printable)}
    return {letter: "".join(chr(others.get(byte, byte)) for byte in chr(letter).encode())
            for letter in range(0xC0, 0x100)}


BYTE_LETTERS = byte_letters()


class WordIds(dict):
    """Token ids by word; a word that is not there yet is looked up and kept."""

    def __init__(self, find: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        ids = self[word] = self.find(word)
        return ids


class WordTokenizer:
    """Token ids of whole texts, remembered per word.

    The vocabulary never joins across white space, so a text's ids are those of
    its words in turn. ``encode`` gives the ids that the tokenizer gives for the
    whole text, as little-endian unsigned 32-bit integers. Texts that hold a
    special token's name, which may span words, go through the tokenizer whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.words = WordIds(self.word_ids)
        self.pieces: dict[str, bytes] = {}

    def piece_ids(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= WORD_CACHE:
                self.pieces.clear()
            tokens = self.model.tokenize(piece if piece.isascii() else piece.translate(BYTE_LETTERS))
            ids = self.pieces[piece] = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        return ids

    def word_ids(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN_WORD.fullmatch(text):
            return b"".join(map(self.piece_ids, PLAIN_PIECES.findall(text.lower())))
        return self.whole_ids(text)

    def whole_ids(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        if b"<|" in text:
            return self.whole_ids(text.decode())
        return b"".join(map(self.words.__getitem__, text.split()))


TOKENIZERS: dict[str, WordTokenizer] = {}


def token_pieces(tokenizer_path: str, length: int, end_id: int):
    """Each document's tokens in pieces of at most ``length``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in TOKENIZERS:
            TOKENIZERS[tokenizer_path] = WordTokenizer(tokenizer_path)
        encode = TOKENIZERS[tokenizer_path].encode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = []
                for doc_id, text in zip(part.column("id").to_pylist(), part.column("text").cast(pa.binary())):
                    tokens = encode(text.as_py()) + end
                    rows += [(doc_id, i, i * length, tokens[4 * i * length:4 * (i + 1) * length])
                             for i in range(-(-len(tokens) // (4 * length)))]
                ids, numbers, starts, tokens = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(tokens, pa.binary())], names=["id", "piece", "start", "tokens"])

    return run


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest pieces first, each into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some bin has r tokens of room
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(piece)
        else:
            room, at = capacity, len(bins)
            bins.append([piece])
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def drain(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges that raise the sum of squared fills."""
    fills = [int(lengths[pieces].sum()) for pieces in bins]
    open_bins = sorted((at for at in range(len(bins)) if fills[at] < capacity), key=lambda at: fills[at])
    for donor in open_bins:
        fewest = -(-sum(fills) // capacity)
        if sum(fill > 0 for fill in fills) == fewest:
            break
        others = [at for at in open_bins if at != donor and fills[at] >= fills[donor] > 0]
        improved = bool(others)
        while improved and bins[donor]:
            improved = False
            single = [(at, i) for at in others for i in range(len(bins[at]))]
            at_bin = np.array([at for at, _ in single])
            sizes = np.array([int(lengths[bins[at][i]]) for at, i in single])
            rooms = np.array([capacity - fills[at] for at in others])
            room = np.array([capacity - fills[at] for at, _ in single])
            for piece in sorted(bins[donor], key=lambda p: -lengths[p]):
                size = int(lengths[piece])
                if (fits := np.flatnonzero(rooms >= size)).size:
                    to, back = others[fits[np.argmin(rooms[fits])]], []
                else:
                    gain = np.where((sizes < size) & (room >= size - sizes), size - sizes, 0)
                    pair = np.where(at_bin[1:] == at_bin[:-1], sizes[1:] + sizes[:-1], size)
                    pair_gain = np.where((pair < size) & (room[1:] >= size - pair), size - pair, 0)
                    if max(gain.max(initial=0), pair_gain.max(initial=0)) == 0:
                        continue
                    if gain.max() >= pair_gain.max(initial=0):
                        to, i = single[int(gain.argmax())]
                        back = [bins[to][i]]
                    else:
                        to, i = single[int(pair_gain.argmax())]
                        back = [bins[to][i], bins[to][i + 1]]
                bins[to] = [p for p in bins[to] if p not in back] + [piece]
                bins[donor] = [p for p in bins[donor] if p != piece] + back
                moved = size - int(lengths[back].sum()) if back else size
                fills[to] += moved
                fills[donor] -= moved
                improved = True
                break
    return [pieces for pieces in bins if pieces]


def pack_group(capacity: int):
    """Places one group's pieces; sequence numbers are unique through the group's number."""

    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "id", "piece"], ascending=False, ignore_index=True)
        lengths = pieces["length"].to_numpy()
        sequence, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        for number, members in enumerate(drain(best_fit(lengths, capacity), lengths, capacity)):
            sequence[members] = (int(key[0]) << 32) + number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return pieces.assign(sequence_id=sequence, offset=offset).drop(columns="group")

    return run


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' tokens (little-endian unsigned 32-bit ids) in pieces; stored once."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    pieces = texts.mapInArrow(token_pieces(tokenizer_path, length, end_id),
                              "id bigint, piece int, start bigint, tokens binary")
    return stored(pieces.select("*", (F.octet_length("tokens") / 4).cast("bigint").alias("length"),
                                F.monotonically_increasing_id().alias("row")), "token-pieces")


def packed(pieces: DataFrame, length: int, group_pieces: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``id``, ``piece``, ``length`` and ``row``."""
    groups = max(1, round(pieces.count() / group_pieces))
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("bigint"))
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return grouped.groupBy("group").applyInPandas(
        pack_group(length), f"{schema}, sequence_id bigint, offset bigint")


def packed_sequences(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id``, ``piece``, ``start``, ``length``, ``tokens``,
    ``sequence_id`` and ``offset``.

    Null and empty texts are documents of one token, the end token. Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    Sorted by ``offset``, a sequence's tokens follow one another without gaps.
    """
    pieces = tokenized_pieces(docs, tokenizer_path, length, end_id, id_col, text_col)
    places = packed(pieces.select("id", "piece", "length", "row"), length)
    return pieces.join(places.select("row", "sequence_id", "offset"), "row").select(
        "id", "piece", "start", "length", "tokens", "sequence_id", "offset")


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens, with a checksum of their ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenized_pieces(read_table(spark, tables_dir, "documents"), path, 4096, 1)
    places = packed(pieces.select("id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "row"), 4096)
    return places.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

"""Encoding whole texts with a byte-pair vocabulary, and decoding them again.

The distinct words of a slice of texts lie in one flat array of symbols. In each round every
word merges its pair of lowest rank, leftmost first, all words at once; the array is then
compacted, and words without a pair left drop out. A pair also merges at once if no later
merge can take one of its symbols before its turn comes, so that a word of a million
characters needs no more rounds than its parts would. The result is the one that the
sentencepiece library gives for models of byte pairs with an identity normalizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .words import as_bytes

MODEL_NAME = "piece_bpe_32k.model"
SLICE_CHARS = 1 << 20
SPACE = "▁"
NEVER = np.int32(2**31 - 1)
ENCODED = "doc_id long, ids array<int>, decoded string"
_SEGMENT = re.compile(" +[^ ]*")


@dataclass
class Vocabulary:
    """Merges and pieces of one model as arrays.

    ``pairs`` are two neighbouring symbols. They merge to ``pair_ids``, or -1 if they do not.
    ``takes_right`` is the lowest rank of a merge of the right one with the left one or with
    any piece that ends in it; ``takes_left`` that of a merge of the left one with the right
    one or any piece that begins with it.
    """

    chars: np.ndarray
    char_ids: np.ndarray
    pairs: np.ndarray
    pair_ids: np.ndarray
    takes_right: np.ndarray
    takes_left: np.ndarray
    ranks: np.ndarray
    alone: np.ndarray
    bytes_from: int
    piece_bytes: np.ndarray
    piece_starts: np.ndarray
    piece_sizes: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model of byte pairs; its pieces may hold a space only at their start."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    reserved = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
    normal = {p: i for i, p in enumerate(names) if not reserved[i]}
    if any(SPACE in p.lstrip(SPACE) for p in normal):
        raise ValueError("pieces that span words are not supported")
    if not any(model.is_byte(i) for i in range(size)):
        raise ValueError("the model needs pieces for single bytes")
    ranks = np.unique([-model.get_score(i) for i in range(size)], return_inverse=True)[1].astype(np.int32)
    pairs, takes_right, takes_left, alone = {}, {}, {}, np.zeros(size, dtype=bool)
    for piece, i in normal.items():
        for k in range(1, len(piece)):
            a, b = normal.get(piece[:k]), normal.get(piece[k:])
            if a is not None and b is not None:
                pairs[a << 32 | b] = i
                # A piece ranked before one of its parts may form between two merges of that part.
                for part in (a, b):
                    alone[part] |= ranks[part] >= ranks[i]
                rank = int(ranks[i])
                for end in (normal.get(piece[j:k]) for j in range(k)):
                    if end is not None:
                        takes_right[end << 32 | b] = min(rank, takes_right.get(end << 32 | b, NEVER))
                for begin in (normal.get(piece[k:j]) for j in range(k + 1, len(piece) + 1)):
                    if begin is not None:
                        takes_left[a << 32 | begin] = min(rank, takes_left.get(a << 32 | begin, NEVER))
    keys = np.array(sorted(takes_right.keys() | takes_left.keys()), np.int64)
    column = lambda found, default, kind: np.array([found.get(k, default) for k in keys.tolist()], kind)
    single = sorted((ord(p), i) for p, i in normal.items() if len(p) == 1)
    text = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if reserved[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
    sizes = np.array([len(t) for t in text])
    return Vocabulary(
        np.array([c for c, _ in single], np.int64), np.array([i for _, i in single], np.int64), keys,
        column(pairs, -1, np.int64), column(takes_right, NEVER, np.int32), column(takes_left, NEVER, np.int32), ranks, alone, names.index("<0x00>"),
        np.frombuffer(b"".join(text), np.uint8), np.cumsum(sizes) - sizes, sizes,
    )


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with the given starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]


def merges(vocabulary: Vocabulary, symbols: np.ndarray, pairs_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merged piece, its rank, ``takes_right`` and ``takes_left`` for the pairs that start at the given places."""
    keys = symbols[pairs_at] << 32 | symbols[pairs_at + 1]
    at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    found = (vocabulary.pairs[at] == keys) & (symbols[pairs_at] >= 0) & (symbols[pairs_at + 1] >= 0)
    ids = np.where(found, vocabulary.pair_ids[at], -1)
    known = lambda ranks: np.where(found, ranks[at], NEVER)
    return ids, np.where(ids >= 0, vocabulary.ranks[ids], NEVER), known(vocabulary.takes_right), known(vocabulary.takes_left)


def shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    """The ranks of the places ``by`` to the left, or to the right if it is negative."""
    edge = np.full(min(abs(by), len(ranks)), NEVER)
    return np.concatenate([edge, ranks[:-by]] if by > 0 else [ranks[-by:], edge])


def opens_earlier(vocabulary: Vocabulary, left: np.ndarray, piece: np.ndarray, right: np.ndarray, grows_left: np.ndarray, grows_right: np.ndarray) -> np.ndarray:
    """Whether each piece can merge with a neighbour at no higher rank than its own.

    Neighbours below 0 do not count. One that ``grows`` before the piece's turn stands for all that it may become.
    """
    own = vocabulary.ranks[piece]
    pairs = np.stack([left, piece, right], 1).ravel()
    at = np.arange(0, len(pairs), 3)
    _, rank, takes_right, _ = merges(vocabulary, pairs, at)
    opens = np.where(grows_left, takes_right, rank) <= own
    _, rank, _, takes_left = merges(vocabulary, pairs, at + 1)
    return opens | (np.where(grows_right, takes_left, rank) <= own)


def encode_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of all words, and where each word's ids begin and how many there are."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    at = np.minimum(np.searchsorted(vocabulary.chars, codes), len(vocabulary.chars) - 1)
    symbols = np.where(vocabulary.chars[at] == codes, vocabulary.char_ids[at], -codes - 1)
    word = np.arange(len(words))
    inner = np.ones(len(symbols), dtype=bool)
    inner[np.cumsum(sizes) - 1] = False
    merged, rank, takes_right, takes_left = np.full(len(symbols), -1), *(np.full(len(symbols), NEVER) for _ in range(3))
    places = np.flatnonzero(inner)
    merged[places], rank[places], takes_right[places], takes_left[places] = merges(vocabulary, symbols, places)
    done_word, done_size, done_symbols = [], [], []
    while len(word):
        starts = np.cumsum(sizes) - sizes
        over = np.minimum.reduceat(rank, starts) == NEVER
        if over.any():
            gone = np.repeat(over, sizes)
            done_word.append(word[over])
            done_size.append(sizes[over])
            done_symbols.append(symbols[gone])
            word, sizes = word[~over], sizes[~over]
            symbols, merged, rank, inner, takes_right, takes_left = (x[~gone] for x in (symbols, merged, rank, inner, takes_right, takes_left))
            if not len(word):
                break
        owner = np.repeat(np.arange(len(word)), sizes)
        # Where no merge can ever cross, a word falls into parts that do not wait for each other.
        closed = (takes_right == NEVER) & (takes_left == NEVER)
        closed &= ~inner | (shifted(takes_right, 1) == NEVER) | (shifted(takes_left, -1) == NEVER)
        begins = np.append(True, closed[:-1])
        part = np.cumsum(begins) - 1
        # Nothing can take these symbols before their own merge, which no merge before it needs to wait for.
        # A neighbour that cannot grow before that can only take them as it is.
        free = (rank < shifted(rank, 1)) & (rank <= shifted(rank, -1))
        grows_left, grows_right = shifted(takes_right, 2) <= rank, shifted(takes_left, -2) <= rank
        free &= ((rank < shifted(takes_right, 1)) | ~grows_left) & ((rank <= shifted(takes_left, -1)) | ~grows_right)
        lowest = (rank == np.minimum.reduceat(rank, np.flatnonzero(begins))[part]) & (rank < NEVER)
        hit = np.flatnonzero(lowest | free)
        early = hit[vocabulary.alone[merged[hit]]]
        left = np.where((early > 0) & inner[early - 1], symbols[early - 1], -1)
        right = np.where(inner[early + 1], symbols[np.minimum(early + 2, len(symbols) - 1)], -1)
        early = early[opens_earlier(vocabulary, left, merged[early], right, grows_left[early], grows_right[early])]
        free[early] = False
        hit = np.flatnonzero(lowest | free)
        # Of neighbouring pairs that share a symbol, every second one merges, from the left.
        fresh = np.ones(len(hit), dtype=bool)
        fresh[1:] = hit[1:] != hit[:-1] + 1
        run = np.flatnonzero(fresh)
        take = (np.arange(len(hit)) - run[np.cumsum(fresh) - 1]) % 2 == 0
        early = early[lowest[early]]
        if len(early):
            lonely = np.zeros(part[-1] + 1, dtype=bool)
            lonely[part[early]] = True
            low = np.flatnonzero(lowest)
            first = np.zeros(len(symbols), dtype=bool)
            first[low[np.append(True, part[low[1:]] != part[low[:-1]])]] = True
            take = np.where(lonely[part[hit]], first[hit] | free[hit], take)
        hit = hit[take]
        symbols[hit] = merged[hit]
        inner[hit] = inner[hit + 1]
        stay = np.ones(len(symbols), dtype=bool)
        stay[hit + 1] = False
        sizes = sizes - np.bincount(owner[hit], minlength=len(word))
        hit = hit - np.arange(len(hit))
        symbols, merged, rank, inner, takes_right, takes_left = (x[stay] for x in (symbols, merged, rank, inner, takes_right, takes_left))
        near = np.unique(np.concatenate([hit, hit[hit > 0] - 1]))
        merged[near], rank[near], takes_right[near], takes_left[near] = -1, NEVER, NEVER, NEVER
        near = near[inner[near]]
        merged[near], rank[near], takes_right[near], takes_left[near] = merges(vocabulary, symbols, near)
    order = np.concatenate(done_word) if done_word else np.empty(0, np.int64)
    sizes = np.concatenate(done_size) if done_size else np.empty(0, np.int64)
    symbols = np.concatenate(done_symbols) if done_symbols else np.empty(0, np.int64)
    ids, each = bytes_of_unknown(vocabulary, symbols)
    ends = np.concatenate([[0], np.cumsum(each)])
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    starts, counts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    starts[order], counts[order] = ends[cuts[:-1]], ends[cuts[1:]] - ends[cuts[:-1]]
    return ids, starts, counts


def bytes_of_unknown(vocabulary: Vocabulary, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the symbols, with characters outside the vocabulary as their bytes; ids per symbol."""
    each = np.ones(len(symbols), np.int64)
    odd = np.flatnonzero(symbols < 0)
    if not len(odd):
        return symbols.astype(np.int32), each
    kinds, which = np.unique(symbols[odd], return_inverse=True)
    spelled = [np.frombuffer(chr(-k - 1).encode("utf-8", "replace"), np.uint8) + vocabulary.bytes_from for k in kinds.tolist()]
    sizes = np.array([len(s) for s in spelled])
    each[odd] = sizes[which]
    starts = np.arange(len(symbols))
    starts[odd] = len(symbols) + (np.cumsum(sizes) - sizes)[which]
    return ragged(np.concatenate([symbols, *spelled]), starts, each).astype(np.int32), each


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of all texts, and the number of ids of each text."""
    split = [[] if not t else t.split(" ") if " " not in (t[0], t[-1]) and "  " not in t and SPACE not in t else [s[1:] for s in _SEGMENT.findall(" " + t.replace(SPACE, " "))] for t in texts]
    index = dict.fromkeys(w for words in split for w in words)
    for i, w in enumerate(index):
        index[w] = i
    if not index:
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    ids, starts, counts = encode_words(vocabulary, [SPACE + w.replace(" ", SPACE) for w in index])
    used = np.fromiter((index[w] for words in split for w in words), np.int64)
    sizes = np.concatenate([[0], np.cumsum(counts[used])])
    cuts = np.cumsum([0, *map(len, split)])
    return ragged(ids, starts[used], counts[used]), sizes[cuts[1:]] - sizes[cuts[:-1]]


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> list[str]:
    """Texts of the ids, without the space that encoding puts before the first word."""
    sizes = vocabulary.piece_sizes[ids]
    raw = ragged(vocabulary.piece_bytes, vocabulary.piece_starts[ids], sizes).tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    return [raw[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Ids of every whole text and the text that they decode to.

    Takes ``doc_id`` and ``text``; other columns are ignored. A missing text counts as
    empty and has no ids. Characters without a piece become their bytes, so every text
    decodes to itself; only the sign U+2581 comes back as the space it stands for.
    ``model_file`` is read where the job is submitted and sent to the tasks, four
    megabytes for 32,000 pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(load_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            sizes = as_bytes(batch["text"])
            slices = np.cumsum(np.array([len(t) for t in sizes.to_pylist()], np.int64)) // SLICE_CHARS if len(sizes) else np.empty(0, np.int64)
            for k in np.unique(slices):
                rows = np.flatnonzero(slices == k)
                part = batch.slice(rows[0], len(rows))
                texts = [t.decode("utf-8", "replace") for t in sizes.slice(rows[0], len(rows)).to_pylist()]
                ids, counts = encode_texts(vocabulary, texts)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.array(decode_ids(vocabulary, ids, counts), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def encoding_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the decoded text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    encoded = encode_documents(read_table(spark, data_dir, "documents"), model_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

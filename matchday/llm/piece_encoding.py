"""Encoding of text into the pieces of a SentencePiece BPE model by suffix-array matching, and decoding.

Each batch of words is indexed by a suffix array. A binary search finds every place where a piece occurs, and these
matches are the edges of a graph over text positions. Sorted by position, they are relaxed from left to right: an
edge holds if its piece can follow the piece that ends where it starts, that is, if no merge of the model would
have joined characters across their border. The result equals that of the model's own merging order.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from matchday.llm.text import pieces as parts_of

SPACE = "▁"
#: Characters outside the vocabulary get temporary ids from here on, and are then written as bytes.
OTHER = 1 << 21
#: Words whose pieces a task keeps for its next batches.
KEPT_WORDS = 250_000
#: Words that are matched at once, which bounds the memory for edges.
WORDS_AT_ONCE = 10_000
#: Positions where fewer pieces end, as in the rest of a very long word, are relaxed one by one instead of at once.
FEW = 64
#: Pairs of pieces that a task remembers for long words.
KEPT_PAIRS = 1 << 16
NEVER = np.int64(1 << 40)


class Pieces(NamedTuple):
    texts: list[str]  # pieces of several characters that merging can produce
    ids: np.ndarray
    single: dict[int, int]  # pieces of one character, by code point
    made: np.ndarray  # by id: when the piece is merged, or -1 for single characters
    left: np.ndarray  # by id: the two pieces merged last
    right: np.ndarray
    pairs: np.ndarray  # sorted ``a << 32 | b`` of pieces that can merge, and what they become
    merged: np.ndarray
    byte_ids: np.ndarray
    spelled: list[bytes]  # by id


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(path: str) -> Pieces:
    """Reads the vocabulary of a model file on the driver; tasks get the tables, not the path."""
    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = {model.id_to_piece(i): i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    order = {text: -model.get_score(i) for text, i in plain.items()}
    made, left, right = np.full(size, -1, np.int64), np.arange(size), np.arange(size)
    known = {text: i for text, i in plain.items() if len(text) == 1}
    for text in sorted((t for t in plain if len(t) > 1), key=order.get):
        symbols, last = list(text), None
        while len(symbols) > 1:
            options = [(order[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if a + b in order]
            if not options:
                break
            at = min(options)[1]
            last = symbols[at:at + 2]
            symbols[at:at + 2] = ["".join(last)]
        if len(symbols) == 1 and all(x in plain for x in last):
            known[text] = i = plain[text]
            made[i], left[i], right[i] = order[text] + 1, plain[last[0]], plain[last[1]]
    pairs = sorted((known[t[:k]] << 32 | known[t[k:]], i) for t, i in known.items() for k in range(1, len(t)) if t[:k] in known and t[k:] in known)
    keys, merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
    texts = sorted(t for t in known if len(t) > 1)
    spelled = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    single = {ord(t): i for t, i in known.items() if len(t) == 1}
    return Pieces(texts, np.array([known[t] for t in texts]), single, made, left, right, keys, merged, byte_ids, spelled)


def _can_follow(a: np.ndarray, b: np.ndarray, model: Pieces) -> np.ndarray:
    """Whether pieces ``b`` may stand after pieces ``a``.

    Undoes the merges at both sides of the border, the latest first. If the two pieces that meet there could have merged
    before the merge just undone, they would have.
    """
    key, back = np.unique(a << 32 | b, return_inverse=True)
    a, b = key >> 32, key & 0xFFFFFFFF
    good, limit = np.ones(len(key), bool), np.full(len(key), NEVER)
    open_ = np.flatnonzero((a < OTHER) & (b < OTHER))
    while len(open_):
        x, y = a[open_], b[open_]
        pair = x << 32 | y
        at = np.minimum(np.searchsorted(model.pairs, pair), len(model.pairs) - 1)
        joins = (model.pairs[at] == pair) & (2 * model.made[model.merged[at]] < limit[open_])
        good[open_[joins]] = False
        first, second = model.made[x], model.made[y]
        undo_left = first > second
        limit[open_] = np.where(undo_left, 2 * first, 2 * second + 1)  # on a tie the merge further left comes first
        a[open_], b[open_] = np.where(undo_left, model.right[x], x), np.where(undo_left, y, model.left[y])
        open_ = open_[~joins & (np.maximum(first, second) >= 0)]
    return good[back]


def _pair_test(model: Pieces) -> Callable[[int, int], bool]:
    """``_can_follow`` for one pair at a time, which remembers its answers."""
    made, left, right = model.made.tolist(), model.left.tolist(), model.right.tolist()
    joined = dict(zip(model.pairs.tolist(), (2 * model.made[model.merged]).tolist(), strict=True))

    @lru_cache(KEPT_PAIRS)
    def test(a: int, b: int) -> bool:
        limit = int(NEVER)
        while a < OTHER and b < OTHER:
            if joined.get(a << 32 | b, limit) < limit:
                return False
            first, second = made[a], made[b]
            if first < 0 and second < 0:
                break
            if first > second:
                a, limit = right[a], 2 * first
            else:
                b, limit = left[b], 2 * second + 1
        return True

    return test


class Matcher:
    """Finds pieces in a text by a suffix array over packed characters."""

    def __init__(self, model: Pieces):
        letters = sorted({c for t in model.texts for c in t})
        bits = len(letters).bit_length()
        self.model, self.bits, self.width = model, bits, 63 // bits
        self.can_follow = _pair_test(model)
        self.rank = np.zeros(0x110000, np.int64)  # 0: no longer piece has this character
        self.rank[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.single = np.arange(0x110000, dtype=np.int64) + OTHER
        self.single[list(model.single)] = list(model.single.values())
        self.sizes = np.array([len(t) for t in model.texts])
        blocks = -(-self.sizes.max() // self.width)
        codes = np.zeros((len(model.texts), blocks * self.width), np.int64)
        for i, text in enumerate(model.texts):
            codes[i, :len(text)] = self.rank[[ord(c) for c in text]]
        shifts = bits * np.arange(self.width - 1, -1, -1)
        self.low = (codes.reshape(len(codes), blocks, self.width) << shifts).sum(axis=2)
        rest = np.where(np.arange(blocks * self.width) < self.sizes[:, None], 0, (1 << bits) - 1)
        self.high = self.low + (rest.reshape(codes.shape[0], blocks, self.width) << shifts).sum(axis=2)

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and piece id of every match, single characters included."""
        rank = np.concatenate([self.rank[codes], np.zeros(self.low.shape[1] * self.width, np.int64)])
        key = np.zeros(len(rank) - self.width, np.int64)
        for i in range(self.width):
            key = key << self.bits | rank[i:len(rank) - self.width + i]
        array = np.argsort(key[:len(codes)])
        ordered = key[array]
        first = np.searchsorted(ordered, self.low[:, 0])
        count = np.searchsorted(ordered, self.high[:, 0], side="right") - first
        piece = np.repeat(np.arange(len(count)), count)
        start = array[np.arange(len(piece)) + np.repeat(first - np.cumsum(count) + count, count)]
        for block in range(1, self.low.shape[1]):  # pieces longer than a key
            long = self.sizes[piece] > block * self.width
            after = key[np.minimum(start + block * self.width, len(key) - 1)]
            holds = ~long | ((after >= self.low[piece, block]) & (after <= self.high[piece, block]))
            piece, start = piece[holds], start[holds]
        letters = np.flatnonzero(codes != 10)
        return (np.concatenate([start, letters]), np.concatenate([self.sizes[piece], np.ones(len(letters), np.int64)]), np.concatenate([self.model.ids[piece], self.single[codes[letters]]]))


def encode_words(words: list[str], matcher: Matcher) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words end to end, and how many each word has.

    No piece crosses the ends of a word, and no word holds a line end, which separates words here.
    """
    codes = np.frombuffer(("\n".join(words) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    start, size, ids = matcher.edges(codes)
    ends = np.flatnonzero(codes == 10)
    begins = np.concatenate([[0], ends[:-1] + 1])
    begin = np.repeat(begins, ends - begins + 1)[start]
    last, before = np.full(len(codes) + 1, -1, np.int64), np.zeros(len(codes) + 1, np.int64)
    place = start + size - begin
    order = np.argsort(place, kind="stable")
    start, size, ids, begin = start[order], size[order], ids[order], begin[order]
    steps = np.append(np.flatnonzero(np.diff(place[order], prepend=-1)), len(order))
    wide = np.flatnonzero(np.diff(steps) >= FEW)
    steps = steps[:wide[-1] + 2 if len(wide) else 1].tolist()
    for a, b in zip(steps, steps[1:], strict=False):
        s, t = start[a:b], ids[a:b]
        holds = s == begin[a:b]
        inner = np.flatnonzero(~holds & (last[s] >= 0))
        if len(inner):
            holds[inner] = _can_follow(last[s[inner]], t[inner], matcher.model)
        last[(s + size[a:b])[holds]], before[(s + size[a:b])[holds]] = t[holds], s[holds]
    last, before = last.tolist(), before.tolist()
    for a in range(steps[-1], len(order), 1 << 16):
        part = slice(a, a + (1 << 16))
        for s, n, t, first in zip(start[part].tolist(), size[part].tolist(), ids[part].tolist(), begin[part].tolist(), strict=True):
            if s == first or (last[s] >= 0 and matcher.can_follow(last[s], t)):
                last[s + n], before[s + n] = t, s

    table = np.array([last, before])
    word, at, found = np.arange(len(words)), ends.copy(), []
    while len(word) >= FEW:
        more = at > begins[word]
        word, at = word[more], at[more]
        found.append((word, table[0, at]))
        at = table[1, at]
    for w, end, first in zip(word.tolist(), at.tolist(), begins[word].tolist(), strict=True):
        chain = []
        while end > first:
            chain.append(last[end])
            end = before[end]
        found.append((np.full(len(chain), w), np.array(chain[::-1], np.int64)))
    word, ids = (np.concatenate(x[::-1]) for x in zip(*found, strict=True))
    order = np.argsort(word, kind="stable")
    return _spelled_out(ids[order], word[order], len(words), matcher.model)


def _spelled_out(ids: np.ndarray, word: np.ndarray, words: int, model: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Replaces characters outside the vocabulary by the ids of their bytes, and counts the ids of each word."""
    other = np.flatnonzero(ids >= OTHER)
    if len(other):
        spelled = [model.byte_ids[list(chr(i - OTHER).encode("utf-8", "surrogatepass"))] for i in ids[other].tolist()]
        times = np.ones(len(ids), np.int64)
        times[other] = [len(x) for x in spelled]
        word, ids = np.repeat(word, times), np.repeat(ids, times)
        ids[ids >= OTHER] = np.concatenate(spelled)
    return ids.astype(np.int32), np.bincount(word, minlength=words)


#: A word: white space marks and what follows up to the next mark. The end of a line is a word of its own.
WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


def encoder(model: Pieces, keep: tuple[str, ...] = ()) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task runs to encode batches with ``doc_id``, ``text`` and the columns in ``keep``.

    It remembers the words it has met, and holds the words of one text at a time and the pieces of one part of a batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model)
        known: dict[str, int] = {}
        for batch in batches:
            for part in parts_of(batch):
                if not known or len(known) > KEPT_WORDS:
                    known = defaultdict(count(1).__next__, {"\n": 0})  # a new word gets the next number
                    ids, counts = model.byte_ids[[10]].astype(np.int32), np.ones(1, np.int64)
                numbers = [np.fromiter(map(known.__getitem__, WORD.findall(SPACE + t.replace(" ", SPACE)) if t else ()), np.int64) for t in part.column("text").to_pylist()]
                new = list(islice(reversed(known), len(known) - len(counts)))[::-1]
                found = [encode_words(new[i:i + WORDS_AT_ONCE], matcher) for i in range(0, len(new), WORDS_AT_ONCE)]
                ids, counts = np.concatenate([ids, *[x for x, _ in found]]), np.concatenate([counts, *[n for _, n in found]])
                word = np.concatenate(numbers)
                size = counts[word]
                ends = np.cumsum(size)
                first = (np.cumsum(counts) - counts)[word]
                found = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)]
                offsets = np.concatenate([[0], ends])[np.cumsum([0, *map(len, numbers)])].astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(part.column, keep), pieces], ["doc_id", *keep, "pieces"])

    return run


def encode(docs: DataFrame, model: Pieces, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep`` and ``pieces``, an array of piece ids, for every row.

    Whole texts are encoded. Null and empty texts have an empty array.
    """
    own = ("doc_id", *keep)
    return docs.select(*dict.fromkeys([*own, "text"])).mapInArrow(encoder(model, keep), f"{_fields(docs, own)}, pieces array<int>")


def decoder(model: Pieces, keep: tuple[str, ...] = ()) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task runs to decode batches with ``doc_id``, ``pieces`` and the columns in ``keep``, a part of a batch at a time."""
    own = ("doc_id", *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = np.array(model.spelled, object)
        for batch in batches:
            for part in parts_of(batch, "pieces"):
                texts = [b"".join(spelled[x.values.to_numpy()])[1:].decode("utf-8", "replace") if x.is_valid else "" for x in part.column("pieces")]
                yield pa.RecordBatch.from_arrays([*map(part.column, own), pa.array(texts, pa.string())], [*own, "text"])

    return run


def decode(docs: DataFrame, model: Pieces, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep`` and ``text`` of every row with ``pieces``, without the space that encoding puts in front.

    The text equals the encoded one, but for null texts, which come back empty, and for the mark that the model
    writes for a space, which comes back as a space. Null arrays count as empty.
    """
    own = ("doc_id", *keep)
    return docs.select(*dict.fromkeys([*own, "pieces"])).mapInArrow(decoder(model, keep), f"{_fields(docs, own)}, text string")


def _fields(docs: DataFrame, columns: tuple[str, ...]) -> str:
    return ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns)

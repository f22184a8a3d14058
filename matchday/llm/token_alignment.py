"""Alignment of two tokenizers over the same texts: where their tokens end together, and which tokens overlap.

Every batch is aligned as Arrow columns. The token lists are flattened, and running sums of token lengths within each
document give the byte at which every token ends. A hash join on document and end finds the common ends, which cut both
token lists into groups. Overlapping tokens are linked, and ``group_by`` counts the documents with each link per batch;
Spark adds these counts up and sets them beside the links of each document.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchday.llm.text import as_bytes, pieces
from matchday.session import run_dir

#: How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster encoder runs out of stack on longer runs of white space.
LONG_SPACE = 200_000
#: Links that this many rows at most hold are looked up in every task; all others are joined by a shuffle.
FREQUENT_LINKS = 1_000_000

LINK = "struct<a: int, b: int, times: int>"
SCHEMA = f"row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<{LINK}>, counts array<{LINK}>"


class Vocabulary(NamedTuple):
    """A tokenizer as tasks need it: the text of its file, and what makes an encoder of that."""

    spelled: list[bytes]  # by id
    source: bytes
    encoder: Callable[[bytes], Callable[[list[str]], pa.ListArray]]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranks(source: bytes) -> dict[bytes, int]:
    letters, parsed = _byte_letters(), json.loads(source)
    special = {t["content"] for t in parsed["added_tokens"]}
    return {bytes(letters[c] for c in text): i for text, i in parsed["model"]["vocab"].items() if text not in special}


def _byte_encoder(source: bytes) -> Callable[[list[str]], pa.ListArray]:
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=_ranks(source), special_tokens={})
    long_space, slow = re.compile(rf"\s{{{LONG_SPACE}}}"), []

    def ids(text: str) -> np.ndarray:
        if len(text) <= LONG_SPACE or not long_space.search(text):
            return fast.encode_to_numpy(text)
        if not slow:
            slow.append(Tokenizer.from_buffer(source))
            slow[0].encode_special_tokens = True
        return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(texts: list[str]) -> pa.ListArray:
        found = [ids(f" {text}") for text in texts]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32))

    return encode


def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer from its JSON file. It encodes a space and the text; special tokens in it are plain text."""
    with open(path, "rb") as file:
        source = file.read()
    ranks = _ranks(source)
    spelled = [b""] * (max(ranks.values()) + 1)
    for text, i in ranks.items():
        spelled[i] = text
    return Vocabulary(spelled, source, _byte_encoder)


def _piece_encoder(source: bytes) -> Callable[[list[str]], pa.ListArray]:
    model = SentencePieceProcessor(model_proto=source)
    return lambda texts: pa.array(model.encode(texts, num_threads=1), pa.list_(pa.int32()))


def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model, which puts a space in front of the text itself."""
    with open(path, "rb") as file:
        source = file.read()
    model = SentencePieceProcessor(model_proto=source)
    spelled = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]
    return Vocabulary(spelled, source, _piece_encoder)


def default_vocabularies() -> tuple[Vocabulary, Vocabulary]:
    """A byte-level and a SentencePiece tokenizer from the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return byte_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), piece_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))


class _Tokens:
    """One tokenizer's tokens of a batch: parent document, id and end of each."""

    def __init__(self, lists: pa.ListArray, spelled: pa.Array):
        self.lists = lists
        self.ids = pc.list_flatten(lists)
        self.doc = pc.list_parent_indices(lists)
        sizes = pc.binary_length(spelled).take(self.ids)
        self.sums = np.concatenate([[0], pc.cumulative_sum(pc.cast(sizes, pa.int64())).to_numpy()])
        counts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
        self.first = counts  # by document; one entry more than there are documents
        self.bounds = self.sums[counts]

    def joined(self, spelled: pa.Array) -> np.ndarray:
        return as_bytes_of(spelled.take(self.ids))

    def table(self, at: str) -> pa.Table:
        """Documents and the byte of the document at which each token ends, with the token's place as ``at``."""
        ends = self.sums[1:] - self.bounds[self.doc.to_numpy()]
        return pa.table({"doc": self.doc, "end": ends, at: np.arange(len(ends))})


def as_bytes_of(values: pa.Array) -> np.ndarray:
    """The bytes of all values, end to end."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64 if pa.types.is_large_binary(values.type) else np.int32)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data and len(values) else np.zeros(0, np.uint8)


def _emptied(lists: pa.ListArray, keep: np.ndarray) -> pa.ListArray:
    """The lists, with those not to keep empty."""
    return lists if keep.all() else pc.if_else(pa.array(keep), lists, pa.array([[]] * len(lists), lists.type))


class Aligner:
    """Aligns batches of texts; made once per task."""

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self.encoders = [v.encoder(v.source) for v in (first, second)]
        self.spelled = [pa.array(v.spelled, pa.large_binary()) for v in (first, second)]
        size = max(len(first.spelled), len(second.spelled))
        #: Every id as text with each mark that may follow it.
        self.numbers = pa.array([f"{i}{mark}" for i in range(size) for mark in (",", "|", ";", "")], pa.large_string())

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        data, offsets = as_bytes(spaced)
        a, b = self._tokens(texts.to_pylist(), data, offsets)
        common = a.table("a").join(b.table("b"), ["doc", "end"], join_type="inner", use_threads=False)
        ends_a, ends_b = np.sort(common["a"].to_numpy()), np.sort(common["b"].to_numpy())
        documents = len(texts)
        n_groups = np.bincount(a.doc.to_numpy()[ends_a], minlength=documents)
        groups, bounds = self._groups(a, b, ends_a, ends_b)

        # between two neighbouring ends, of whichever tokenizer, exactly one pair of tokens overlaps
        alone = np.ones(len(b.ids), bool)
        alone[ends_b] = False
        ends = np.sort(np.concatenate([a.sums[1:], b.sums[1:][alone]]))
        at_a, at_b = np.searchsorted(a.sums[1:], ends), np.searchsorted(b.sums[1:], ends)
        links = pa.table({"doc": a.doc.take(at_a), "a": a.ids.take(at_a), "b": b.ids.take(at_b)})
        held = links.group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc").combine_chunks()
        counts = held.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
        starts = np.searchsorted(held["doc"].to_numpy(), np.arange(documents + 1))
        return {
            "n_a": pa.array(np.diff(a.first)), "n_b": pa.array(np.diff(b.first)), "n_groups": pa.array(n_groups),
            "n_links": pa.array(np.bincount(links["doc"].to_numpy(), minlength=documents)),
            "groups": pa.LargeStringArray.from_buffers(documents, pa.py_buffer(bounds), pa.py_buffer(groups)).cast(pa.string()),
            "links": pa.ListArray.from_arrays(starts.astype(np.int32), _link_array(held)),
            "counts": pa.ListArray.from_arrays(np.array([0, *[len(counts)] * documents], np.int32), _link_array(counts)),
        }

    def _tokens(self, texts: list[str], data: np.ndarray, offsets: np.ndarray) -> list[_Tokens]:
        """Both token lists; texts that either tokenizer does not spell out exactly have no tokens in both."""
        lists, keep = [], np.diff(offsets) > 0
        for encode, spelled in zip(self.encoders, self.spelled, strict=True):
            found = encode(texts)
            tokens = _Tokens(_emptied(found, keep), spelled)
            joined = tokens.joined(spelled)
            if not np.array_equal(joined, data):
                for i in np.flatnonzero(keep).tolist():
                    keep[i] = np.array_equal(joined[tokens.bounds[i]:tokens.bounds[i + 1]], data[offsets[i]:offsets[i + 1]])
            lists.append((found, spelled))
        return [_Tokens(_emptied(found, keep), spelled) for found, spelled in lists]

    def _groups(self, a: _Tokens, b: _Tokens, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The groups of all documents as text, ``a1,a2|b1;a3|b2``, and where each document's text begins.

        Tokens go to their places, both lists interleaved by group, as numbers with the mark that follows; their bytes
        end to end are the text.
        """
        place, number = np.zeros(len(a.ids) + len(b.ids), np.int64), np.zeros(len(a.ids) + len(b.ids), np.int64)
        group = lambda tokens, ends: np.searchsorted(ends, np.arange(len(tokens.ids)))
        place_a = np.arange(len(a.ids)) + np.concatenate([[0], ends_b + 1])[group(a, ends_a)]
        place_b = np.arange(len(b.ids)) + np.concatenate([ends_a + 1, [0]])[group(b, ends_b)]
        marks_a, marks_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        marks_a[ends_a], marks_b[ends_b] = 1, 2
        last = b.first[1:][np.diff(b.first) > 0] - 1
        marks_b[last] = 3
        number[place_a], number[place_b] = 4 * a.ids.to_numpy().astype(np.int64) + marks_a, 4 * b.ids.to_numpy().astype(np.int64) + marks_b
        del place
        text = self.numbers.take(pa.array(number))
        starts = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1] if len(text) else np.zeros(1, np.int64)
        return as_bytes_of(text.cast(pa.large_binary())), np.ascontiguousarray(starts[a.first + b.first])


def _link_array(rows: pa.Table) -> pa.StructArray:
    columns = [pc.cast(rows[c].combine_chunks() if isinstance(rows[c], pa.ChunkedArray) else rows[c], pa.int32()) for c in ("a", "b", "count_all")]
    return pa.StructArray.from_arrays(columns, ["a", "b", "times"])


def align_tokens(docs: DataFrame, first: Vocabulary, second: Vocabulary) -> DataFrame:
    """Aligned tokens of every row of ``docs``: the groups as text, and each pair of overlapping tokens with its times.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` and ``n_links`` groups and overlapping occurrences. ``counts`` stands
    in one row per batch and says how many of its documents hold each pair. Texts that are null or empty, or that a
    tokenizer does not spell out exactly, have no tokens. Rows with the same ``doc_id`` are documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)
        for batch in batches:
            for part in pieces(batch):
                yield pa.RecordBatch.from_pydict({"row": part.column("row"), "doc_id": part.column("doc_id")} | aligner(part.column("text")))

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(run, SCHEMA)


def score_links(aligned: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every aligned row, with ``n_best`` and ``count_sum`` over its links.

    A pair's count is the number of documents that hold it. ``count_sum`` adds up the counts of all links, ``n_best``
    counts those links whose pair is the most common one of its first token. ``aligned`` is read several times, so it
    should be a stored table. Frequent pairs, of which there are ``FREQUENT_LINKS`` at most, are looked up without moving
    any link, so no pair that most documents share gathers in one task; only links of rarer pairs are shuffled.
    """
    spark = aligned.sparkSession
    path = f"{run_dir(spark, 'token_links')}/counts"
    pair = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long")).alias("pair")
    totals = aligned.select(F.inline("counts")).groupBy("a", "b").agg(F.sum("times").alias("docs"))
    most = totals.groupBy("a").agg(F.max("docs").alias("most"))
    totals.join(most, "a").select(pair, "docs", (F.col("docs") == F.col("most")).alias("best")).write.parquet(path)
    counts = spark.read.parquet(path)

    # the lowest power of two from which on few enough pairs are that frequent
    by_size = {r[0]: r[1] for r in counts.groupBy(F.floor(F.log2("docs")).cast("int")).count().collect()}  # 64 rows at most
    power = 0
    while sum(n for size, n in by_size.items() if size >= power) > FREQUENT_LINKS:
        power += 1
    frequent, rare = counts.where(F.col("docs") >= 2**power), counts.where(F.col("docs") < 2**power)
    links = aligned.select("row", *keep, F.inline_outer("links")).select("row", *keep, pair, "times").join(F.broadcast(frequent), "pair", "left")
    if power:
        left = F.col("pair").isNotNull() & F.col("docs").isNull()
        links = links.where(~left).unionByName(links.where(left).drop("docs", "best").join(rare, "pair"))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.coalesce(F.sum(F.col("docs") * F.col("times")), F.lit(0)).alias("count_sum")]
    return links.groupBy("row", *keep).agg(*sums).drop("row")

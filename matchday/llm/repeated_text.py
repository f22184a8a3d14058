"""Removal of repeated passages by a sparse suffix array that is sorted over the whole cluster.

Sorting every suffix of a large corpus would move each byte many times over. Here a text is read as a sequence of
tokens, 16-byte runs picked by their content, so that equal passages have equal tokens and every 50 bytes hold
one. Only suffixes at these tokens are sorted: sampled splitters deal them out by leading token, each bucket is
sorted locally, and neighbours in that order are compared. Equal leading tokens never fall into two buckets, so
nothing is missed at a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import PIECE, RangeHash, as_bytes, pieces

#: Length in bytes of the strings that are looked for, and of a token.
LENGTH, TOKEN = 50, 16
#: A run of neighbouring strings is stored as ``first * RUN + count``.
RUN = 64
LEAD = np.uint64(0xFFFFFFFF)
NO_ID = -(1 << 63)


def suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token: its hash, first string, count of strings, and a hash of all bytes these strings cover.

    Each 50-byte string belongs to the token in it with the smallest hash, the leftmost on ties; strings that
    follow each other and belong to one token form a run of at most 35. Strings never reach over the end of a text.
    """
    window = LENGTH - TOKEN + 1
    parts = []
    short = np.uint64((1 << 48) - 1)  # enough to tell tokens apart in most cases; the bytes themselves decide
    for begin in range(0, max(1, len(data) - LENGTH + 1), 2 * PIECE):
        part = data[begin:begin + 2 * PIECE + LENGTH - 1]
        if len(part) < LENGTH:
            continue
        hashed = RangeHash(part)
        at = np.arange(len(part) - TOKEN + 1)
        least = (hashed(at, at + TOKEN) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width = 1
        while 2 * width <= window:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < window:
            least = np.minimum(least[:width - window], least[window - width:])
        valid = np.ones(len(least), bool)
        inner = offsets[(offsets > begin) & (offsets < begin + len(part))] - begin
        for end in inner.tolist():
            valid[max(0, end - LENGTH + 1):end] = False
        first = np.flatnonzero(valid)
        if not len(first):
            continue
        token = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (token[1:] != token[:-1]) | (first[1:] != first[:-1] + 1)]))
        count = np.diff(np.append(new, len(first)))
        first, token = first[new], token[new]
        parts.append((hashed(token, token + TOKEN) & short, first + begin, count, hashed(first, first + count + LENGTH - 1)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, np.uint64))


def _suffix_table(docs: DataFrame) -> DataFrame:
    """``lead``, ``rest``, ``doc_id`` and ``run`` of every token.

    This table is the largest to be shuffled, so 96 bits hold both hashes: ``lead`` has 32 of the token's 48, and ``rest`` the
    others above 48 of the covered bytes. Only runs at equal tokens are told apart by the latter. ``run`` has its bytes in
    reverse, so that those which differ from row to row lie side by side, and shuffled rows compress better.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                data, offsets = as_bytes(part.column("text"))
                token, first, count, covered = suffixes(data, offsets)
                text = np.searchsorted(offsets, first, side="right") - 1
                ids = part.column("doc_id").take(pa.array(text))
                rest = token >> np.uint64(32) << np.uint64(48) | covered >> np.uint64(16)
                run = ((first - offsets[text]) * RUN + count).byteswap()
                yield pa.RecordBatch.from_arrays([ids, pa.array(run), pa.array(rest.view(np.int64)), pa.array((token & LEAD).view(np.int64))], ["doc_id", "run", "rest", "lead"])

    return docs.mapInArrow(find, "doc_id long, run long, rest long, lead long")


def _by_group(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 18) -> Iterator[pa.Table]:
    """Sorted batches put together anew, so that no group of equal keys is cut, with about ``rows`` rows each."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held, size = table.slice(cut).to_batches(), table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def _neighbours(suffix_table: DataFrame) -> DataFrame:
    """Runs that an earlier document repeats as a whole (``repeated``), and those to compare string by string.

    The latter are the first of their kind where other texts go on differently around the same token.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_group(batches, "lead"):
            lead, rest, doc = (table.column(c).to_numpy() for c in ("lead", "rest", "doc_id"))
            token = lead | (rest >> 48 & 0xFFFF) << 32
            new_token = np.concatenate([[True], token[1:] != token[:-1]])
            new = new_token | np.concatenate([[True], rest[1:] != rest[:-1]])
            starts = np.flatnonzero(new)
            kind = np.cumsum(new) - 1
            repeated = doc > doc[starts][kind]
            kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_token))[np.cumsum(new_token) - 1]
            wanted = repeated | (~repeated & (kinds > 1) & (new | (doc == doc[starts][kind])))
            run = table.column("run").to_numpy()[wanted].byteswap()
            yield pa.RecordBatch.from_pydict({"doc_id": doc[wanted], "run": run, "token": token[wanted], "repeated": repeated[wanted]})

    dealt = suffix_table.repartitionByRange("lead").sortWithinPartitions("lead", "rest", "doc_id")
    return dealt.mapInArrow(compare, "doc_id long, run long, token long, repeated boolean")


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed ``text``, which the steps that need whole texts read from one shuffle."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([compress(t.as_buffer()) for t in batch.column("text")], pa.binary())], ["doc_id", "packed"])

    # joins add this filter to some of their inputs; with it in all of them, their shuffles are the same
    return docs.mapInArrow(pack, "doc_id long, packed binary").where("doc_id is not null")


def _with_bytes(runs: DataFrame, packed: DataFrame) -> DataFrame:
    """Adds the bytes that each run covers."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed, wanted in zip(batch.column("packed"), batch.column("runs"), strict=True):
                data = zstandard.decompress(packed.as_buffer())
                for item in wanted.values.to_pylist():
                    first, count = divmod(item["run"], RUN)
                    out.append(data[first:first + count + LENGTH - 1])
            runs = batch.column("runs")
            rows = runs.flatten()
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))))
            yield pa.RecordBatch.from_arrays([ids, rows.field("run"), rows.field("token"), pa.array(out, pa.binary())], ["doc_id", "run", "token", "bytes"])

    grouped = runs.groupBy("doc_id").agg(F.collect_list(F.struct("run", "token")).alias("runs"))
    return packed.join(grouped, "doc_id").select("doc_id", "packed", "runs").mapInArrow(cut, "doc_id long, run long, token long, bytes binary")


def _repeated_strings(runs: DataFrame) -> DataFrame:
    """Of runs with their bytes, the strings that an earlier document has too: ``doc_id`` and ``run``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_group(batches, "token", 1 << 15):
            table = table.combine_chunks()
            data, offsets = as_bytes_of_binary(table.column("bytes").chunk(0) if table.num_rows else pa.array([], pa.binary()))
            count = np.diff(offsets) - LENGTH + 1
            row = np.repeat(np.arange(len(count)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            string = RangeHash(data)(offsets[row] + step, offsets[row] + step + LENGTH)
            doc = table.column("doc_id").to_numpy()[row]
            order = np.lexsort((doc, string))
            new = np.concatenate([[True], string[order][1:] != string[order][:-1]]) if len(order) else np.zeros(0, bool)
            found = order[doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]]
            first = table.column("run").to_numpy()[row[found]] // RUN + step[found]
            yield pa.RecordBatch.from_pydict({"doc_id": doc[found], "run": first * RUN + 1})

    return runs.repartition("token").sortWithinPartitions("token").mapInArrow(compare, "doc_id long, run long")


def as_bytes_of_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``as_bytes``, for binary values without nulls."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8), offsets


def without_repeats(docs: DataFrame) -> DataFrame:
    """Removes every byte of a 50-byte string that also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the other bytes as binary, for
    every row. Texts are UTF-8 bytes; strings never reach over a text's end and are judged on the input.
    Null and empty texts, and those under 50 bytes, lose nothing. Rows of one ``doc_id`` are not compared with each other.
    Rows without a ``doc_id`` come before all others. Other columns are ignored.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    packed = _packed(docs)
    found = _neighbours(_suffix_table(docs))
    strings = _repeated_strings(_with_bytes(found.where("not repeated"), packed))
    runs = found.where("repeated").select("doc_id", "run").unionByName(strings).groupBy("doc_id").agg(F.collect_list("run").alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, rows = batch.slice(start, 256), []
                for text, wanted in zip(part.column("packed"), part.column("runs"), strict=True):
                    data = np.frombuffer(zstandard.decompress(text.as_buffer()), np.uint8)
                    if not wanted.is_valid:
                        rows.append((len(data), 0, 0, data.tobytes()))
                        continue
                    first, count = np.divmod(wanted.values.to_numpy(), RUN)
                    depth = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + count + LENGTH - 1, minlength=len(data) + 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    rows.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()))
                columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = packed.join(runs, "doc_id", "left").select("doc_id", "packed", "runs")
    done = joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))

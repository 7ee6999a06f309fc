"""Removing passages that an earlier document has already.

A passage is any run of 50 bytes. Of the fingerprints of the 20-byte runs in a
passage the smallest stands for it, so equal passages have equal fingerprints.
Stretches of text whose fingerprint occurs only once can't hold a repeat. All
others are dealt out by fingerprint, so that equal passages meet in one task,
which sorts their suffixes and finds the smallest doc_id behind each passage.

Two things keep these tasks small when many documents share a line. Of equal
stretches a chunk sends only the first. And since the stretches around a common
line differ by what stands beside it, passages with a very common fingerprint are
dealt out by a fingerprint of all their bytes instead.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattcast.llm.staging import staged
from wattcast.llm.suffix_sorting import sorted_suffixes
from wattcast.llm.text_hashing import byte_runs, mix, steps, utf8
from wattcast.sources.tables import read_table

PASSAGE = 50
GRAM = 20
# Bytes of text in a chunk, passages in a stretch (as many as a mask has bits),
# and chunks for each task that sorts.
CHUNK = 4 << 20
# Bytes of text fingerprinted in one step; a longer text makes a step of its own.
STEP = 512 << 10
STRETCH = 64
CHUNKS_A_TASK = 2
# Stretches with one fingerprint, in all documents, from which it is very common.
COMMON = 50_000
NO_ID = np.iinfo(np.int64).max
FOUND = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows by ascending doc_id, compressed, about ``CHUNK`` bytes of text at a time."""
    for batch in batches:
        table = pa.table(batch).sort_by("doc_id").combine_chunks()
        _, starts = utf8(table["text"].combine_chunks())
        for first, last in steps(starts, CHUNK):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table.slice(first, last - first))
            yield pa.RecordBatch.from_pydict({"chunk": [uuid.uuid4().hex], "rows": [sink.getvalue().to_pybytes()]})


def _unpack(rows: pa.Scalar) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The rows of a chunk, the bytes of their texts, where these start, and
    their doc_ids."""
    table = pa.ipc.open_stream(rows.as_buffer()).read_all().combine_chunks()
    ids = table["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()
    text = table["text"].combine_chunks() if len(table) else pa.array([], pa.string())
    return table, *utf8(text), ids


def _stretches(data: np.ndarray, starts: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First passage, number of passages and fingerprint of each stretch of
    passages with one fingerprint; those with a ``common`` one stand alone.
    No stretch crosses texts, so a few texts at a time are enough to find them."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for a, b in steps(starts, STEP):
        first, size, key = _stretches_in(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], common)
        found.append((first + starts[a], size, key))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _stretches_in(data: np.ndarray, starts: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(data) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, width, window = byte_runs(data, GRAM), 1, PASSAGE - GRAM + 1
    while width < window:
        step = min(width, window - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    inside = np.ones(len(least), bool)
    for end in starts[1:-1]:
        inside[max(0, end - PASSAGE + 1) : end] = False
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    edges = np.flatnonzero(np.diff(np.append(inside, False).astype(np.int8), prepend=0) == -1)
    size = np.minimum(np.append(first[1:], len(least)), edges[np.searchsorted(edges, first, "right")]) - first
    parts = -(-size // STRETCH)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, size = np.repeat(first, parts) + STRETCH * part, np.repeat(size, parts) - STRETCH * part
    size, key = np.minimum(size, STRETCH), mix(least[first])
    alone = np.isin(key, common)
    if alone.any():
        parts = np.where(alone, size, 1)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, size, key, alone = (np.repeat(x, parts) for x in (first, size, key, alone))
        first = first + part
        size, key = np.where(alone, 1, size), np.where(alone, byte_runs(data, PASSAGE)[first], key)
    return first, size, key


def _common(chunks: DataFrame, n_chunks: int, most: int) -> np.ndarray:
    """Fingerprints of about ``most`` stretches or more, estimated from some of
    the chunks. What is removed doesn't depend on them, only how it is found."""
    share = min(1.0, max(8, n_chunks / 1000) / max(1, n_chunks))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch["rows"]:
                _, data, starts, _ = _unpack(rows)
                keys, counts = np.unique(_stretches(data, starts, np.zeros(0, np.uint64))[2], return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": keys[counts > 1].view(np.int64), "n": counts[counts > 1]})

    some = chunks.filter(F.pmod(F.xxhash64("chunk"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = some.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= most * share)
    return np.array([r.key for r in found.collect()], np.int64).view(np.uint64)


def _dealt(buckets: np.ndarray, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(buckets, kind="stable")
    ends = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
    for b in range(n_buckets):
        if ends[b] < ends[b + 1]:
            yield b, order[ends[b] : ends[b + 1]]


def _fingerprints(n_buckets: int, common: np.ndarray):
    """The distinct fingerprints of a chunk, 32 bits of each besides its bucket."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch["chunk"], batch["rows"], strict=True):
                _, data, starts, _ = _unpack(rows)
                keys = np.unique(_stretches(data, starts, common)[2])
                dealt = [(b, (keys[own] >> np.uint64(32)).astype(np.uint32)) for b, own in _dealt(keys % np.uint64(n_buckets), n_buckets)]
                yield pa.RecordBatch.from_pydict(
                    {"bucket": pa.array([b for b, _ in dealt], pa.int32()), "chunk": [chunk.as_py()] * len(dealt), "keys": pa.array([k.tobytes() for _, k in dealt], pa.binary())}
                )

    return found


def _repeated(rows: pa.Table) -> pa.Table:
    """Of each chunk's fingerprints in a bucket those that other chunks have too."""
    keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32)
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    several = counts[at] > 1
    ends = np.cumsum([len(x.as_buffer()) // 4 for x in rows["keys"]]).tolist()
    kept = [keys[a:b][several[a:b]].tobytes() for a, b in pairwise([0, *ends])]
    return rows.set_column(2, "keys", pa.array(kept, pa.binary()))


def _candidates(n_buckets: int, common: np.ndarray):
    """The stretches of a chunk that may hold repeats, dealt out by fingerprint.

    Equal stretches of one chunk are sent once, from the smallest doc_id. The
    others stay in a row of the chunk's own, with a negative bucket, which names
    for each the stretch that it is like: all passages of a larger doc_id are
    repeats, and those of the same one are if those of the first are.
    """
    kinds = {"bucket": pa.int32(), "chunk": pa.string()} | dict.fromkeys(("first", "size", "doc_id", "text", "masks", "like"), pa.binary())

    def found(left: pa.Table, right: pa.Table) -> pa.Table:
        dealt = []
        for chunk, rows in zip(left["chunk"], left["rows"], strict=True):
            _, data, starts, ids = _unpack(rows)
            first, size, key = _stretches(data, starts, common)
            bucket = key % np.uint64(n_buckets)
            short = bucket << np.uint64(32) | key >> np.uint64(32)
            elsewhere = [np.uint64(b) << np.uint64(32) | np.frombuffer(k.as_buffer(), np.uint32) for b, k in zip(right["bucket"].to_numpy(), right["keys"], strict=True)]
            _, at, counts = np.unique(short, return_inverse=True, return_counts=True)
            kept = np.flatnonzero((counts[at] > 1) | np.isin(short, np.concatenate([np.zeros(0, np.uint64), *elsewhere])))
            first, size, bucket = first[kept], size[kept], bucket[kept]
            owner = ids[np.searchsorted(starts, first, "right") - 1]
            raw, seen = data.tobytes(), {}
            ends = (first + size + PASSAGE - 1).tolist()
            like = np.array([seen.setdefault(raw[a:b], i) for i, (a, b) in enumerate(zip(first.tolist(), ends, strict=True))], np.int64)
            texts, sent = list(seen), np.unique(like)
            for b, own in _dealt(bucket[sent], n_buckets):
                text, own = b"".join(texts[i] for i in own), sent[own]
                values = (first[own].astype(np.int32).tobytes(), size[own].astype(np.uint8).tobytes(), owner[own].tobytes())
                dealt.append((b, chunk.as_py(), *values, pa.compress(text, "zstd", asbytes=True), None, None))
            again = np.flatnonzero(like != np.arange(len(like)))
            if len(again):
                like = like[again]
                every = np.uint64(2**64 - 1) >> (STRETCH - size[again]).astype(np.uint64)
                masks = np.where(owner[again] > owner[like], every, np.uint64(0))
                places = (first[x].astype(np.int32).tobytes() for x in (again, like))
                dealt.append((-1 - int(chunk.as_py()[:7], 16), chunk.as_py(), next(places), None, None, None, masks.tobytes(), next(places)))
        return pa.table({k: pa.array([row[i] for row in dealt], kind) for i, (k, kind) in enumerate(kinds.items())})

    return found


def _earlier(rows: pa.Table) -> pa.Table:
    """For each stretch a mask of its passages that a smaller doc_id has."""
    if rows["bucket"][0].as_py() < 0:
        return rows.select(["chunk", "first", "masks", "like"])
    joined = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
    size, doc_id = joined("size", np.uint8).astype(np.int64), joined("doc_id", np.int64)
    length = size + PASSAGE - 1
    cuts = np.cumsum([len(x.as_buffer()) for x in rows["size"]])
    sizes = np.diff(np.append(0, np.cumsum(length))[cuts], prepend=0).tolist()
    raw = b"".join(pa.decompress(t.as_buffer(), n, "zstd", asbytes=True) for t, n in zip(rows["text"], sizes, strict=True))
    seen: dict[bytes, int] = {}
    which = np.array([seen.setdefault(raw[e - n : e], len(seen)) for e, n in zip(np.cumsum(length).tolist(), length.tolist(), strict=True)], np.int64)
    smallest = np.full(len(seen), NO_ID)
    np.minimum.at(smallest, which, doc_id)
    text = np.frombuffer(b"".join(t + b"\0" for t in seen), np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in seen)])
    # The smallest doc_id of all passages that share their first 50 bytes.
    at, shared = sorted_suffixes(text, PASSAGE) if len(text) else (np.zeros(0, np.int32), np.zeros(0, np.int8))
    earliest = np.full(len(text) + 1, NO_ID)
    groups = np.flatnonzero(shared < PASSAGE)
    if len(groups):
        owner = smallest[np.searchsorted(begins, at, "right") - 1]
        earliest[at] = np.repeat(np.minimum.reduceat(owner, groups), np.diff(groups, append=len(at)))
    stretch = np.repeat(np.arange(len(size)), size)
    bit = np.arange(len(stretch)) - np.repeat(np.cumsum(size) - size, size)
    repeat = earliest[begins[which[stretch]] + bit] < doc_id[stretch]
    masks = np.add.reduceat(repeat.astype(np.uint64) << bit.astype(np.uint64), np.cumsum(size) - size)
    masks = pa.array([m.tobytes() for m in np.split(masks, cuts[:-1])], pa.binary())
    return pa.table({"chunk": rows["chunk"], "first": rows["first"], "masks": masks, "like": rows["like"]})


def _removed(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
    """The rows of a chunk with what is left of their texts."""
    for rows in left["rows"]:
        table, data, starts, _ = _unpack(rows)
        covers = np.zeros(len(data) + PASSAGE + 1, np.int64)
        places, likes = right["first"].to_pylist(), right["like"].to_pylist()
        first = np.frombuffer(b"".join(places), np.int32)
        like = np.frombuffer(b"".join(p if x is None else x for p, x in zip(places, likes, strict=True)), np.int32)
        masks, order = np.frombuffer(b"".join(right["masks"].to_pylist()), np.uint64), np.argsort(first)
        masks = masks | masks[order[np.searchsorted(first, like, sorter=order)]]
        for bit in range(STRETCH):
            at = first[(masks >> np.uint64(bit)) & np.uint64(1) == 1] + bit
            covers[at] += 1
            covers[at + PASSAGE] -= 1
        gone = np.cumsum(covers)[: len(data)] > 0
        found = {name.split()[0]: [] for name in FOUND.split(", ")}
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            own = gone[a:b]
            spans = int(np.count_nonzero(own[1:] & ~own[:-1]) + (own[0] if len(own) else 0))
            rest = data[a:b][~own].tobytes()
            # Characters that were cut are left out of the text, not of the digest.
            text = rest.decode("utf-8", "ignore")
            for column, value in zip(found.values(), (int(b - a), int(own.sum()), spans, hashlib.sha256(rest).hexdigest(), text), strict=True):
                column.append(value)
        for name, values in found.items():
            table = table.append_column(name, pa.array(values, pa.string() if name.startswith("kept") else pa.int64()))
        yield table


def shared_stretches(chunks: DataFrame, most: int = COMMON) -> DataFrame:
    """What each chunk sends to the task of each bucket of fingerprints."""
    n_chunks = chunks.count()
    n_buckets, common = max(16, n_chunks // CHUNKS_A_TASK), _common(chunks, n_chunks, most)
    keys = chunks.mapInArrow(_fingerprints(n_buckets, common), "bucket int, chunk string, keys binary")
    repeated = keys.groupBy("bucket").applyInArrow(_repeated, keys.schema)
    sent = "bucket int, chunk string, first binary, size binary, doc_id binary, text binary, masks binary, like binary"
    return chunks.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(_candidates(n_buckets, common), sent)


def remove_repeats(docs: DataFrame, most: int = COMMON) -> DataFrame:
    """``docs`` (doc_id, text, ...) with n_bytes, n_removed, n_spans,
    kept_sha256 and kept_text.

    Every byte is removed that lies in a run of 50 bytes which also starts in a
    document with a smaller doc_id; the given texts count, not what is left of
    them. A null text is empty, and a null doc_id larger than all others. Rows
    with one doc_id take nothing from each other. Columns already called like
    the new ones are replaced. ``most`` changes only how the work is dealt out:
    from so many stretches on a fingerprint counts as very common.
    """
    new = StructType.fromDDL(FOUND)
    docs = docs.drop(*new.names)
    chunks = staged(docs.mapInArrow(_chunks, "chunk string, rows binary"), "text-chunks")
    masks = shared_stretches(chunks, most).groupBy("bucket").applyInArrow(_earlier, "chunk string, first binary, masks binary, like binary")
    result = StructType(docs.schema.fields + new.fields)
    return chunks.groupBy("chunk").cogroup(masks.groupBy("chunk")).applyInArrow(lambda a, b: pa.concat_tables(_removed(a, b)), result)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and what is left."""
    return remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text", "kept_text")

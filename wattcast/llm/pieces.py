"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

A text is cut where pieces can start a word. New words of equal length advance
together: for every position, hashes of the substrings that end there are
looked up among the sorted piece hashes, and the best sum of scores so far is
kept with the length of its last piece. Words already seen by a worker come
from its cache.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattcast.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = "▁"
UNKNOWN = -1
# Limits of memory, not of results: words kept in a worker's cache, characters
# of texts cut at once, positions looked up at once, and positions of words
# that advance together.
CACHED = 500_000
AT_ONCE = 2_000_000
BLOCK = 16_384
TOGETHER = 131_072
# A character without a piece costs this much more than the rarest piece.
PENALTY = 10.0

# Pieces with a line break can't reach over it, so it ends a segment too.
SEGMENT = re.compile(r" *[^ \n]+| +|\n")


class Vocabulary(NamedTuple):
    """Piece hashes by length, sorted, with scores and ids beside them."""

    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    bytes_of: list[bytes]
    byte_ids: np.ndarray
    unknown_score: float


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _hashes(codes: np.ndarray) -> np.ndarray:
    found = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        found = found * BASE + column + np.uint64(1)
    return found


def load_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    Unigram models bring log probabilities. Merge-based models bring only
    ranks, as whole numbers; by Zipf's law a piece of rank r then counts as
    having a probability in proportion to 1 / (r + 1).
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(float(s).is_integer() for s in scores.values()):
        total = np.log(np.sum(1.0 / np.arange(1, len(plain) + 1)))
        scores = {i: -np.log1p(-s) - total for i, s in scores.items()}
    texts = {i: model.id_to_piece(i).replace(SPACE, " ") for i in plain}
    by_length = defaultdict(list)
    for i, text in texts.items():
        by_length[len(text)].append(i)
    tables = []
    for k in range(1, max(by_length) + 1):
        own = np.array(by_length[k], np.int32)
        keys = _hashes(_codes([texts[i] for i in own])) if len(own) else np.zeros(0, np.uint64)
        order = np.argsort(keys)
        tables.append((keys[order], np.array([scores[i] for i in own], np.float64)[order], own[order]))
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    if len(set(byte_ids.tolist())) < 256:
        raise ValueError(f"{model_file} has no byte pieces, so some texts could not be restored")
    bytes_of = [texts.get(i, "").encode() for i in ids]
    for b, i in enumerate(byte_ids):
        bytes_of[i] = bytes([b])
    return Vocabulary(tables, bytes_of, byte_ids, min(scores.values()) - PENALTY)


def _best_paths(codes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """For each end position and word, the id and the length of the last piece
    on the best path there. ``codes`` has a row for each word."""
    n, length = codes.shape
    most = min(len(vocabulary.tables), length)
    best = np.full((most + length + 1, n), -np.inf)  # position p is row p + most
    best[most] = 0.0
    ids, sizes = np.empty((length + 1, n), np.int32), np.empty((length + 1, n), np.uint8)
    every = np.arange(n)
    for start in range(0, length, BLOCK):
        stop = min(length, start + BLOCK)
        # Scores and ids of pieces by end position, piece length and word.
        score = np.full((stop - start, most, n), -np.inf)
        piece = np.full((stop - start, most, n), UNKNOWN, np.int32)
        score[:, 0] = vocabulary.unknown_score
        first = max(0, start - most + 1)
        hashes = np.zeros((stop - first, n), np.uint64)
        for k in range(1, most + 1):
            hashes = hashes[: max(0, stop - first - k + 1)]
            hashes = hashes * BASE + codes[:, first + k - 1 : stop].T + np.uint64(1)
            keys, scores, own = vocabulary.tables[k - 1]
            skip = max(0, start - first - k + 1)  # these end before this block
            if len(keys) and len(hashes) > skip:
                at = np.minimum(np.searchsorted(keys, hashes[skip:]), len(keys) - 1)
                hit = keys[at] == hashes[skip:]
                rows = slice(first + skip + k - 1 - start, None)
                score[rows, k - 1] = np.where(hit, scores[at], score[rows, k - 1])
                piece[rows, k - 1] = np.where(hit, own[at], UNKNOWN)
        for end in range(start + 1, stop + 1):
            # Row k - 1 of the reversed slice is the best sum k positions back.
            sums = score[end - start - 1] + best[end : end + most][::-1]
            chosen = sums.argmax(axis=0)
            best[end + most] = sums[chosen, every]
            ids[end] = piece[end - start - 1][chosen, every]
            sizes[end] = chosen + 1
    return ids, sizes


def encode_words(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """The ids of each word, as the bytes of an int32 array."""
    by_length = defaultdict(list)
    for word in words:
        by_length[len(word)].append(word)
    encoded = {}
    for length, group in by_length.items():
        step = max(1, TOGETHER // length)
        for part in (group[i : i + step] for i in range(0, len(group), step)):
            ids, sizes = _best_paths(_codes(part), vocabulary)
            at, every, steps = np.full(len(part), length), np.arange(len(part)), []
            while at.any():
                # Words that are done stay at position 0, where nothing is taken.
                steps.append(np.where(at > 0, ids[at, every], UNKNOWN - 1))
                at = np.where(at > 0, at - sizes[at, every], 0)
            paths = np.array(steps[::-1], np.int32).T
            taken = paths > UNKNOWN - 1
            data, ends = paths[taken].tobytes(), (4 * taken.sum(axis=1).cumsum()).tolist()
            encoded.update(zip(part, (data[a:b] for a, b in pairwise([0, *ends])), strict=True))
            for i in np.flatnonzero((paths == UNKNOWN).any(axis=1)):
                encoded[part[i]] = _with_bytes(part[i], paths[i][taken[i]], vocabulary).tobytes()
    return encoded


def _with_bytes(word: str, path: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """``path`` with the byte pieces of each character that has no piece."""
    at, found = 0, []
    for piece in path.tolist():
        if piece == UNKNOWN:
            found.extend(vocabulary.byte_ids[list(word[at].encode())].tolist())
            at += 1
        else:
            found.append(piece)
            at += len(vocabulary.bytes_of[piece].decode())
    return np.array(found, np.int32)


def encoder(vocabulary: Vocabulary):
    """A column function from text to piece ids. Null gives null, an empty text
    an empty array; any other text starts as if a space stood before it."""
    seen: dict[str, bytes] = {}

    def some(texts: list[str | None]) -> list[bytes]:
        segments = [SEGMENT.findall(" " + text) if text else [] for text in texts]
        words = set(chain.from_iterable(segments))
        if len(seen) > CACHED:
            seen.clear()
        seen.update(encode_words([w for w in words if w not in seen], vocabulary))
        return [b"".join([seen[w] for w in own]) for own in segments]

    def encode(texts: pa.Array) -> pa.Array:
        parts, size, waiting = [], 0, []
        for text in texts.to_pylist():
            waiting.append(text)
            size += len(text or "")
            if size > AT_ONCE:
                parts += some(waiting)
                size, waiting = 0, []
        parts += some(waiting)
        offsets = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(parts))])
        return pa.ListArray.from_arrays(pa.array(offsets), values, mask=texts.is_null())

    return F.arrow_udf(encode, "array<int>")


def decoder(vocabulary: Vocabulary):
    """A column function from piece ids to the text that they came from."""
    texts = np.array(vocabulary.bytes_of, object)

    def decode(pieces: pa.Array) -> pa.Array:
        restore = lambda ids: b"".join(texts[ids]).decode("utf-8", "replace")[1:]
        return pa.array([None if x is None else restore(x.to_numpy(zero_copy_only=False)) if len(x) else "" for x in (p.values for p in pieces)], pa.string())

    return F.arrow_udf(decode, "string")


def encoded(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with ``pieces``, the ids of the whole text, and ``restored``:
    whether decoding them gives the text again. Both are null for a null text.
    Columns already called so are replaced."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    vocabulary = load_vocabulary(path)
    text: Column = F.col("text")
    docs = docs.drop("pieces", "restored").withColumn("pieces", encoder(vocabulary)(text))
    return docs.withColumn("restored", decoder(vocabulary)(F.col("pieces")) == text)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, checked by decoding them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encoded(docs).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")

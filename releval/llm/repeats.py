"""Remove passages that an earlier document already has.

A window is a run of ``WINDOW`` consecutive words.  Each window belongs to its
minimiser, the shingle in it with the smallest hash, and consecutive windows
with the same minimiser travel together as one packed string, so that equal
windows of all documents meet in the same place.  There they are sorted, and
only the smallest document keeps a window.

Most minimisers occur in a single document.  Their windows cannot repeat, so
they are settled by the minimiser alone and do not travel.  A few minimisers are
so common that their windows would overload one place; those windows travel
singly, each by its own digest.  A bitmap of fixed size tells the common minimisers;
it takes some others for common too, and every task takes the same ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releval.llm.bitmaps import bitmap_of, in_bitmap
from releval.llm.cells import whole_cells

#: Words of a window.
WINDOW = 50
#: Words of a shingle.
SHINGLE = 8
#: A minimiser in more documents is common.  So no task sorts the windows of more
#: documents at once, however large the corpus is.
MOST_DOCUMENTS = 1000

_WORD_MIX, _STEP_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    # Words are padded to eight bytes and longer ones take several rounds.
    lengths = np.array([len(w) for w in words], np.int64)
    h = lengths.astype(np.uint64) * _STEP_MIX
    line = np.frombuffer(b"".join(words) + bytes(8), np.uint8)
    starts = np.cumsum(lengths) - lengths
    eights = np.lib.stride_tricks.sliding_window_view(line, 8)
    rest = np.arange(len(words))
    at = 0
    while rest.size:
        part = np.ascontiguousarray(eights[starts[rest] + at]).view(np.uint64).ravel()
        left = np.minimum(lengths[rest] - at, 8).astype(np.uint64)
        part = part & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
        mixed = (h[rest] ^ part) * _WORD_MIX
        h[rest] = mixed ^ (mixed >> np.uint64(32))
        at += 8
        rest = rest[lengths[rest] > at]
    return h


def window_minimisers(words: list[bytes]) -> np.ndarray:
    """The hash of each window's minimiser."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64)
    h = word_hashes(words)
    n = len(h) - SHINGLE + 1
    least = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        least = (least ^ h[i : i + n]) * _STEP_MIX
        least ^= least >> np.uint64(29)
    # The least of a power of two of neighbours, doubled until two of them cover
    # the window.
    span, width = 1, WINDOW - SHINGLE + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[: len(words) - WINDOW + 1], least[width - span :]).view(np.int64)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts and ends (exclusive)."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1])
    return starts, np.append(starts[1:], len(values))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, cut at space and the characters 9 to 13."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def travelling(words: list[bytes], own: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    """The windows that other documents may have, as (place, start, windows, packed).

    ``own`` has the minimisers that no other document has.  Windows of a minimiser
    in the bitmap ``common`` are packed singly, as digests.
    """
    minimisers = window_minimisers(words)
    single, settled = in_bitmap(minimisers.view(np.uint64), common), np.isin(minimisers, own)
    for a, b in zip(*(x.tolist() for x in runs(minimisers)), strict=True):
        if settled[a]:
            continue
        if single[a]:
            for i in range(a, b):
                digest = hashlib.blake2b(b" ".join(words[i : i + WINDOW]), digest_size=16).digest()
                yield int.from_bytes(digest[:8], "little", signed=True), i, 1, digest
        else:
            yield int(minimisers[a]), a, b - a, b" ".join(words[a : b + WINDOW - 1])


def unpacked(packed: bytes, windows: int) -> list[bytes]:
    """The windows of a packed string."""
    if windows == 1:
        return [packed]
    ends = [*np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist(), len(packed)]
    begins = [0, *(e + 1 for e in ends)]
    return [packed[begins[i] : ends[i + WINDOW - 1]] for i in range(windows)]


def _pieces(batches: Iterator[pd.DataFrame], common: np.ndarray) -> Iterator[pd.DataFrame]:
    """What travels of all documents.  Equal pieces of a document are one row.  Of equal
    pieces in a batch only those of the smallest document travel: the others keep
    none of their windows anyway."""
    for batch in batches:
        least: dict[tuple[int, int, bytes], tuple[int, dict[int, list[int]]]] = {}
        for doc, version, text, own in zip(batch["doc"], batch["version"], batch["text"], batch["own"], strict=True):
            for place, start, n, packed in travelling(words_of(text), np.asarray(own if own is not None else [], np.int64), common):
                known = least.get((place, n, packed))
                if known is None or doc < known[0]:
                    least[place, n, packed] = doc, {version: [start]}
                elif doc == known[0]:
                    known[1].setdefault(version, []).append(start)
        rows = [(place, doc, version, starts, n, packed) for (place, n, packed), (doc, at) in least.items() for version, starts in at.items()]
        yield pd.DataFrame(rows, columns=["place", "doc", "version", "starts", "n", "packed"]).astype({c: "int64" for c in ("place", "doc", "version", "n")})


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From pieces sorted by place: the windows that each document keeps, in runs."""
    for pieces in whole_cells(batches, "place"):
        columns = [pieces[c].tolist() for c in ("place", "doc", "version", "starts", "n", "packed")]
        kept: list[tuple[int, int, int]] = []
        for _, group in groupby(zip(*columns, strict=True), key=itemgetter(0)):
            rows = list(group)
            windows = sorted((text, row[1], k, i) for k, row in enumerate(rows) for i, text in enumerate(unpacked(row[5], row[4])))
            last, owner = None, None
            for text, doc, k, i in windows:
                if text != last:
                    last, owner = text, doc
                if doc == owner:
                    kept += [(doc, rows[k][2], int(start) + i) for start in rows[k][3]]
        at = np.array(sorted(set(kept)), np.int64).reshape(-1, 3)
        new = np.ones(len(at), bool)
        new[1:] = (at[1:, :2] != at[:-1, :2]).any(axis=1) | (at[1:, 2] != at[:-1, 2] + 1)
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(at)))
        yield pd.DataFrame({"doc": at[first, 0], "version": at[first, 1], "run": at[first, 2] << 32 | sizes})


def _without_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, own, kept in zip(batch["doc"], batch["text"], batch["own"], batch["kept"], strict=True):
            words = words_of(text)
            minimisers = window_minimisers(words)
            # Adds up to how many removed windows cover a word.
            covered = np.zeros(len(words) + 1, np.int64)
            if len(minimisers):
                removed = ~np.isin(minimisers, np.asarray(own if own is not None else [], np.int64))
                for run in kept if kept is not None else ():
                    removed[run >> 32 : (run >> 32) + (run & 0xFFFFFFFF)] = False
                covered[: len(removed)] += removed
                covered[WINDOW : WINDOW + len(removed)] -= removed
            gone = np.cumsum(covered[:-1]) > 0
            left = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if gone.any() else b" ".join(words)
            rows.append((doc, len(words), int(gone.sum()), left.decode("utf-8", "surrogatepass")))
        yield pd.DataFrame(rows, columns=["doc", "n_words", "n_removed", "text"]).astype({"doc": "int64", "n_words": "int64", "n_removed": "int64"})


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The ``key``, ``n_words``, ``n_removed`` and remaining ``text`` of each document,
    after every word is removed that a window covers which also starts in a
    document with a smaller key.

    Windows are judged on the given texts, not on what is left of them.  The
    remaining words are joined by one space.  The key is an integer; documents
    without one count as one document after all others.  Rows with the same key
    do not affect each other.  A null text has no words.
    """
    last = (1 << 63) - 1
    docs = docs.select(F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(last)).alias("doc"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def minimisers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(window_minimisers(words_of(t))) for t in batch["text"]]
            yield pd.DataFrame({"doc": np.repeat(batch["doc"].to_numpy(np.int64), [len(f) for f in found]), "minimiser": np.concatenate([np.zeros(0, np.int64), *found])})

    counts = docs.mapInPandas(minimisers, "doc long, minimiser long").groupBy("minimiser")
    counts = counts.agg(F.min("doc").alias("doc"), F.max("doc").alias("other"), F.count("*").alias("n")).checkpoint()
    common = docs.sparkSession.sparkContext.broadcast(bitmap_of(counts.where((F.col("doc") < F.col("other")) & (F.col("n") > MOST_DOCUMENTS)), ["minimiser"]))

    own = counts.where("doc = other").groupBy("doc").agg(F.collect_list("minimiser").alias("own"))
    docs = docs.withColumn("version", F.xxhash64("text")).join(own, "doc", "left")
    pieces = docs.mapInPandas(lambda batches: _pieces(batches, common.value), "place long, doc long, version long, starts array<long>, n long, packed binary")
    kept = pieces.repartition("place").sortWithinPartitions("place").mapInPandas(_kept, "doc long, version long, run long")
    kept = kept.groupBy("doc", "version").agg(F.collect_list("run").alias("kept"))
    left = docs.join(kept, ["doc", "version"], "left").select("doc", "text", "own", "kept")
    left = left.mapInPandas(_without_repeats, "doc long, n_words long, n_removed long, text string")
    return left.select(F.nullif(F.col("doc"), F.lit(last)).alias(key), "n_words", "n_removed", F.col("text").alias(text))

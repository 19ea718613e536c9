"""Fingerprints under which texts that few edits apart stay alike.

A text is cut into pieces of a few characters at places that its characters
decide, so an edit changes only the pieces next to it.  A random walk reads the
pieces from the first to the last.  At every step it notes the piece it is at and
then stays or moves on, by a coin that depends on the step and on the piece and is
the same for all texts.  Walks on two texts that differ by an edit soon meet
again, so that edits become differing notes: the edit distance turns into a
Hamming distance.  Some walks are unlucky and meet late, so there are several.  A
fingerprint keeps a sample of each walk's notes.  Texts that agree in all notes of
some band are candidates, which the whole fingerprints then confirm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from releval.llm.bitmaps import bitmap_of, in_bitmap
from releval.llm.cells import links_within, whole_cells
from releval.llm.components import smallest_keys
from releval.llm.texts import code_points, grouped, unpacked
from releval.llm.words import mixed

WALKS = 8
#: Notes sampled from each walk, a byte each.
NOTES = 32
#: The likeness is that of so many walks, those that have met soonest.
BEST = 2
#: Characters of a piece at most.
PIECE = 32
#: Steps after which the coins repeat.
COINS = 1 << 16
#: Bands of so many notes each, sampled from one walk's.
BANDS, BAND_NOTES = 32, 6

WITH_COPY = T.StructType().add("n_chars", T.LongType()).add("edited_sha256", T.StringType()).add("fingerprint", T.BinaryType()).add("edited_fingerprint", T.BinaryType()).add("near_edited", T.DoubleType()).add("near_next", T.DoubleType())

_RANDOM = np.random.default_rng(20)
_FACTORS = (_RANDOM.integers(0, 256, (COINS, WALKS, 1)) | 1).astype(np.uint8)
_TERMS = _RANDOM.integers(0, 256, (COINS, WALKS, 1)).astype(np.uint8)
_PLACES = _RANDOM.integers(0, 1 << 63, PIECE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BANDS = np.array([_RANDOM.choice(NOTES, BAND_NOTES, replace=False) + NOTES * (b % WALKS) for b in range(BANDS)])


def _sampled_steps() -> np.ndarray:
    """For each note, steps in rising order; a text's note is from the last of them
    that its walk reaches.

    They are the records of a search for the least of random numbers given to all
    steps: for any length, the step is uniform over the walk, and it is the same
    for most notes of two texts of about the same length.
    """
    steps = np.zeros((WALKS * NOTES, 128))
    for i in range(1, steps.shape[1]):
        steps[:, i] = np.floor((steps[:, i - 1] + 1) / (1 - _RANDOM.random(len(steps))))
    return np.minimum(steps, 1 << 60).astype(np.int64)


_SAMPLED = _sampled_steps()


def _pieces(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each piece of all texts, and where each text starts among them.

    A piece starts at a character whose hash is smaller than those of its
    neighbours.  Where none is for long, as in a run of one character, pieces have
    ``PIECE`` characters.
    """
    mixed = points * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA6B)
    cut = np.ones(len(points), bool)
    cut[1:] &= mixed[1:] < mixed[:-1]
    # The last character of a text has no neighbour after it.
    ends = starts[1:] - 1
    falls = mixed[:-1] < mixed[1:]
    falls[ends[(ends >= 0) & (ends < len(falls))]] = True
    cut[:-1] &= falls
    cut[starts[:-1][np.diff(starts) > 0]] = True
    first = np.flatnonzero(cut)
    parts = -(-np.diff(first, append=len(points)) // PIECE)
    first = np.repeat(first, parts) + PIECE * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    place = np.arange(len(points)) - np.repeat(first, np.diff(first, append=len(points)))
    hashes = np.add.reduceat((points + np.uint64(1)) * _PLACES[place], first)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes >> np.uint64(32), np.searchsorted(first, starts)


def edit_fingerprints(texts: list[str]) -> np.ndarray:
    """The notes of each text, a row of ``WALKS`` * ``NOTES`` bytes for each.  Those of
    a text without characters are zero."""
    points, starts = code_points(texts)
    notes = np.zeros((len(texts), WALKS, NOTES), np.uint8)
    if not len(points):
        return notes.reshape(len(texts), -1)
    pieces, starts = _pieces(points, starts)
    # All walks on all texts go side by side, those on the longest texts first.
    order = np.argsort(-np.diff(starts), kind="stable")[: np.count_nonzero(np.diff(starts))]
    begin, last = starts[order], starts[order + 1] - 1
    steps = 2 * (last + 1 - begin)
    walking = np.searchsorted(-steps, -np.arange(steps[0]), side="left")
    symbols = np.concatenate([pieces.astype(np.uint8), np.zeros(steps[0], np.uint8)])
    when = np.stack([s[np.searchsorted(s, steps) - 1] for s in _SAMPLED]).reshape(WALKS, NOTES, -1)
    by_step = np.argsort(when, axis=None, kind="stable")
    until = np.searchsorted(when.ravel()[by_step], np.arange(len(walking) + 1)).tolist()
    who = by_step // (NOTES * len(order)) * len(order) + by_step % len(order)
    at, seen = np.tile(begin, (WALKS, 1)), np.empty(when.size, np.int64)
    for step, n in enumerate(walking.tolist()):
        if until[step] < until[step + 1]:
            noted = slice(until[step], until[step + 1])
            seen[by_step[noted]] = at.ravel()[who[noted]]
        now = at[:, :n]
        # The coin is the top bit of a random linear function of the piece.
        coin = symbols.take(now)
        coin *= _FACTORS[step % COINS]
        coin += _TERMS[step % COINS]
        coin >>= 7
        now += coin
    seen = np.minimum(seen.reshape(when.shape), last)
    notes[order] = (pieces[seen] >> np.uint64(8)).astype(np.uint8).transpose(2, 0, 1)
    return notes.reshape(len(texts), -1)


@F.pandas_udf(T.BinaryType())
def edit_fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of each whole text; a null text counts as empty."""
    for batch in texts:
        yield pd.Series([row.tobytes() for group in grouped(batch) for row in edit_fingerprints(group)], dtype=object)


def edited_copy(text: str, other: str) -> str:
    """The text with its last half replaced by as many characters from the start of
    the other text, or by all of it if it is shorter."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


@F.pandas_udf(WITH_COPY)
def fingerprints_with_edited_copy(packed: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """The fingerprints of each text and of its ``edited_copy`` from another text, both
    given ``packed``, and how alike the text is to the copy and to the other one.

    Only a group of texts is unpacked at a time.  Where the other text is that of
    the row below, it is not read twice.
    """
    for texts, others in packed:
        below = [a is not None and a == b for a, b in zip(others, [*texts[1:], None], strict=True)] if len(texts) else []
        sizes: list[int] = []
        digests: list[str] = []

        def read(rows: tuple = (texts, others, below), sizes: list[int] = sizes, digests: list[str] = digests) -> Iterator[str]:
            for text, other, again in zip(map(unpacked, rows[0]), map(unpacked, rows[1]), rows[2], strict=True):
                edited = edited_copy(text, other)
                sizes.append(len(text))
                digests.append(hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest())
                yield from (text, edited) if again else (text, edited, other)

        prints = np.concatenate([np.zeros((0, WALKS * NOTES), np.uint8), *map(edit_fingerprints, grouped(read()))])
        # The other text's comes third, be it as that of the row below.
        read_for = np.array([2 if again else 3 for again in below], np.int64)
        at = np.cumsum(read_for) - read_for
        own, edited, other = prints[at], prints[at + 1], prints[at + 2]
        made = {"n_chars": sizes, "edited_sha256": digests, "fingerprint": [row.tobytes() for row in own], "edited_fingerprint": [row.tobytes() for row in edited]}
        yield pd.DataFrame(made | {"near_edited": _alike(own, edited), "near_next": _alike(own, other)})


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal notes in the ``BEST`` walks that have the most."""
    return np.sort((a == b).reshape(-1, WALKS, NOTES).mean(axis=2), axis=1)[:, -BEST:].mean(axis=1)


def _bytes(fingerprints: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(fingerprints), np.uint8).reshape(-1, WALKS * NOTES)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprints are, from 0 to 1: about the share of the texts that
    is the same and in the same order."""
    return pd.Series(_alike(_bytes(a), _bytes(b)), dtype=float)


def band_cells(fingerprints: DataFrame, shared: Broadcast[np.ndarray] | None = None) -> DataFrame:
    """(node, cell) for each band of the fingerprints (node, fingerprint): those with equal
    notes in a band share its cell.  With the bitmap ``shared``, only cells in it."""

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            notes = _bytes(batch["fingerprint"])[:, _BANDS].astype(np.uint64)
            cells = mixed((notes << (8 * np.arange(BAND_NOTES, dtype=np.uint64))).sum(axis=2) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)).ravel()
            nodes = np.repeat(batch["node"].to_numpy(), BANDS)
            kept = np.ones(len(cells), bool) if shared is None else in_bitmap(cells, shared.value)
            yield pd.DataFrame({"node": nodes[kept], "cell": cells[kept].view(np.int64)})

    return fingerprints.select("node", "fingerprint").mapInPandas(dealt, "node long, cell long")


def near_prints(prints: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect all fingerprints (node, fingerprint) that share a band
    and are at least ``least`` alike, directly or over others.  Rows may repeat.

    Most members of a cell are near copies of each other.  So each is compared with the
    smallest of its cell first.  Only cells that still have members of several groups
    are compared as a whole.  Of the fingerprints, those without a common cell stay
    where they are.
    """
    broadcast = prints.sparkSession.sparkContext.broadcast
    repeated = broadcast(bitmap_of(band_cells(prints).groupBy("cell").count().where("count > 1"), ["cell"]))
    members = band_cells(prints, repeated).distinct().checkpoint()
    # Every executor holds a bitmap on its disk until it is destroyed.
    repeated.destroy()
    cells = members.groupBy("cell").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1").select("cell", "centre")
    members = members.join(cells, "cell").checkpoint()
    sharing = broadcast(bitmap_of(members, ["node"]))

    @F.pandas_udf(T.BooleanType())
    def shares(nodes: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(nodes.to_numpy().view(np.uint64), sharing.value))

    prints = prints.where(shares("node")).select("node", "fingerprint").distinct().checkpoint()
    sharing.destroy()

    pairs = members.where("node > centre").select("node", "centre").distinct()
    pairs = pairs.join(prints, "node").join(prints.toDF("centre", "other"), "centre")
    near = pairs.where(likeness("fingerprint", "other") >= least).select(F.col("node").alias("a"), F.col("centre").alias("b")).checkpoint()

    # Two steps to smaller nodes lead most members of a group to the same one.
    step = near.groupBy("a").agg(F.min("b").alias("b"))
    roots = step.toDF("node", "next").join(step.toDF("next", "root"), "next", "left").select("node", F.coalesce("root", "next").alias("root")).checkpoint()
    rooted = members.join(roots, "node", "left").select("cell", "node", F.coalesce("root", "node").alias("root")).checkpoint()
    # Of cells with the same members, told by a digest, one is compared.
    counted = [F.min("root").alias("one"), F.max("root").alias("other"), F.count("*").alias("n"), F.bit_xor("node").alias("digest")]
    open_ = rooted.groupBy("cell").agg(*counted).where("one < other").groupBy("one", "other", "n", "digest").agg(F.min("cell").alias("cell")).select("cell")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_cells(batches):
            notes = _bytes(rows["fingerprint"])
            links = links_within(rows["cell"].to_numpy(), lambda i, j, notes=notes: _alike(notes[i], notes[j]) >= least)
            found = pd.DataFrame(rows["root"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)], columns=["a", "b"])
            yield found[found["a"] != found["b"]].drop_duplicates()

    # What is near the smallest of its cell has the same root or is in an open cell with it.
    rest = rooted.join(open_, "cell").select("cell", "node", "root").join(prints, "node")
    return rest.repartition("cell").sortWithinPartitions("cell").mapInPandas(linked, "a long, b long").unionAll(roots.toDF("a", "b"))


def group_by_edits(fingerprints: DataFrame, key: str = "doc_id", fingerprint: str = "fingerprint", least: float = 0.8) -> DataFrame:
    """All rows with their ``group_id``: the smallest ``key`` that can be reached over
    fingerprints that are at least ``least`` alike.

    Equal fingerprints are compared once.  Keys may be null or repeated; a null key is
    never the smallest, unless a group has no other.
    """
    rows = fingerprints.withColumn("node", F.xxhash64(F.col(f"`{fingerprint}`"))).checkpoint()
    prints = rows.select("node", F.col(f"`{fingerprint}`").alias("fingerprint"))
    keys = rows.groupBy("node").agg(F.min(F.col(f"`{key}`")).alias("least"))
    groups = smallest_keys(keys, near_prints(prints, least)).toDF("node", "group_id")
    return rows.join(groups, "node").select(*(rows[f"`{c}`"] for c in fingerprints.columns), "group_id")

"""Score texts with a language model whose n-gram counts are in a Bloom filter.

The counts of all n-grams of the corpus are quantised to powers of two, and a
Bloom filter holds each n-gram together with every power up to its own.  A count
is read by asking for higher and higher powers until one is missing.  The filter
grows with the corpus, about two bytes for an n-gram, so it is in segments of a fixed
size.  The texts are in parts of a fixed size too.  A part sends its n-grams to their
segments, where they are counted and then looked up, and gets the answers back: every
text is read twice and every n-gram is sent once, however large the corpus.

A word's probability is interpolated over the lengths of its context.  The chance
of a new word after a context of a given count is learned from the corpus itself,
by leaving each occurrence out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from releval.llm.texts import grouped
from releval.llm.words import Sums, joined, mixed, split_words
from releval.session import new_output_dir

#: Bytes of text whose n-grams one segment of the filter answers for, about.
SEGMENT_BYTES = 8_000_000
#: Characters that are tokenized at once; each takes some 40 bytes meanwhile.
GROUP_CHARS = 500_000
#: Filter bits for an n-gram and power, and how many of them are set.
BITS, SET_BITS = 12, 5
#: Bytes of text in one part, about.
PART_BYTES = 16_000_000
#: Words whose exact counts are sent to the workers at most.
COMMON_WORDS = 1_000_000
#: Added to every word's count.
PRIOR = 0.1

START, END = mixed(np.array([1, 2], np.uint64))
#: Smallest count of each power; a power is stored as a byte.
POWERS = 2 ** np.arange(63, dtype=np.int64)
#: The mean of the counts of each power; 0 for a missing n-gram.
MEANS = np.concatenate([[0.0], 1.5 * POWERS - 0.5])


def token_grams(texts: list[str], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For n from 1 to ``order``, the hash of the n-gram that ends at each token, and
    where each text's tokens start.

    A text's tokens are its words and one end; its first tokens have the start of the
    text as context.
    """
    words = split_words(texts)
    sizes = np.bincount(words.text, minlength=len(texts)) + 1
    starts = np.cumsum(sizes) - sizes
    tokens = np.full(sizes.sum(), END)
    tokens[np.arange(len(words.text)) + words.text] = words.hashes
    grams = [tokens]
    for _ in range(order - 1):
        grams.append(joined(contexts(grams[-1], starts), tokens))
    return grams, starts


def contexts(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The n-gram before each token."""
    before = np.roll(grams, 1)
    before[starts] = START
    return before


def bit_places(grams: np.ndarray, power: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each n-gram with a power, of so many, and its bits in it."""
    h = joined(grams, np.uint64(power))
    bits = np.zeros(len(h), np.uint64)
    for i in range(SET_BITS):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return ((h >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), bits


def filter_blocks(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter with the quantised counts of these n-grams."""
    powers = np.searchsorted(POWERS, counts, side="right")
    blocks = np.zeros(-(-int(powers.sum()) * BITS // 64) + 1, np.uint64)
    for power in range(1, powers.max(initial=0) + 1):
        at, bits = bit_places(grams[powers >= power], power, len(blocks))
        np.bitwise_or.at(blocks, at, bits)
    return blocks


def powers_in(blocks: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The power of each n-gram's count in a filter, 0 for those that it lacks."""
    found, rest = np.zeros(len(grams), np.uint8), np.arange(len(grams))
    for power in range(1, len(MEANS)):
        at, bits = bit_places(grams[rest], power, len(blocks))
        rest = rest[blocks[at] & bits == bits]
        if not len(rest):
            break
        found[rest] = power
    return found


def segment_of(grams: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each n-gram."""
    return (mixed(grams) % np.uint64(segments)).astype(np.int64)


def text_parts(rows: DataFrame, part_bytes: int) -> DataFrame:
    """The rows (kept, text, taught) in parts of about so many bytes of text, as (part,
    bytes, n_taught, rows); the last has a part's rows as compressed Arrow data."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        total = current = 0
        for batch in batches:
            ends = total + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
            numbers = ends // part_bytes
            for number in np.unique(numbers):
                if held and number != current:
                    yield part(held, current)
                    held = []
                first, end = np.searchsorted(numbers, [number, number + 1])
                held.append(batch.slice(first, end - first))
                current = number
            total = ends[-1] if len(ends) else total
        if held:
            yield part(held, current)

    def part(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        table, data = pa.Table.from_batches(held), pa.BufferOutputStream()
        with pa.ipc.new_stream(data, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table)
        size, n_taught = (pc.sum(c).as_py() or 0 for c in (pc.binary_length(table["text"]), table["taught"]))
        name = (TaskContext.get().partitionId() << 40) + int(number)
        return pa.RecordBatch.from_pydict({"part": [name], "bytes": pa.array([size], pa.int64()), "n_taught": pa.array([n_taught], pa.int64()), "rows": [data.getvalue().to_pybytes()]})

    return rows.mapInArrow(made, "part long, bytes long, n_taught long, rows binary")


def gram_groups(rows: pa.Table, order: int) -> Iterator[tuple[pa.Table, list[np.ndarray], np.ndarray]]:
    """The rows (kept, taught) of a part in groups, each with the ``token_grams`` of its
    texts and the number of each text's tokens.  What a group needs beside them is gone
    before the next one is read."""
    at = 0
    for texts in grouped((text.as_py() for text in rows["text"]), GROUP_CHARS):
        grams, starts = token_grams(texts, order)
        yield rows.select(["kept", "taught"]).slice(at, len(texts)), grams, np.diff(starts, append=len(grams[0]))
        at += len(texts)


def by_segment(grams: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings distinct n-grams to their segments, and where each segment starts."""
    segment = segment_of(grams, segments)
    order = np.argsort(segment, kind="stable")
    return order, np.searchsorted(segment[order], np.arange(segments + 1))


def count_ngrams(parts: DataFrame, order: int, segments: int) -> DataFrame:
    """The filter's segments as (segment, blocks, words, counts), of which the last two have
    the exact counts of single tokens, and what they answer to each part as (segment, part,
    length, powers): the powers of its distinct n-grams of a length, in their order."""

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, data in zip(batch["part"], batch["rows"], strict=True):
                rows = pa.ipc.open_stream(data).read_all()
                starts = np.array([START]), np.array([pc.sum(rows["taught"]).as_py() or 0])
                yield from packed(part, 0, *starts)
                counted = [Sums() for _ in range(order)]
                for group, grams, sizes in gram_groups(rows, order):
                    taught = np.repeat(pc.fill_null(group["taught"], False).to_numpy(), sizes)
                    for times, some in zip(counted, grams, strict=True):
                        distinct, back = np.unique(some, return_inverse=True)
                        times.add(distinct, np.bincount(back[taught], minlength=len(distinct)))
                for length, times in enumerate(counted, 1):
                    yield from packed(part, length, *times.take())

    def packed(part: int, length: int, grams: np.ndarray, times: np.ndarray) -> Iterator[pd.DataFrame]:
        to, bounds = by_segment(grams, segments)
        # An eighth at a time, as each frame is copied on its way out.
        for some in np.array_split(np.arange(segments), 8):
            places = [(i, to[bounds[i] : bounds[i + 1]]) for i in some.tolist() if bounds[i] < bounds[i + 1]]
            rows = [(i, part, length, grams[at].tobytes(), times[at].astype(np.int64).tobytes()) for i, at in places]
            if rows:
                yield pd.DataFrame(rows, columns=["segment", "part", "length", "grams", "times"])

    def answered(asked: pd.DataFrame) -> pd.DataFrame:
        answers, known = [], []
        for length, some in asked.groupby("length"):
            grams, back = np.unique(np.frombuffer(b"".join(some["grams"]), np.uint64), return_inverse=True)
            times = np.zeros(len(grams), np.int64)
            np.add.at(times, back, np.frombuffer(b"".join(some["times"]), np.int64))
            known.append((length, grams[times > 0], times[times > 0]))
            answers.append((length, some, grams, back))
        blocks = filter_blocks(*(np.concatenate([k[i] for k in known]) for i in (1, 2)))
        words, counts = next(((k[1].view(np.int64), k[2]) for k in known if k[0] == 1), ([], []))
        segment = asked["segment"].iloc[0]
        rows = [(segment, blocks.tobytes(), words, counts, None, None, None)]
        for length, some, grams, back in answers:
            if length:
                powers = powers_in(blocks, grams)[back]
                ends = np.cumsum(some["grams"].str.len() // 8)
                rows += [(segment, None, None, None, part, length, mine.tobytes()) for part, mine in zip(some["part"], np.split(powers, ends[:-1]), strict=True)]
        return pd.DataFrame(rows, columns=["segment", "blocks", "words", "counts", "part", "length", "powers"]).astype({"part": "Int64", "length": "Int64"})

    asked = parts.select("part", "rows").mapInPandas(sent, "segment long, part long, length long, grams binary, times binary")
    return asked.repartition(segments, "segment").groupBy("segment").applyInPandas(
        answered, "segment long, blocks binary, words array<long>, counts array<long>, part long, length long, powers binary"
    )


def _word_counts(words: DataFrame, most: int) -> tuple[Column, tuple[np.ndarray, np.ndarray]]:
    """Which words are common, and their hashes and counts: all words from a power of
    two on, which are ``most`` at most."""
    power = F.floor(F.log2("times")).cast("int")
    left, least = most, len(POWERS)
    for row in words.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["power"]
    common = power >= least
    rows = words.where(common).toArrow().sort_by("word")
    return common, (rows["word"].to_numpy(), rows["times"].to_numpy())


def _looked_up(parts: DataFrame, answers: DataFrame, kept: T.DataType, order: int, segments: int, common: Broadcast) -> DataFrame:
    """The rows of all parts as (kept, taught, powers, found).  ``powers`` has a byte for
    every token and n-gram length.  ``found`` tells of the tokens by the exact counts of
    common words: how many there are and are known, the sum of the logarithms of the known
    ones' counts, and the others."""
    found_type = T.StructType().add("n_tokens", "long").add("n_known", "long").add("logs", "double").add("others", T.ArrayType(T.LongType()))
    schema = T.StructType().add("kept", kept).add("taught", "boolean").add("powers", "binary").add("found", found_type)

    def joined_rows(part: pa.Table, answers: pa.Table) -> pa.Table:
        groups = list(gram_groups(pa.ipc.open_stream(part["rows"][0].as_buffer()).read_all(), order))
        answers = answers.sort_by("segment")
        powers = [np.empty((len(grams[0]), order), np.uint8) for _, grams, _ in groups]
        for i in range(order):
            found = [(some, back.astype(np.int32)) for some, back in (np.unique(grams[i], return_inverse=True) for _, grams, _ in groups)]
            # Asked for counts, numpy sorts, which is many times faster here than its hash table.
            distinct, _ = np.unique(np.concatenate([some for some, _ in found]), return_counts=True)
            mine = np.empty(len(distinct), np.uint8)
            mine[by_segment(distinct, segments)[0]] = np.frombuffer(b"".join(answers.filter(pc.equal(answers["length"], i + 1))["powers"].to_pylist()), np.uint8)
            for to, (some, back) in zip(powers, found, strict=True):
                to[:, i] = mine[np.searchsorted(distinct, some)][back]
        return pa.concat_tables([with_found(rows, grams[0].view(np.int64), sizes, some) for (rows, grams, sizes), some in zip(groups, powers, strict=True)])

    def with_found(rows: pa.Table, tokens: np.ndarray, sizes: np.ndarray, powers: np.ndarray) -> pa.Table:
        words, counts = common.value
        distinct, back = np.unique(tokens, return_inverse=True)
        at = np.searchsorted(words, distinct)[back]
        known = at < len(words)
        known[known] = words[at[known]] == tokens[known]
        logs = np.zeros(len(tokens))
        logs[known] = np.log10(counts[at[known]] + PRIOR)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        others = np.concatenate([[0], np.cumsum(~known)])
        columns = [sizes, np.add.reduceat(known, starts, dtype=np.int64), np.add.reduceat(logs, starts)]
        columns = [*map(pa.array, columns), pa.ListArray.from_arrays(pa.array(others[[0, *ends]], pa.int32()), tokens[~known])]
        powers = pa.array([powers[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
        return rows.append_column("powers", powers).append_column("found", pa.StructArray.from_arrays(columns, found_type.names))

    return parts.select("part", "rows").groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(joined_rows, schema)


def _new_word_rates(taught: DataFrame, order: int) -> np.ndarray:
    """For each n-gram length and power of the context's count, how often the next word
    of a taught text was seen nowhere else after it: the chance of a new word there."""

    def tallied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        new, all_ = np.zeros((order, len(MEANS))), np.zeros((order, len(MEANS)))
        for batch in batches:
            for row in batch["powers"]:
                powers = np.frombuffer(row, np.uint8).reshape(-1, order)
                for n in range(1, order):
                    context = powers[:-1, n - 1]
                    all_[n] += np.bincount(context, minlength=len(MEANS))
                    new[n] += np.bincount(context[powers[1:, n] <= 1], minlength=len(MEANS))
        n, power = np.nonzero(all_)
        yield pd.DataFrame({"n": n, "power": power, "new": new[n, power], "all": all_[n, power]})

    rates = np.full((order, len(MEANS)), 0.5)
    for row in taught.select("powers").mapInPandas(tallied, "n int, power int, new double, all double").groupBy("n", "power").agg(F.sum("new"), F.sum("all")).collect():
        rates[row[0], row[1]] = (row[2] + 0.5) / (row[3] + 1)
    rates[:, 0] = 1.0
    return rates


def _log_probability(powers: Column, order: int, rates: np.ndarray, n_texts: int, n_tokens: int, distinct: int) -> Column:
    @F.pandas_udf(T.DoubleType())
    def scored(rows: pd.Series) -> pd.Series:
        found = []
        for row in rows:
            powers = np.frombuffer(row, np.uint8).reshape(-1, order)
            p = (MEANS[powers[:, 0]] + PRIOR) / (n_tokens + PRIOR * (distinct + 1))
            for n in range(1, order):
                start = np.searchsorted(POWERS, n_texts, side="right")
                context = np.concatenate([[start], powers[:-1, n - 1]])
                rate, seen = rates[n][context], np.maximum(MEANS[context], 1)
                p = rate * p + (1 - rate) * np.minimum(MEANS[powers[:, n]] / seen, 1)
            found.append(np.log10(p).sum())
        return pd.Series(found, dtype=float)

    return scored(powers)


def score_texts(
    docs: DataFrame, teaches: Column, text: str = "text", order: int = 2, part_bytes: int = PART_BYTES, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Score every text by an n-gram model of the texts for which ``teaches`` holds.

    Returns every row of ``docs`` with its other columns and

    * ``n_tokens``: its words, cut at white space and with A-Z in lower case, and one end;
    * ``n_known``: those among them that the taught texts have;
    * ``train_tokens``: the tokens of all taught texts;
    * ``base_score``: the text's log10 probability by exact counts of single tokens;
    * ``score``: its log10 probability by the model of n-grams up to ``order``.

    A null text counts as empty; repeated rows are scored and teach each time.  If no
    text teaches, all words are unknown and equally likely.  Columns of ``docs`` with
    one of these names are replaced.
    """
    spark, made = docs.sparkSession, ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c != text and c not in made]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"), F.col(f"`{text}`").alias("text"), teaches.alias("taught"))
    path = new_output_dir(spark, "text-parts")
    text_parts(rows, part_bytes).write.parquet(path)
    parts = spark.read.parquet(path)
    size, n_texts = parts.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("n_taught"), F.lit(0))).first()
    n = size // SEGMENT_BYTES + 1
    path = new_output_dir(spark, "ngram-counts")
    count_ngrams(parts, order, n).write.parquet(path)
    segments = spark.read.parquet(path)
    words = segments.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.counts").alias("times"))
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    common, sent = _word_counts(words, common_words)

    answers = segments.where("part IS NOT NULL").select("part", "segment", "length", "powers")
    scored = _looked_up(parts, answers, rows.schema["kept"].dataType, order, n, spark.sparkContext.broadcast(sent))
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Words that are not common are few in every text and have few occurrences each.
    others = scored.select("row", F.explode("found.others").alias("word")).join(words.where(~common), "word")
    others = others.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("times") + PRIOR)).alias("more_logs"))
    rates = _new_word_rates(scored.where("taught"), order)
    more = F.coalesce("more", F.lit(0))
    unknown = F.size("found.others") - more
    logs = F.col("found.logs") + F.coalesce("more_logs", F.lit(0.0)) + unknown * float(np.log10(PRIOR))
    return scored.join(others, "row", "left").select(
        "kept.*",
        "found.n_tokens",
        (F.col("found.n_known") + more).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("found.n_tokens") * float(np.log10(total + PRIOR * (distinct + 1)))).alias("base_score"),
        _log_probability(F.col("powers"), order, rates, n_texts, total, distinct).alias("score"),
    )

"""Search-service calls and their recorded answers.

A call is keyed by (term, language).  Answers are classified in the order
http_error, invalid_json, missing_keys, no_results, malformed_hit, ok; only
'ok' answers feed the candidates.  Hits are handled as arrays inside each
answer row (slice, sort by hashed key, explode), so sampling hits needs no
shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releval.functions import json as js
from releval.functions.hashing import hash_uniform
from releval.operators.ids import number_bounded

TOP = 50
K = 12
SEED = 1984
# Flags every search call carries, besides search, uselang and limit.
SEARCH_FLAGS = {"mediasearch_synonyms": "1", "cirrusDumpResult": "1", "ns6": "1"}


def build_search_params(
    df: DataFrame, top: int = TOP, extra: dict[str, str] | None = None,
    term: str = "term", language: str = "language",
) -> DataFrame:
    """Add ``params``, the parameter map of each search call; the transport
    does any URL encoding."""
    flags = SEARCH_FLAGS if extra is None else extra
    kv: list[Column] = [
        F.lit("search"), F.col(term),
        F.lit("uselang"), F.col(language),
        F.lit("limit"), F.lit(str(top)),
    ]
    for k, v in flags.items():
        kv += [F.lit(k), F.lit(str(v))]
    return df.withColumn("params", F.create_map(*kv))


def _classification(parsed: Column, code: Column, top: int) -> Column:
    """struct<status, n_hits, hits> of one parsed body."""

    def with_hits_value(hv: Column) -> Column:
        def with_array(arr: Column) -> Column:
            is_array = js.is_json_array(hv)
            is_null = js.is_json_null(hv)
            status = (
                F.when(code.isNull() | (code >= 400), F.lit(js.HTTP_ERROR))
                .when(parsed.isNull(), F.lit(js.INVALID_JSON))
                .when(hv.isNull(), F.lit(js.MISSING_KEYS))
                .when(is_null, F.lit(js.NO_RESULTS))
                .when(~is_array, F.lit(js.MISSING_KEYS))
                .when(F.size(arr) == 0, F.lit(js.NO_RESULTS))
                .when(F.exists(F.slice(arr, 1, top), lambda h: ~js.is_well_formed_hit(h)), F.lit(js.MALFORMED_HIT))
                .otherwise(F.lit(js.OK))
            )
            n_hits = F.when(
                status.isin(js.NO_RESULTS, js.MALFORMED_HIT, js.OK),
                F.when(is_null, F.lit(0)).otherwise(F.size(arr)),
            )
            return F.struct(
                status.alias("status"),
                n_hits.cast("int").alias("n_hits"),
                F.when(is_array, arr).alias("hits"),
            )

        return js.let(js.as_variant_array(hv), with_array)

    return js.let(js.hits_value(parsed), with_hits_value)


def classify_responses(df: DataFrame, top: int = TOP) -> DataFrame:
    """Add ``status``, ``n_hits`` and ``hits`` (the hit array as
    array<variant>, NULL unless the answer holds one).

    Each body is parsed once per evaluation and every test reuses the parsed
    value.  n_hits is the full array length for no_results, malformed_hit and
    ok (0 for a JSON null), else NULL.
    """
    c = js.let(
        js.parse_body(F.col("body")),
        lambda parsed: _classification(parsed, F.col("http_status"), top),
    )
    with js.repeated_keys_allowed(df.sparkSession):
        classified = df.withColumn("_c", c)
    return classified.select(
        *[x for x in df.columns], F.col("_c.status").alias("status"),
        F.col("_c.n_hits").alias("n_hits"), F.col("_c.hits").alias("hits"),
    )


def drop_failed_responses(classified: DataFrame) -> DataFrame:
    """Keep usable answers only."""
    return classified.where(F.col("status") == F.lit(js.OK))


def usable_hits(classified: DataFrame, hits: str = "hits") -> DataFrame:
    """Blank the hit array of every answer that is not usable.

    Exploding the result gives the usable answers' hits without a row
    filter on the classification; Catalyst would push such a filter below
    the projection and classify each answer a second time.
    """
    return classified.withColumn(hits, F.when(F.col("status") == F.lit(js.OK), F.col(hits)))


def hit_rows(hits: Column) -> Column:
    """array<variant> of hits -> array<struct<pos, result, score>>."""
    return F.transform(
        hits,
        lambda h, i: F.struct(
            i.alias("pos"), js.title_text(h).alias("result"), js.score_value(h).alias("score")
        ),
    )


def explode_hits(df: DataFrame, hits: str = "hits") -> DataFrame:
    """One row per hit, with its 0-based position ``pos``, ``result`` (the
    title, NULL unless a JSON string) and ``score`` (NULL unless a number)."""
    return df.withColumn("_h", F.explode(hit_rows(F.col(hits)))).select(
        *[c for c in df.columns if c != hits],
        F.col("_h.pos").alias("pos"), F.col("_h.result").alias("result"), F.col("_h.score").alias("score"),
    )


def limit_top_hits(df: DataFrame, top: int = TOP, hits: str = "hits") -> DataFrame:
    """Bound each answer's pool to its first ``top`` hits."""
    return df.withColumn(hits, F.slice(F.col(hits), 1, top))


def sampled_hit_rows(hits: Column, term: Column, k: int = K, top: int = TOP, seed: int = SEED) -> Column:
    """min(k, n) of the first ``top`` hits, uniformly without replacement:
    the k smallest u('hit', term, pos), ties by pos.  Works inside the row,
    so sampling never shuffles."""
    keyed = F.transform(
        F.slice(hits, 1, top),
        lambda h, i: F.struct(
            hash_uniform(seed, "hit", term, i).alias("u"),
            i.alias("pos"),
            js.title_text(h).alias("result"),
            js.score_value(h).alias("score"),
        ),
    )
    return F.slice(F.array_sort(keyed), 1, k)


def sample_hits(df: DataFrame, k: int = K, top: int = TOP, seed: int = SEED, hits: str = "hits") -> DataFrame:
    """One row per sampled hit (pos, result, score) of each answer."""
    sampled = sampled_hit_rows(F.col(hits), F.col("term"), k, top, seed)
    return df.withColumn("_h", F.explode(sampled)).select(
        *[c for c in df.columns if c != hits],
        F.col("_h.pos").alias("pos"), F.col("_h.result").alias("result"), F.col("_h.score").alias("score"),
    )


def latest_responses(df: DataFrame, cols: list[str]) -> DataFrame:
    """The latest answer of each (term, language): latest fetched_at, then
    largest response_id.  Only ``cols`` travel through the shuffle, so
    callers reduce answers to small columns first; partial aggregation keeps
    repeated calls from piling up in one task."""
    order = F.struct("fetched_at", "response_id")
    picked = df.groupBy("term", "language").agg(
        F.max_by(F.struct(*cols), order).alias("_latest")
    )
    return picked.select("term", "language", *[F.col(f"_latest.{c}").alias(c) for c in cols])


def assign_search_ids(usable: DataFrame, order: str = "draw_rank") -> DataFrame:
    """Number usable searches 1, 2, ... in draw order; failed calls use no
    id.  The input is a sample of at most n rows."""
    return number_bounded(usable, [order], start=1, col="search_id")


def sort_hits_by_score(df: DataFrame) -> DataFrame:
    """Sampled hits by search, then descending score, ties by result."""
    return df.orderBy("search_id", F.col("score").desc(), F.col("result").asc())

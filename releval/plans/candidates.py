"""Search logs -> candidate results for people to rate.

Steps: valid requests -> normalized term statistics -> weighted sample of n
terms -> blocklist (after sampling, without refill) -> one language per term
-> one search call per (term, language) -> usable answers numbered in draw
order -> k hits sampled per answer -> candidates sorted by search and score.

Answers are stored before they are read again, so retries and later actions
never repeat a stored call or see a different answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from releval.operators import blocklist as bl
from releval.operators import requests as rq
from releval.operators import responses as rs
from releval.operators import sampling as sp
from releval.operators import terms as tm
from releval.session import ensure_checkpoint_dir
from releval.sources import schemas

def sample_search_queries(
    stats: DataFrame, words: DataFrame, n: int = sp.N_SAMPLES, seed: int = sp.SEED
) -> DataFrame:
    """(term, freq, language, draw_rank): weighted sample, blocklist without
    refill, uniform language pick."""
    sample = sp.weighted_sample(stats, n=n, seed=seed)
    kept = bl.drop_blocked_terms(sample, words)
    return sp.pick_language(kept, seed=seed).select("term", "freq", "language", "draw_rank")


def replay_search_responses(queries: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer (term, language) rows from recorded calls instead of the live
    service: the latest recorded answer with exactly equal term and language,
    NULLs when there is none.  Answers are checkpointed before reuse.

    The latest call is found on ids alone; only its body is then fetched.
    """
    wanted = queries.select("term", "language").distinct()
    calls = responses.select("term", "language", "fetched_at", "response_id")
    latest = rs.latest_responses(calls.join(wanted, ["term", "language"], "left_semi"), ["response_id"])
    answers = responses.select("response_id", "http_status", "body").join(
        latest.select("response_id"), "response_id", "left_semi"
    )
    # Copies of a call are equal; those of one task are dropped before the shuffle.
    answers = answers.dropDuplicates(["response_id"])
    ensure_checkpoint_dir(queries.sparkSession)
    return (
        queries.join(latest, ["term", "language"], "left")
        .join(answers, "response_id", "left")
        .select(*queries.columns, "response_id", "http_status", "body")
        .checkpoint(eager=True)
    )


def candidates_from_answers(
    answered: DataFrame, k: int = rs.K, top: int = rs.TOP, seed: int = sp.SEED
) -> DataFrame:
    """Usable answers numbered 1.. in draw order (failed calls use no id),
    then min(k, hits) hits sampled from the first ``top`` of each."""
    usable = rs.drop_failed_responses(rs.classify_responses(answered, top=top))
    numbered = rs.assign_search_ids(usable, "draw_rank")
    return rs.sample_hits(numbered, k=k, top=top, seed=seed).select(*schemas.CANDIDATE_COLUMNS)


def search_candidates(
    requests: DataFrame,
    blocklist: DataFrame,
    answer: Callable[[DataFrame], DataFrame],
    n: int = sp.N_SAMPLES,
    top: int = rs.TOP,
    k: int = rs.K,
    seed: int = sp.SEED,
) -> DataFrame:
    """Candidates (search_id, term, language, result, score) from the raw
    log.  ``answer`` adds http_status and body to the sampled queries: a
    live ``calls.fetch_search_responses`` or a replay of recorded calls."""
    stats = tm.term_stats(rq.search_queries(requests))
    ensure_checkpoint_dir(requests.sparkSession)
    # The sample (at most n rows) is stored once, so the log is aggregated
    # once however often the answer step reads the sample.
    queries = sample_search_queries(stats, bl.blocklist_words(blocklist), n=n, seed=seed).checkpoint(eager=True)
    return candidates_from_answers(answer(queries), k=k, top=top, seed=seed)

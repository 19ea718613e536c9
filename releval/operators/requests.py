"""Search-request log: validity filters, field projection and term
normalization.

Every step is a narrow filter or projection, so Catalyst fuses them into the
scan stage; equality and NULL tests on top-level columns reach the Parquet
reader as pushed filters.  Map lookups (``params['title']``) give NULL for a
missing key, which makes the substring tests fail as intended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releval.functions.text import normalize_term

DATABASE = "commonswiki"
SOURCE = "web"
SEARCH_PAGES = ("Special:Search", "Special:MediaSearch")
REFERER_NEEDLE = "index.php"


def _param(key: str) -> Column:
    return F.col("params")[key]


def referer() -> Column:
    """The referer request header (NULL when the headers or the key are
    missing).
    """
    return F.col("http.request_headers")["referer"]


def is_valid_request(database: str = DATABASE, source: str = SOURCE) -> Column:
    """One wiki's web traffic carrying parameters, a hit list and a language.

    Only NULL is tested: an empty hit list or an empty language passes.
    """
    # ``hits.page_id`` is NULL exactly when ``hits`` is; testing that one
    # leaf lets the reader skip the titles and scores of every hit list.
    return (
        (F.col("database") == F.lit(database))
        & (F.col("source") == F.lit(source))
        & F.col("params").isNotNull()
        & F.col("hits.page_id").isNotNull()
        & _param("uselang").isNotNull()
    )


def is_search_page(titles: Sequence[str] = SEARCH_PAGES) -> Column:
    """The title parameter contains one of ``titles`` (case-sensitive)."""
    title = _param("title")
    cond = None
    for t in titles:
        c = title.contains(t)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def has_referer(needle: str = REFERER_NEEDLE) -> Column:
    """The referer header contains ``needle`` (case-sensitive); a missing
    header fails.
    """
    return F.coalesce(referer().contains(needle), F.lit(False))


def filter_valid_requests(df: DataFrame, database: str = DATABASE, source: str = SOURCE) -> DataFrame:
    """Rows of one wiki's web traffic with parameters, a hit list and a
    language.
    """
    return df.where(is_valid_request(database, source))


def filter_search_pages(df: DataFrame, titles: Sequence[str] = SEARCH_PAGES) -> DataFrame:
    """Rows whose title parameter names one of the search special pages."""
    return df.where(is_search_page(titles))


def filter_referrer(df: DataFrame, needle: str = REFERER_NEEDLE) -> DataFrame:
    """Rows whose referer header contains ``needle``."""
    return df.where(has_referer(needle))


def valid_search_requests(df: DataFrame) -> DataFrame:
    """All three filters: valid web traffic of the wiki, from a search page,
    referred by the wiki's index.php entry page."""
    return df.transform(filter_valid_requests).transform(filter_search_pages).transform(filter_referrer)


def project_query_fields(df: DataFrame) -> DataFrame:
    """Flatten a request to its raw search text, client IP and language."""
    return df.select(
        _param("search").alias("term"),
        F.col("http.client_ip").alias("ip"),
        _param("uselang").alias("lang"),
    )


def normalize_terms(df: DataFrame, col: str = "term") -> DataFrame:
    """Lower-case and strip Unicode white space at both ends of ``col``."""
    return df.withColumn(col, normalize_term(col))


def search_queries(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid requests as (term, ip, lang, raw, *keep) with the term
    normalized and NULL terms dropped."""
    # Normalizing never turns text into NULL, so the NULL test runs on the
    # raw parameter, before any string work.
    return (
        valid_search_requests(requests)
        .where(_param("search").isNotNull())
        .select(
            normalize_term(_param("search")).alias("term"),
            F.col("http.client_ip").alias("ip"),
            _param("uselang").alias("lang"),
            _param("search").alias("raw"),
            *keep,
        )
    )

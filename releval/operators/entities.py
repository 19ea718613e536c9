"""Knowledge-graph entity rows: statements, site links and image judgments.

An entity row holds an array of statements (claims) and an array of linked
pages (site links).  Editors rank statements 'preferred', 'normal' or
'deprecated'; an image statement (property P18 by default) ranked preferred
says the image is a good result for the pages linked to the entity, ranked
deprecated that it is a bad one.

All steps are narrow: they work inside one entity row, so nothing here
shuffles.  Arrays are filtered before they are exploded, and only the
statement fields that are used are extracted, which lets Parquet prune the
nested columns it reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releval.functions.json import decode_json_string
from releval.functions.text import site_language as _site_language

IMAGE_PROPERTY = "P18"
# Statement rank -> relevance label of the image for the linked pages.
RANK_RATINGS = {"deprecated": -1, "preferred": 1}
# Links to the media repository itself are not judged.
MEDIA_SITES = ("commonswiki",)


def _zipped(**fields: Column) -> Column:
    """Per-field arrays of one array of structs zipped back into structs.

    Extracting each field as ``array.field`` lets Parquet read only those
    nested fields; zipping them once keeps the per-row work linear.
    """
    return F.arrays_zip(*[c.alias(name) for name, c in fields.items()])


def _with_positions(zipped: Column, names: Sequence[str]) -> Column:
    return F.transform(
        zipped, lambda e, i: F.struct(i.alias("pos"), *[e[n].alias(n) for n in names])
    )


def _claim_structs() -> Column:
    """claims as array<struct<pos, claim_id, property, snak_type, rank, value>>."""
    fields = {
        "claim_id": F.col("claims.id"),
        "property": F.col("claims.mainSnak.property"),
        "snak_type": F.col("claims.mainSnak.typ"),
        "rank": F.col("claims.rank"),
        "value": F.col("claims.mainSnak.dataValue.value"),
    }
    return _with_positions(_zipped(**fields), list(fields))


def _ranked_claim_structs(prop: str, ranks: Sequence[str] | None) -> Column:
    """Image statements of the wanted ranks, with their position, filtered
    before any explode."""
    fields = {
        "property": F.col("claims.mainSnak.property"),
        "rank": F.col("claims.rank"),
        "value": F.col("claims.mainSnak.dataValue.value"),
    }
    structs = _with_positions(_zipped(**fields), list(fields))

    def keep(c: Column) -> Column:
        cond = c["property"] == F.lit(prop)
        if ranks is not None:
            cond = cond & c["rank"].isin(*ranks)
        return cond

    return F.filter(structs, keep)


def _link_structs(excluded_sites: Sequence[str] | None) -> Column:
    fields = {"site": F.col("siteLinks.site"), "title": F.col("siteLinks.title")}
    structs = _with_positions(_zipped(**fields), list(fields))
    if excluded_sites is None:
        return structs
    return F.filter(structs, lambda l: l["site"].isNotNull() & ~l["site"].isin(*excluded_sites))


def explode_claims(df: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per statement; with ``keep_empty`` an entity row with no
    statements keeps one row whose statement columns are all NULL."""
    explode = F.explode_outer if keep_empty else F.explode
    return (
        df.select("id", "snapshot", explode(_claim_structs()).alias("c"))
        .select(
            "id", "snapshot",
            F.col("c.pos").alias("pos"),
            F.col("c.claim_id").alias("claim_id"),
            F.col("c.property").alias("property"),
            F.col("c.snak_type").alias("snak_type"),
            F.col("c.rank").alias("rank"),
            F.col("c.value").alias("value"),
        )
    )


def explode_sitelinks(df: DataFrame) -> DataFrame:
    """One row per linked page; entity rows without links give nothing."""
    return df.select(
        "id", "snapshot", F.posexplode("siteLinks").alias("pos", "l")
    ).select(
        "id", "snapshot", "pos",
        F.col("l.site").alias("site"),
        F.col("l.title").alias("title"),
        F.when(F.col("l.badges").isNull(), F.lit(0))
        .otherwise(F.size("l.badges")).alias("n_badges"),
    )


def exclude_sites(df: DataFrame, sites: Sequence[str] = MEDIA_SITES) -> DataFrame:
    """Site-link rows whose site is known and is not one of ``sites``."""
    return df.where(F.col("site").isNotNull() & ~F.col("site").isin(*sites))


def filter_ranked_claims(
    df: DataFrame,
    prop: str = IMAGE_PROPERTY,
    ranks: Sequence[str] = tuple(RANK_RATINGS),
    typ: str | None = "item",
) -> DataFrame:
    """Image statements of the wanted ranks as rows (id, snapshot, pos, rank,
    value); 'normal' is never kept by default."""
    if typ is not None:
        df = df.where(F.col("typ") == F.lit(typ))
    return df.select(
        "id", "snapshot", F.explode(_ranked_claim_structs(prop, ranks)).alias("c")
    ).select(
        "id", "snapshot",
        F.col("c.pos").alias("pos"),
        F.col("c.rank").alias("rank"),
        F.col("c.value").alias("value"),
    )


def site_language(df: DataFrame, site: str = "site", out: str = "language") -> DataFrame:
    """Add the language prefix of a site id column."""
    return df.withColumn(out, _site_language(site))


def rating_for_rank(rank: Column, ratings: Mapping[str, int] = RANK_RATINGS) -> Column:
    """The relevance label of a statement rank; NULL for ranks not in
    ``ratings``.
    """
    expr = None
    for name, value in ratings.items():
        expr = (F.when(rank == F.lit(name), F.lit(value)) if expr is None
                else expr.when(rank == F.lit(name), F.lit(value)))
    return expr.cast("int")


def attach_rating(df: DataFrame, ratings: Mapping[str, int] = RANK_RATINGS) -> DataFrame:
    """Turn a statement's rank into a relevance label."""
    return df.withColumn("rating", rating_for_rank(F.col("rank"), ratings))


def claim_link_pairs(
    df: DataFrame,
    prop: str = IMAGE_PROPERTY,
    ranks: Sequence[str] | None = tuple(RANK_RATINGS),
    excluded_sites: Sequence[str] = MEDIA_SITES,
) -> DataFrame:
    """Every wanted statement of an entity row crossed with each of the row's
    kept site links: (id, snapshot, claim_pos, link_pos, rank, value, site,
    title).  Both arrays are filtered before they are exploded, so rows that
    cannot match never materialize."""
    return (
        df.select(
            "id", "snapshot",
            _ranked_claim_structs(prop, ranks).alias("cs"),
            _link_structs(excluded_sites).alias("ls"),
        )
        .select("id", "snapshot", "ls", F.explode("cs").alias("c"))
        .select("id", "snapshot", "c", F.explode("ls").alias("l"))
        .select(
            "id", "snapshot",
            F.col("c.pos").alias("claim_pos"),
            F.col("l.pos").alias("link_pos"),
            F.col("c.rank").alias("rank"),
            F.col("c.value").alias("value"),
            F.col("l.site").alias("site"),
            F.col("l.title").alias("title"),
        )
    )


def conform_judgments(df: DataFrame, unquote: bool = False) -> DataFrame:
    """Rename statement/link pairs to the judgment columns.

    ``result`` keeps the stored JSON text, surrounding double quotes
    included, unless ``unquote`` decodes JSON string literals.
    """
    value = F.col("value")
    result = decode_json_string(value) if unquote else value
    return df.select(
        F.col("title").alias("searchTerm"),
        F.col("id").alias("searchTermExactMatchWikidataId"),
        _site_language("site").alias("language"),
        result.alias("result"),
        F.col("rating"),
        F.col("snapshot"),
    )


def image_judgments(
    entities: DataFrame,
    prop: str = IMAGE_PROPERTY,
    ratings: Mapping[str, int] = RANK_RATINGS,
    excluded_sites: Sequence[str] = MEDIA_SITES,
    typ: str = "item",
    unquote: bool = False,
) -> DataFrame:
    """Judgments (searchTerm, searchTermExactMatchWikidataId, language,
    result, rating, snapshot) from the ranked image statements of items.

    Repeats stay: an image stated twice gives two rows, and one stated both
    preferred and deprecated gives both ratings.
    """
    pairs = claim_link_pairs(
        entities.where(F.col("typ") == F.lit(typ)), prop, tuple(ratings), excluded_sites
    )
    return conform_judgments(attach_rating(pairs, ratings), unquote=unquote)


def agreed_judgments(judgments: DataFrame) -> DataFrame:
    """One row per (searchTerm, language, result) with its rating and smallest entity
    id; keys rated both ways are dropped."""
    return (
        judgments.groupBy("searchTerm", "language", "result")
        .agg(
            F.min("rating").alias("_lo"),
            F.max("rating").alias("rating"),
            F.min("searchTermExactMatchWikidataId").alias("searchTermExactMatchWikidataId"),
        )
        .where(F.col("_lo") == F.col("rating"))
        .drop("_lo")
    )

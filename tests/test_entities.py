import pytest
from tests.conftest import data_dir

EXACT = [
    "claim_rows", "sitelink_rows", "ranked_image_claims", "non_media_sitelinks",
    "site_languages", "image_page_pairs", "claim_rank_counts", "dense_judgment_ids",
    "conflicting_judgments", "judgments_per_language", "judgments_snapshot_diff",
]
OPEN_IDS = ["ranked_image_judgments", "unquoted_judgments", "deduplicated_judgments",
            "judgments_all_snapshots"]


def _claim(rank, value, prop="P18"):
    return ("c", ("value", prop, "commonsMedia", None if value is None else ("string", value)), "statement", rank)


def _entity(eid, claims, links, typ="item", snapshot="2021-12-13"):
    return (eid, typ, {}, claims, links, 1, snapshot)


def _judge(spark, rows, **kw):
    from releval.operators.entities import image_judgments
    from releval.sources import schemas

    return image_judgments(spark.createDataFrame(rows, schemas.ENTITIES), **kw).collect()


def test_statements_cross_links_within_an_entity(spark):
    links = [("enwiki", "A", []), ("frwiktionary", "B", None), ("zh_min_nanwiki", "C", []),
             ("commonswiki", "D", []), (None, "E", [])]
    rows = [
        _entity("Q1", [_claim("preferred", '"x.jpg"'), _claim("deprecated", '"y.jpg"'),
                       _claim("normal", '"z.jpg"'), _claim("preferred", '"w.jpg"', prop="P31")], links),
        _entity("Q2", None, links),
        _entity("Q3", [_claim("preferred", '"x.jpg"')], None),
        _entity("Q4", [_claim("preferred", '"x.jpg"')], links, typ="property"),
    ]
    got = _judge(spark, rows)
    assert len(got) == 6
    assert {(r.searchTerm, r.language, r.rating) for r in got} == {
        ("A", "en", 1), ("B", "fr", 1), ("C", "zh_min_nan", 1),
        ("A", "en", -1), ("B", "fr", -1), ("C", "zh_min_nan", -1)}


def test_results_keep_quotes_unless_decoded(spark):
    # Statement values made up for the test; the last is deliberately not JSON.
    rows = [_entity("Q1", [_claim("preferred", '"A \\"b\\".jpg"'), _claim("deprecated", None),
                           _claim("preferred", "not json")], [("enwiki", "T", [])])]
    kept = sorted((r.result or "") for r in _judge(spark, rows))
    decoded = sorted((r.result or "") for r in _judge(spark, rows, unquote=True))
    assert kept == ["", '"A \\"b\\".jpg"', "not json"]
    assert decoded == ["", 'A "b".jpg', "not json"]


def test_an_image_both_preferred_and_deprecated_gives_both_ratings(spark):
    rows = [_entity("Q1", [_claim("preferred", '"x.jpg"'), _claim("deprecated", '"x.jpg"')], [("dewiki", "T", [])])]
    assert sorted(r.rating for r in _judge(spark, rows)) == [-1, 1]

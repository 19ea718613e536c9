from hypothesis import given, settings
from hypothesis import strategies as st

from releval.functions.text import UNICODE_WHITESPACE, normalize_term, site_language

WS = st.text(alphabet=UNICODE_WHITESPACE, max_size=3)
WORDS = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)
ASCII = st.text(alphabet="abcdefghijklmnopqrstuvwxyz ABCXYZ0123", max_size=12)


def normalized(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(normalize_term("s")).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=20))
def test_normalizing_twice_changes_nothing(spark, values):
    once = normalized(spark, values)
    assert normalized(spark, once) == once


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(WS, ASCII, WS), min_size=1, max_size=20))
def test_edge_white_space_and_case_do_not_matter(spark, rows):
    plain = normalized(spark, [core for _, core, _ in rows])
    padded = normalized(spark, [left + core.upper() + right for left, core, right in rows])
    assert plain == padded
    assert plain == [core.lower().strip(UNICODE_WHITESPACE) for _, core, _ in rows]


def test_normalization_examples(spark):
    got = normalized(spark, ["\tCat\t", " Cat　", "ΟΔΟΣ", "   ", "a  b ", None, "İ"])
    assert got == ["cat", "cat", "οδος", "", "a  b", None, "i̇"]


def test_site_language_examples(spark):
    sites = ["enwiki", "frwiktionary", "zh_min_nanwiki", "be_x_oldwiki", "mediawikiwiki", "wikidatawiki", "abc", None]
    df = spark.createDataFrame([(s,) for s in sites], "site string")
    assert [r[0] for r in df.select(site_language("site")).collect()] == [
        "en", "fr", "zh_min_nan", "be_x_old", "media", "", "abc", None]

"""Declared schemas of the input tables and of the datasets the jobs write."""

from pyspark.sql import types as T

STR_MAP = T.MapType(T.StringType(), T.StringType())

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("dt", T.TimestampType()),
    T.StructField("ingested", T.TimestampType()),
    T.StructField("database", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("identity", T.StringType()),
    T.StructField("params", STR_MAP),
    T.StructField("http", T.StructType([
        T.StructField("method", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("has_cookies", T.BooleanType()),
        T.StructField("request_headers", STR_MAP),
    ])),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("page_title", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]))),
    T.StructField("hits_total", T.LongType()),
    T.StructField("geocoded_data", STR_MAP),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ENTITIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("typ", T.StringType()),
    T.StructField("labels", STR_MAP),
    T.StructField("claims", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("mainSnak", T.StructType([
            T.StructField("typ", T.StringType()),
            T.StructField("property", T.StringType()),
            T.StructField("dataType", T.StringType()),
            T.StructField("dataValue", T.StructType([
                T.StructField("typ", T.StringType()),
                T.StructField("value", T.StringType()),
            ])),
        ])),
        T.StructField("typ", T.StringType()),
        T.StructField("rank", T.StringType()),
    ]))),
    T.StructField("siteLinks", T.ArrayType(T.StructType([
        T.StructField("site", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("badges", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("lastrevid", T.LongType()),
    T.StructField("snapshot", T.StringType()),
])

LABELING_ROWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("search_id", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rating", T.ShortType()),
])

BLOCKLIST = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

# Rows people are asked to rate: one sampled result of one search.
CANDIDATES = T.StructType([
    T.StructField("search_id", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

# Image judgments in the column order of the evaluation database.
JUDGMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("searchTerm", T.StringType()),
    T.StructField("searchTermExactMatchWikidataId", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("rating", T.IntegerType()),
])

JUDGMENT_COLUMNS = [f.name for f in JUDGMENTS.fields]
CANDIDATE_COLUMNS = [f.name for f in CANDIDATES.fields]
LABELING_COLUMNS = [f.name for f in LABELING_ROWS.fields]

"""Learn from people's labels which texts are unwanted adult content.

A text is described by the short runs of letters in its words, so that what is
learned about a word also holds for its other forms, for compounds and for typing
errors, which a list of words misses.  A logistic regression weighs the runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releval.functions.text import normalize_term

#: Letters in the runs that describe a word.
RUNS = (3, 4, 5)
#: Hashed runs are told apart up to this number.
FEATURES = 1 << 18


def content_words(text: Column) -> Column:
    """The distinct words of a search term or file title in lower case, without ``File:``, the
    file type, numbers and punctuation."""
    name = F.regexp_replace(normalize_term(text), r"^file:|\.[a-z0-9]{2,4}$", " ")
    return F.array_distinct(F.array_remove(F.split(name, r"[^\p{L}\p{M}]+"), ""))


def letter_runs(text: Column) -> Column:
    """The runs of letters in each word, with a mark where it starts and ends."""
    marked = F.concat(F.lit("<"), F.array_join(content_words(text), "><"), F.lit(">"))
    # Runs overlap, so each is looked at from where it starts; none goes on after a word's end.
    runs = [F.regexp_extract_all(marked, F.lit(f"(?=([^>]{{{n - 1}}}[^<]))"), F.lit(1)) for n in RUNS]
    return F.array_distinct(F.concat(*runs))


def settled_labels(labels: DataFrame) -> DataFrame:
    """(text, unwanted) for every text on which most people agree.

    ``labels`` has (text, unwanted), where NULL stands for undecided.  Texts that differ in
    case or outer white space are the same; those labelled both ways equally often
    are left out.
    """
    votes = labels.where("text IS NOT NULL").groupBy(normalize_term("text").alias("text")).agg(F.sum(F.when(F.col("unwanted"), 1).when(~F.col("unwanted"), -1)).alias("votes"))
    return votes.where("votes <> 0").select("text", (F.col("votes") > 0).alias("unwanted"))


@dataclass(frozen=True)
class ContentFilter:
    """A learned filter; texts with a chance of ``threshold`` or more are unwanted."""

    model: PipelineModel
    threshold: float = 0.3

    def with_chance(self, df: DataFrame, text: str) -> DataFrame:
        """``df`` with ``unwanted_chance``, from 0 to 1; a text without letters has that of all
        texts, a NULL text none."""
        runs = F.coalesce(letter_runs(F.col(text)), F.array().cast("array<string>"))
        scored = self.model.transform(df.withColumn("_runs", runs))
        chance = F.when(F.col(text).isNotNull(), vector_to_array("_chances")[1])
        return scored.select(*df.columns, chance.alias("unwanted_chance"))

    def keep_wanted(self, df: DataFrame, text: str) -> DataFrame:
        """The rows whose text is not found to be unwanted."""
        return self.with_chance(df, text).where(F.coalesce("unwanted_chance", F.lit(0.0)) < self.threshold)


def learn_content_filter(labels: DataFrame, threshold: float = 0.3, penalty: float = 0.003) -> ContentFilter:
    """Learn from all ``labels`` (text, unwanted), after settling those that disagree.

    Both kinds of labels weigh the same together, whatever their numbers.
    """
    texts = settled_labels(labels).select(letter_runs(F.col("text")).alias("_runs"), F.col("unwanted").cast("double").alias("label"))
    share = texts.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        raise ValueError("a content filter needs labels of wanted and of unwanted texts")
    texts = texts.withColumn("weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
    stages = [HashingTF(inputCol="_runs", outputCol="_features", numFeatures=FEATURES, binary=True)]
    for stage in stages:
        texts = stage.transform(texts)
    regression = LogisticRegression(
        featuresCol="_features", labelCol="label", weightCol="weight", regParam=penalty, standardization=False, maxIter=100, probabilityCol="_chances", rawPredictionCol="_raw", predictionCol="_prediction"
    )
    return ContentFilter(PipelineModel([*stages, regression.fit(texts)]), threshold)

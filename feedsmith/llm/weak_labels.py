"""A quality classifier trained without hand-made labels, by weak supervision.

Several heuristics vote on each document: good, bad, or no opinion. None is right
always, and they overlap. Expectation-maximisation estimates from their agreement how
accurate each is, and how likely each document is good. These posterior labels
then train a linear scorer on hashed words and marks, which also judges what no
heuristic covers. Known labels, where there are any, take part as one more voter.

The estimate works on vote patterns with their counts. There are at most 3 to the
power of the number of voters, however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.llm.quality_rules import count_text
from feedsmith.session import materialize
from feedsmith.tables import read_table

FEATURES = 1 << 14
#: Documents that the scorer is trained on.
TRAINING_DOCUMENTS = 20_000
ROUNDS = 50


def heuristic_votes(counts: str) -> dict[str, Column]:
    """Votes of the heuristics: 1 for good, 0 for bad, null for no opinion."""
    c = lambda name: F.col(f"{counts}.{name}")
    words = F.greatest(c("n_words"), F.lit(1))
    vote = lambda good, bad: F.when(bad, 0).when(good, 1)
    return {
        "length": vote(c("n_words").between(50, 20_000), c("n_words") < 10),
        "symbols": vote(c("n_symbols") < 0.01 * words, c("n_symbols") > 0.2 * words),
        "marks": vote(c("n_marks") < 0.05 * words, c("n_marks") > 0.5 * words),
        "repeats": vote(c("n_repeat_words") < 0.05 * words, c("n_repeat_words") > 0.2 * words),
        "lines": vote(c("n_dup_lines") == 0, c("n_dup_lines") > 0.5 * c("n_lines")),
        "capitals": vote(c("n_capitals") < 0.1 * c("word_chars"), c("n_capitals") > 0.4 * c("word_chars")),
    }


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of "good" for each vote pattern, and each voter's accuracies.

    ``patterns`` has a row per pattern and a column per voter, with 1, 0, or -1 for no
    opinion. The accuracies are the shares of bad documents called bad and of good
    ones called good. Starts from the majority of the votes.
    """
    good_votes, bad_votes = (patterns == 1).sum(axis=1), (patterns == 0).sum(axis=1)
    posterior = (good_votes + 1) / (good_votes + bad_votes + 2)
    accuracy = np.full((patterns.shape[1], 2), 0.7)
    for _ in range(rounds):
        prior = np.clip((posterior * counts).sum() / max(counts.sum(), 1), 0.01, 0.99)
        for voter, votes in enumerate(patterns.T):
            for label, weight in enumerate((1 - posterior, posterior)):
                own = weight * counts
                accuracy[voter, label] = (own[votes == label].sum() + 7) / (own[votes >= 0].sum() + 10)
        odds = np.full(len(patterns), np.log(prior / (1 - prior)))
        for voter, votes in enumerate(patterns.T):
            bad, good = accuracy[voter]
            odds += np.where(votes == 1, np.log(good / (1 - bad)), 0) + np.where(votes == 0, np.log((1 - good) / bad), 0)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior, accuracy


def _tokens(text: Column) -> Column:
    """Distinct small-letter words, and distinct marks by themselves."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    marks = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\p{L}\p{N}\s]+"), F.lit(0))
    return F.array_distinct(F.concat(words, marks))


def quality_scores(documents: DataFrame, labels: DataFrame | None = None, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id, posterior, score, good`` for each document.

    ``posterior`` is what the voters say together, ``score`` the trained scorer's
    probability that the document is good; ``good`` needs both to be at least a half.
    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``
    (1 or 0); other columns are ignored. Null and empty texts are bad. Every row gives one
    row, repeated ones too. The scorer is fitted on a random sample of about
    ``training_documents``; everything else covers all documents.
    """
    votes = heuristic_votes("counts")
    voters = list(votes)
    features = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True)
    counted = documents.select("doc_id", _tokens(F.col("text")).alias("tokens"), count_text("text").alias("counts"))
    pattern = F.array(*[F.coalesce(v, F.lit(-1)) for v in votes.values()])
    held = materialize(features.transform(counted).select("doc_id", pattern.alias("pattern"), "features", (F.col("counts.n_words") > 0).alias("filled")), "votes")

    # Labels meet votes and scores only, never the texts or their features.
    marks = None if labels is None else labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("known"))

    def with_labels(votes: DataFrame) -> DataFrame:
        known = votes.withColumn("known", F.lit(None).cast("int")) if marks is None else votes.join(marks, "doc_id", "left")
        return known.withColumn("pattern", F.concat("pattern", F.array(F.coalesce("known", F.lit(-1))))).drop("known")

    found = with_labels(held.select("doc_id", "pattern")).groupBy("pattern").count().collect()  # at most 3 ** 7 rows
    if not found:
        return documents.sparkSession.createDataFrame([], T.StructType([documents.schema["doc_id"]]).add("posterior", "double").add("score", "double").add("good", "boolean"))
    posterior, _ = estimate_accuracies(np.array([r.pattern for r in found]).reshape(len(found), len(voters) + 1), np.array([r["count"] for r in found]))
    answers = F.broadcast(documents.sparkSession.createDataFrame([(r.pattern, float(p)) for r, p in zip(found, posterior)], "pattern array<int>, posterior double"))

    # Each document stands for both labels, weighted by the posterior.
    share = min(1.0, training_documents / sum(r["count"] for r in found))
    sample = with_labels(materialize(held.sample(share, seed=7), "training-documents")).join(answers, "pattern").select(
        "features", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("posterior").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("posterior")).alias("weight")))).alias("as")
    ).select("features", "as.*")
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=25).fit(materialize(sample, "training-sample"))
    score = F.when(F.col("filled"), vector_to_array("probability")[1]).otherwise(0.0)
    scored = with_labels(model.transform(held).select("doc_id", "pattern", "filled", score.alias("score"))).join(answers, "pattern")
    posterior_ = F.when(F.col("filled"), F.col("posterior")).otherwise(0.0)
    return scored.select("doc_id", posterior_.alias("posterior"), "score").withColumn("good", (F.col("posterior") >= 0.5) & (F.col("score") >= 0.5))


def quality_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for the ``documents`` table; its ``labels`` take part as a voter."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

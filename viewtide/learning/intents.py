"""Intent classification for question routing, trained on hand-labelled examples."""

from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
)

from viewtide.functions.columns import UNKNOWN
from viewtide.functions.times import HOUR, shift_timestamp
from viewtide.operators.joins import lookup_join
from viewtide.operators.questions import with_route
from viewtide.session import cached

_NUM_FEATURES = 2**16


def with_holdout(questions: DataFrame, duration: timedelta = 48 * HOUR) -> DataFrame:
    """Flag questions in the final ``duration`` as ``held_out`` for out-of-time evaluation."""
    cutoff = questions.agg(shift_timestamp(F.max("asked_at"), -duration)).scalar()
    return questions.withColumn("held_out", col("asked_at") > cutoff)


def train(questions: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes to the labelled questions that are not held out. Return None if there are none.

    Duplicate questions are common, so examples are deduplicated and weighted by their counts.
    """
    labelled = questions.filter(~col("held_out") & col("reviewed_intent").isNotNull())
    with cached(
        _with_terms(labelled.groupBy("query_text", "reviewed_intent").count())
    ) as examples:
        if examples.isEmpty():
            return None
        indexer = StringIndexer(
            inputCol="reviewed_intent", outputCol="label", stringOrderType="alphabetAsc"
        )
        indexer = indexer.fit(examples)
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=0.05, weightCol="count"),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_intent",
                labels=indexer.labelsArray[0],
            ),
        ]
        return Pipeline(stages=stages).fit(indexer.transform(examples))


def predict(model: PipelineModel | None, questions: DataFrame) -> DataFrame:
    """Add ``predicted_intent`` and its ``confidence``. If ``model`` is None, every intent is unknown."""
    if model is None:
        return questions.withColumns(
            {"predicted_intent": lit(UNKNOWN), "confidence": lit(0.0)}
        )
    questions = questions.fillna("", ["query_text"])
    scored = model.transform(_with_terms(questions.select("query_text").distinct()))
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return lookup_join(
        questions,
        scored.select("query_text", "predicted_intent", confidence),
        ["query_text"],
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and the keyword rule on labelled, held-out questions."""
    test_df = with_route(
        predictions.filter(col("held_out") & col("reviewed_intent").isNotNull())
    )

    def accuracy(prediction_col: str) -> Column:
        return avg((col(prediction_col) == col("reviewed_intent")).cast("int"))

    return test_df.agg(
        count("*").alias("questions"),
        accuracy("predicted_intent").alias("model_accuracy"),
        accuracy("intent").alias("keyword_accuracy"),
    )


def _with_terms(texts: DataFrame) -> DataFrame:
    """Add ``terms``: word unigrams and bigrams, plus character 4-grams for robustness to typos.

    ASCII case, punctuation, whitespace and numbers are normalized first.
    """
    lowered = translate(
        coalesce("query_text", lit("")), ascii_uppercase, ascii_lowercase
    )
    padded = concat(lit(" "), regexp_replace(lowered, "[0-9]+", "0"), lit(" "))
    patterns = ("(?=( [^ ]+ ))", "(?=( [^ ]+ [^ ]+ ))", "(?=(.{4}))")
    terms = concat(*(regexp_extract_all("words", lit(pattern)) for pattern in patterns))
    return texts.withColumn(
        "words", regexp_replace(padded, r"[^\p{L}\p{M}0]+", " ")
    ).withColumn("terms", terms)

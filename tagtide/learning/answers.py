"""Predict whether a question will be answered, using features available when it is posted."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import split_either_form
from tagtide.functions.text import words
from tagtide.functions.times import created_since
from tagtide.operators.parallelism import repartition_small_scan
from tagtide.settings import TRAINING_END
from tagtide.sources.files import list_names
from tagtide.sources.questions import read_dump
from tagtide.sources.workspace import cached, new_work_dir

FEATURE_COUNT = 1 << 16
# L2 prior strength, in equivalent training examples, so regularization weakens as the data grows.
PRIOR_STRENGTH = 20.0
MAX_ITERATIONS = 30
TOLERANCE = 1e-4


def _feature_terms() -> Column:
    """Build a string array of a question's title words, tags and coarse metadata features."""
    body = F.coalesce("body", F.lit(""))
    tags = F.array_distinct(split_either_form(F.coalesce("tags", F.lit(""))))
    metadata = {
        "tag_count": F.size(tags),
        "body_size": F.floor(F.log2(F.octet_length(body) + 1)),
        "has_code": body.contains("<code>"),
        "weekday": F.dayofweek("creation_date"),
        # Cap the year so that later years reuse the answer rate of the last training year.
        "year": F.least(F.year("creation_date"), F.lit(TRAINING_END.year - 1)),
    }
    return F.concat(
        words("title"),
        F.transform(tags, lambda tag: F.concat(F.lit("tag="), tag)),
        F.array(
            *(F.concat_ws("=", F.lit(name), value) for name, value in metadata.items())
        ),
    )


def _with_features(questions: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=FEATURE_COUNT
    )
    return hashing_tf.transform(questions.withColumn("traits", _feature_terms()))


def score_questions(
    train_df: DataFrame, questions: DataFrame, model_path: str
) -> DataFrame:
    """Train on the ``answered`` labels of ``train_df`` and add ``probability`` to ``questions``.

    The model is a logistic regression on hashed features, so its size is fixed. It is saved to the
    new directory ``model_path``. If either class is missing from the training data, all questions
    get the Laplace-smoothed answer rate.
    """
    label = F.col("answered").cast("double").alias("label")
    with cached(_with_features(train_df).select("features", label)) as features_df:
        total, positives = features_df.select(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positives in (0, total):
            return questions.withColumn(
                "probability", F.lit((positives + 1) / (total + 2))
            )
        fitted_model = LogisticRegression(
            regParam=PRIOR_STRENGTH / total,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(features_df)
    # Save and reload to drop the fitted model's session reference, which isn't always serializable.
    fitted_model.save(model_path)
    model = LogisticRegressionModel.load(model_path)
    return model.transform(_with_features(questions)).select(
        *questions.columns, vector_to_array("probability")[1].alias("probability")
    )


def answer_likelihood(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict the answer probability of each question since 2021, training on earlier questions.

    Each run saves its model under the next version number in ``<work_dir>/models/answer_likelihood``.
    """
    questions = repartition_small_scan(read_dump(spark, data_dir)).withColumn(
        "answered", F.col("answer_count") > 0
    )
    is_holdout = created_since(TRAINING_END)
    train_df = questions.filter(~is_holdout & F.col("answered").isNotNull())
    models_dir = f"{work_dir or new_work_dir(spark)}/models/answer_likelihood"
    model_path = f"{models_dir}/{len(list_names(spark, models_dir)) + 1}"
    scored = score_questions(train_df, questions.filter(is_holdout), model_path)
    return scored.select("id", "answered", "probability")

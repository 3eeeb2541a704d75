"""Star rating prediction from review text."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.numbers import is_finite
from dinelens.functions.text import words
from dinelens.operators.skew import repartition_small_input
from dinelens.sources.inputs import create_ids_df
from dinelens.sources.storage import materialize
from dinelens.sources.tables import Table


def split_by_date(
    reviews: DataFrame, cutoff: str = "2022"
) -> tuple[DataFrame, DataFrame]:
    """Split reviews with non-empty text into a training set (rated before ``cutoff``) and the remainder."""
    stars = F.when(is_finite("stars"), F.col("stars"))
    with_text = reviews.where("text != ''").withColumn("stars", stars)
    is_training = (F.isnotnull("stars") & (F.col("review_date") < cutoff)).eqNullSafe(
        True
    )
    columns = ("review_id", "stars", "text")
    return with_text.where(is_training).select(*columns), with_text.where(
        ~is_training
    ).select(*columns)


def fit_stars_model(
    training: DataFrame, buckets: int = 1 << 16, penalty: float = 1.0
) -> PipelineModel:
    """Fit a ridge regression of stars on normalized term frequencies, hashed into ``buckets`` features.

    ``penalty`` is relative to the sum of squared errors. Reviews are deduplicated before fitting.
    """
    feature_stages = [
        HashingTF(numFeatures=buckets, inputCol="words", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="features"),
    ]
    tokens = repartition_small_input(training.distinct()).select(
        "stars", words("text").alias("words")
    )
    examples = materialize(
        PipelineModel(feature_stages).transform(tokens).select("stars", "features")
    )
    min_stars, max_stars, mean_stars, num_examples = examples.selectExpr(
        "min(stars)", "max(stars)", "avg(stars)", "count(*)"
    ).first()
    ridge = LinearRegression(
        labelCol="stars", predictionCol="raw", standardization=False, maxIter=30
    )
    ridge_model = ridge.setRegParam(penalty / num_examples).fit(examples)
    clip_stage = SQLTransformer(
        statement=f"select *, least({max_stars}d, greatest({min_stars}d, raw)) as prediction,"
        f" {mean_stars}d as baseline from __THIS__"
    )
    return PipelineModel([*feature_stages, ridge_model, clip_stage])


def predict_stars(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Return a ``prediction`` for each distinct review, with the mean training stars as a ``baseline``."""
    scored = model.transform(reviews.withColumn("words", words("text")))
    return scored.select("review_id", "stars", "prediction", "baseline").distinct()


def save_model(model: PipelineModel, table: Table) -> None:
    """Write the model to a new folder, then commit the folder name to the table."""
    folder = f"model-{uuid.uuid4().hex}"
    model.save(f"{table.path}/{folder}")
    table.replace(create_ids_df(table.spark, "folder", [folder]))


def load_model(table: Table) -> PipelineModel:
    """Load the model most recently saved to the table."""
    return PipelineModel.load(f"{table.path}/{table.read().first()['folder']}")

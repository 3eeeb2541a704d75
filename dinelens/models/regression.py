"""Ridge regression of a zip code's bed usage on all of its term scores."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinelens.operators.correlation import compute_term_moments
from dinelens.operators.lexicon import Lexicon
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize

# The normal equations grow quadratically with the term count. Above this limit, use an iterative solver.
MAX_DIRECT_TERMS = 1024

# The solver holds all weights in one process, so models with more terms than this are rejected.
MAX_TERMS = 4_000_000

_MODEL = pa.schema(
    {
        "term": pa.string(),
        "weight": pa.float64(),
        "mean": pa.float64(),
        "deviation": pa.float64(),
    }
)


def fit_ridge(samples: DataFrame, lexicon: Lexicon, penalty: float = 1.0) -> DataFrame:
    """Minimize the mean squared error plus ``penalty`` times the sum of squared weights.

    Scores are standardized and zero-variance terms are dropped. Returns ``(term, weight, mean, deviation)``
    plus a null-term row whose weight is the intercept, or no rows if there are no samples. Training is
    distributed; only one row per non-constant term is collected to the driver.
    """
    spark = samples.sparkSession
    zip_totals = samples.where("term is null")
    n, intercept, label_stddev = zip_totals.selectExpr(
        "count(*)", "avg(bed_usage)", "stddev_pop(bed_usage)"
    ).first()
    if not n:
        return spark.createDataFrame(_MODEL.empty_table())

    nonconstant_terms = compute_term_moments(samples, lexicon).where("sxx > 0")
    if lexicon.size > MAX_TERMS and nonconstant_terms.count() > MAX_TERMS:
        raise ValueError(
            f"cannot fit a weight for each of over {MAX_TERMS} varying terms"
        )
    terms = nonconstant_terms.toArrow().sort_by("term").to_pandas().set_index("term")
    means = terms["mean_x"].to_numpy()
    stddevs = np.sqrt(terms["sxx"].to_numpy() / n)
    weights = np.zeros(len(terms))
    if terms["syy"].any():
        # Spark divides the penalty by the label's standard deviation (population or sample, depending on the solver).
        solver, dof = (
            ("normal", n) if len(terms) <= MAX_DIRECT_TERMS else ("l-bfgs", n - 1)
        )
        scale = label_stddev * (n / dof) ** 0.5
        ridge = LinearRegression(
            solver=solver,
            regParam=penalty * scale,
            standardization=False,
            maxIter=500,
            tol=1e-14,
        )
        weights = ridge.fit(
            _build_training_examples(samples, terms.index, stddevs)
        ).coefficients.toArray()
    columns = (
        [*terms.index, None],
        [*weights, intercept],
        [*means, None],
        [*stddevs, None],
    )
    return spark.createDataFrame(pa.table(list(columns), schema=_MODEL))


def predict_usage(model: DataFrame, scored: DataFrame) -> DataFrame:
    """Return a ``prediction`` for each zip code in ``scored``, a term score table that includes total rows."""
    raw_intercept = model.agg(
        F.expr("sum(nvl2(term, -weight * mean / deviation, weight))")
    ).scalar()
    return (
        join_lookup(scored.select("zip_code", "term", "score"), model, ["term"], "left")
        .groupBy("zip_code")
        .agg(F.expr("nvl(sum(weight * score / deviation), 0d) as effect"))
        .select("zip_code", (raw_intercept + F.col("effect")).alias("prediction"))
        .where("prediction is not null")
    )


def _build_training_examples(
    samples: DataFrame, terms: pd.Index, stddevs: np.ndarray
) -> DataFrame:
    """Build one row per zip code: bed usage as ``label``, and scores divided by ``stddevs`` as sparse ``features``."""
    positions = np.arange(len(terms), dtype=np.int32)
    feature_lookup = pa.table(
        {"term": list(terms), "position": positions, "deviation": stddevs}
    )
    entry_expr = (
        "if(position is null, null, struct(position, score / deviation as value))"
    )
    examples = (
        join_lookup(
            samples,
            samples.sparkSession.createDataFrame(feature_lookup),
            ["term"],
            "left",
        )
        .groupBy("zip_code", "bed_usage")
        .agg(F.expr(f"sort_array(collect_list({entry_expr})) as cells"))
        .selectExpr(
            "bed_usage as label",
            f"struct(0Y as type, {len(terms)} as size, cells.position as indices, cells.value as values) as features",
        )
    )
    # The struct matches the storage layout of a sparse vector. An Arrow round trip converts it to VectorUDT.
    schema = StructType().add("label", "double").add("features", VectorUDT())
    return materialize(examples.mapInArrow(lambda batches: batches, schema))

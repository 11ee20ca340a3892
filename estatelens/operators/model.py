"""Asking-price estimation with Spark ML.

A linear model of log price on floor area, rooms, lease, service charge,
distance to the nearest station, tenure and borough. Missing numbers are
imputed with the training median and flagged; categories are one-hot
encoded with a slot for unseen values. Training and scoring are
distributed Spark ML stages; nothing is collected to the driver except
the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = (
    "Size_Sqm",
    "Bedrooms",
    "Bathrooms",
    "Lease_Length_Years",
    "Service_Charge",
    "Distance_From_Nearest_Station",
)
CATEGORICAL_FEATURES = ("Tenure_Type", "Borough")
# Columns a listing needs (beyond id and Price) to be scored.
MODEL_INPUT_COLUMNS = NUMERIC_FEATURES + CATEGORICAL_FEATURES


def model_frame(listings: DataFrame) -> DataFrame:
    """Numeric features as doubles with missing-value flags, categories with
    null mapped to a value of its own, and the log-price label."""
    cols = [F.col("id"), F.col("Price")]
    for c in NUMERIC_FEATURES:
        cols.append(F.col(c).cast("double").alias(c))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    for c in CATEGORICAL_FEATURES:
        cols.append(F.coalesce(F.col(c), F.lit("(none)")).alias(c))
    cols.append(F.when(F.col("Price") > 0, F.log(F.col("Price").cast("double"))).alias("log_price"))
    return listings.select(*cols)


def price_pipeline(reg_param: float = 0.01) -> Pipeline:
    imputed = [f"{c}_imp" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    onehot = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed, strategy="median"),
            StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
            VectorAssembler(
                inputCols=imputed + [f"{c}_missing" for c in NUMERIC_FEATURES] + onehot,
                outputCol="features",
            ),
            LinearRegression(
                featuresCol="features", labelCol="log_price", predictionCol="log_estimate",
                regParam=reg_param, elasticNetParam=0.0, standardization=True,
            ),
        ]
    )


def fit_price_model(listings: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on listings with a positive price."""
    train = model_frame(listings).where(F.col("log_price").isNotNull())
    return price_pipeline(reg_param).fit(train)


def estimate_prices(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """``id, Price, estimated_price`` for every listing."""
    scored = model.transform(model_frame(listings))
    return scored.select("id", "Price", F.round(F.exp("log_estimate")).cast("bigint").alias("estimated_price"))

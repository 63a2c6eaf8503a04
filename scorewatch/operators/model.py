"""The credit model: a standardized, class-balanced L2 logistic regression.

Fitting uses MLlib's distributed L-BFGS. With features standardized beforehand,
weights n/(2 n_c) and ``regParam = 1 / sum(weights)``, MLlib's objective
``(1/sum w) sum w_i logloss_i + regParam/2 |b|^2`` is the objective
``1/2 |b|^2 + sum w_i logloss_i`` scaled by a constant, so both have the same minimum.
Scoring is a Column expression with the coefficients as literals: no UDF, no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.columns import finite_or_null, is_missing


@dataclass
class LinearModel:
    """Parameters of a standardized logistic model, in feature order."""

    version: str
    features: list[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float

    def margin(self) -> Column:
        total = F.lit(float(self.intercept))
        for f, m, s, c in zip(self.features, self.means, self.scales, self.coefficients):
            total = total + F.lit(float(c)) * (F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s))
        return total

    def score(self) -> Column:
        """P(default) = 1 / (1 + exp(-margin))."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def contributions(self) -> list[Column]:
        """Per feature c_j * (x_j - mean_j) / scale_j; null when x_j is missing."""
        out = []
        for f, m, s, c in zip(self.features, self.means, self.scales, self.coefficients):
            val = F.lit(float(c)) * (F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s))
            out.append(F.when(is_missing(f), F.lit(None).cast("double")).otherwise(val))
        return out


def save_linear_model(spark, model: LinearModel, path: str) -> None:
    """Store a model's parameters as a one-row JSON document."""
    spark.createDataFrame(
        [(model.version, model.features, model.means, model.scales, model.coefficients, model.intercept)],
        MODEL_SCHEMA).coalesce(1).write.mode("overwrite").json(path)


def load_linear_model(spark, path: str) -> LinearModel:
    """Reload a model stored by :func:`save_linear_model` (or published by training)."""
    return model_from_row(spark.read.schema(MODEL_SCHEMA).json(path).first())


MODEL_SCHEMA = ("model_version string, features array<string>, means array<double>, scales array<double>, "
                "coefficients array<double>, intercept double")


def model_from_row(row) -> LinearModel:
    return LinearModel(row["model_version"], list(row["features"]), list(row["means"]), list(row["scales"]),
                       list(row["coefficients"]), float(row["intercept"]))


def standardization(df: DataFrame, features: list[str]) -> tuple[list[float], list[float]]:
    """Mean and population std per feature over finite values (one aggregate)."""
    row = df.agg(*[F.avg(finite_or_null(f)).alias(f"m_{f}") for f in features],
                 *[F.stddev_pop(finite_or_null(f)).alias(f"s_{f}") for f in features]).first()
    return [row[f"m_{f}"] for f in features], [row[f"s_{f}"] for f in features]


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Row weight n / (2 n_c) per class, as a small (class, weight) table."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = counts.agg(F.sum("_nc").alias("_n"))
    return counts.crossJoin(total).select(label, (F.col("_n") / (2 * F.col("_nc"))).alias("weight"))


def fit_logistic(df: DataFrame, features: list[str], label: str = "label", max_iter: int = 200,
                 tol: float = 1e-12) -> tuple[LinearModel, LogisticRegressionModel]:
    means, scales = standardization(df, features)
    flat = [f for f, s in zip(features, scales) if not s]
    if flat:
        raise ValueError(f"cannot standardize {flat}: no finite training values or no spread")
    z = [((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f"z_{f}")
         for f, m, s in zip(features, means, scales)]
    # Two classes: the weight table has two rows.
    w = class_weights(df, label)
    data = df.select(F.col(label).cast("double").alias("y"), *z, F.col(label).alias("_cls")).join(
        F.broadcast(w.withColumnRenamed(label, "_cls")), "_cls")
    total_w = data.agg(F.sum("weight")).first()[0]
    vec = VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="features").transform(data)
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="weight",
                            regParam=1.0 / total_w, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    fitted = lr.fit(vec)
    model = LinearModel("fitted", list(features), means, scales,
                        [float(c) for c in fitted.coefficients.toArray()], float(fitted.intercept))
    return model, fitted

"""Risk models: logistic regression of early death, and proportional hazards over the whole follow-up."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from neurocohort.session import materialize

_COEFFICIENTS = StructType([
    StructField("term", StringType(), False),
    StructField("coefficient", DoubleType(), True),
    StructField("n_rows", LongType(), False),
])

_HAZARDS = "term string, coefficient double, standard_error double, hazard_ratio double, patients long, deaths long"


def logistic_model(
    rows: DataFrame, outcome: str, predictors: Sequence[str], max_iter: int = 50
) -> DataFrame:
    """Unpenalised maximum-likelihood logistic regression, fitted with Spark ML.

    Rows with a NULL outcome or predictor are left out. The fit is a binomial
    generalized linear model solved by iteratively reweighted least squares:
    each iteration is one distributed aggregation of a small normal-equation
    system, and a handful of iterations reach the maximum. Returns one row
    per term ('intercept' first) with its coefficient and the number of rows
    used.
    """
    used = rows.select(F.col(outcome).cast("double").alias("_label"), *predictors).dropna()
    # Every solver iteration reads its input again: store the few model columns
    # once instead of re-running the whole cohort build per iteration.
    used = materialize(used, "model_input")
    vectors = VectorAssembler(inputCols=list(predictors), outputCol="_features").transform(used)
    fitter = GeneralizedLinearRegression(
        featuresCol="_features", labelCol="_label", family="binomial", link="logit",
        regParam=0.0, maxIter=max_iter, tol=1e-10,
    )
    fitted = fitter.fit(vectors)
    n = int(used.count())
    terms = [("intercept", float(fitted.intercept), n)] + [
        (name, float(value), n) for name, value in zip(predictors, fitted.coefficients.toArray())
    ]
    return rows.sparkSession.createDataFrame(terms, _COEFFICIENTS)


def proportional_hazards(
    rows: DataFrame, time: str, died: str, group: str, terms: Sequence[str], max_iter: int = 50, tolerance: float = 1e-9
) -> DataFrame:
    """Cox regression with one baseline hazard per ``group``, shared coefficients and Breslow's treatment of tied deaths.

    ``time`` is in whole days, ``died`` 1 or 0. Rows with a missing value are
    left out. Newton's method reaches the unpenalised maximum; each step is one
    distributed aggregation, first per group and day, so that the sums over
    those still at risk run over days and not over patients. Returns one row
    per term; the estimates are NULL if there is no single finite maximum.
    """
    spark, k = rows.sparkSession, len(terms)
    values = [F.col(t).cast("double").alias(f"x{i}") for i, t in enumerate(terms)]
    used = materialize(rows.select(F.col(group).alias("g"), F.col(time).alias("day"), F.col(died).alias("died"), *values).dropna(), "model_input")
    patients, deaths, *means = used.agg(F.count("*"), F.coalesce(F.sum("died"), F.lit(0)), *[F.avg(f"x{i}") for i in range(k)]).first()
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    centred = used.select("g", "day", "died", *[(F.col(f"x{i}") - F.lit(mean)).alias(f"x{i}") for i, mean in enumerate(means)])

    def at(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log partial likelihood, its gradient and the observed information."""
        score = sum((F.col(f"x{i}") * float(b) for i, b in enumerate(beta)), F.lit(0.0))
        x = {f"s{i}": F.col(f"x{i}") for i in range(k)} | {f"s{i}_{j}": F.col(f"x{i}") * F.col(f"x{j}") for i, j in pairs} | {"s": F.lit(1.0)}
        days = centred.withColumn("hazard", F.exp(score)).groupBy("g", "day").agg(
            F.sum("died").alias("d"), F.sum(F.col("died") * score).alias("scores"),
            *[F.sum(F.col("died") * F.col(f"x{i}")).alias(f"d{i}") for i in range(k)], *[F.sum(F.col("hazard") * v).alias(name) for name, v in x.items()],
        )
        at_risk = Window.partitionBy("g").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
        sums = days.select("d", "scores", *[f"d{i}" for i in range(k)], *[F.sum(name).over(at_risk).alias(name) for name in x]).where("d > 0")
        mean = [F.col(f"s{i}") / F.col("s") for i in range(k)]
        found = sums.agg(
            F.sum(F.col("scores") - F.col("d") * F.ln("s")), *[F.sum(F.col(f"d{i}") - F.col("d") * mean[i]) for i in range(k)],
            *[F.sum(F.col("d") * (F.col(f"s{i}_{j}") / F.col("s") - mean[i] * mean[j])) for i, j in pairs],
        ).first()
        information = np.zeros((k, k))
        for (i, j), value in zip(pairs, found[1 + k:]):
            information[i, j] = information[j, i] = value
        return found[0], np.array(found[1 : 1 + k], dtype=float), information

    estimates = [(None, None, None)] * k
    if deaths:
        beta = np.zeros(k)
        likelihood, gradient, information = at(beta)
        for _ in range(max_iter):
            scale = np.sqrt(np.diag(information))
            if not (scale > 0).all() or np.linalg.cond(information / np.outer(scale, scale)) > 1e10:
                break
            step = np.linalg.solve(information, gradient)
            if np.abs(step * scale).max() < tolerance:
                errors = np.sqrt(np.diag(np.linalg.inv(information)))
                estimates = [(float(b), float(e), float(np.exp(b))) for b, e in zip(beta, errors)]
                break
            new = at(beta + step)
            while not new[0] >= likelihood - 1e-9 * abs(likelihood) and np.abs(step * scale).max() > tolerance:
                step = step / 2
                new = at(beta + step)
            beta, (likelihood, gradient, information) = beta + step, new
    return spark.createDataFrame([(term, *found, int(patients), int(deaths)) for term, found in zip(terms, estimates)], _HAZARDS)

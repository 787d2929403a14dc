"""Invoice anomaly detection based on line count, units and value."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    log,
    zeroifnull,
)

from tillroll.functions.money import amount_sum, clamp_to_finite
from tillroll.operators.cleaning import filter_sales
from tillroll.storage.workspace import checkpoint

# Eigenvalues below this fraction of the largest one are only rounding noise.
_SINGULARITY_TOLERANCE = 1e-12


def score_invoices(lines: DataFrame) -> DataFrame:
    """Score invoices by the squared Mahalanobis distance of log line count, units and ticket.

    Only invoices with a positive ticket are scored. If the covariance matrix of the three log
    features is singular, as with very few invoices, every score is null.
    """
    invoices = checkpoint(
        filter_sales(lines, "invoice_no")
        .groupBy("invoice_no")
        .agg(
            count("*").alias("sale_count"),
            F.sum("quantity").alias("units"),
            amount_sum("amount").alias("ticket"),
        )
        .filter(col("ticket") > 0)
    )
    features = [
        log(clamp_to_finite(col(name))) for name in ("sale_count", "units", "ticket")
    ]
    means, covariance = invoices.agg(
        array(*map(avg, features)),
        array(*(zeroifnull(covar_pop(x, y)) for x in features for y in features)),
    ).first()

    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(covariance, (len(features), len(features)))
    )
    if eigenvalues[0] <= _SINGULARITY_TOLERANCE * max(
        eigenvalues[-1], _SINGULARITY_TOLERANCE
    ):
        return invoices.withColumn("score", lit(None).cast("double"))
    components = (
        sum(
            (feature - mean) * weight
            for feature, mean, weight in zip(features, means, weights)
        )
        for weights in (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
    )
    return invoices.withColumn("score", sum(component**2 for component in components))

"""How much each property of a home moves its asking price, all else equal."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators import marts

FACTORS = ("Size_Sqm", "Bedrooms", "Bathrooms", "Lease_Length_Years", "Service_Charge", "Station_Distance")
# Below this eigenvalue of their correlation matrix, factors count as dependent on each other.
LEAST_EIGENVALUE = 1e-10


def factor_rows(homes: DataFrame) -> DataFrame:
    """Distinct staged homes with a price, a borough and all factors known."""
    placed = marts.with_nearest_station(homes).withColumnRenamed("Distance_From_Nearest_Station", "Station_Distance")
    known = (F.col("Price") > 0) & F.col("Borough").isNotNull()
    for name in FACTORS:
        known &= F.abs(F.col(name)) < float("inf")
    return placed.where(known).select("id", "Date_Listed", "Price", "Borough", *FACTORS).distinct()


def price_factor_effects(rows: DataFrame) -> DataFrame:
    """Least squares of log price on the factors, with an intercept per borough.

    Deviations from a borough's means give the same slopes as an intercept for
    each borough. Their products are sums over covariances within boroughs, so
    the executors send one row of 28 numbers, however many homes there are;
    the six slopes and their standard errors are solved from it. Both are null
    if the factors depend on each other.
    """
    columns = [*(F.col(x) for x in FACTORS), F.log(F.col("Price").cast("double"))]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    within = rows.groupBy("Borough").agg(
        F.count(F.lit(1)).alias("n"), *(F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs)
    )
    n_rows, boroughs, *sums = within.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), *(F.sum(F.col("n") * F.col(f"c{i}_{j}")) for i, j in pairs)
    ).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0
    slopes, errors = _solve(products, n_rows - boroughs - len(FACTORS))
    return rows.sparkSession.createDataFrame(
        [(name, n_rows, slope, error) for name, slope, error in zip(FACTORS, slopes, errors)],
        "factor string, n_rows bigint, coefficient double, std_error double",
    )


def _solve(products: np.ndarray, freedom: int) -> tuple[list[float | None], list[float | None]]:
    """Slopes and standard errors from the products of the factors and, last, the log price."""
    none = [None] * len(FACTORS)
    factors, price = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.diag(factors))
    if freedom < 0 or not scale.all():
        return none, none
    correlations = factors / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < LEAST_EIGENVALUE:
        return none, none
    inverse = np.linalg.inv(correlations)
    scaled = inverse @ (price / scale)
    if freedom == 0:
        return (scaled / scale).tolist(), none
    rest = max(0.0, products[-1, -1] - scaled @ (price / scale))
    return (scaled / scale).tolist(), (np.sqrt(rest / freedom * np.diag(inverse)) / scale).tolist()

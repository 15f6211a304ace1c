"""Whitening: embeddings along their strongest directions, each with unit variance.

Directions come from the covariance of all distinct vectors. Tasks sum centred
products of their own vectors, and Spark adds up these sums row by row of the
matrix, so what reaches the driver has the size of the matrix, whatever the number
of vectors. The driver finds the leading directions (``eigen``), and tasks project
every vector onto them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.eigen import leading_eigenpairs
from ringside.session import ship_package, stored

#: Whole steps per unit, to which entries are rounded down.
STEPS = 256


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long number arrays as one matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _deviation(x: np.ndarray, n: int, total: np.ndarray) -> list[Decimal]:
    """Exact sums of ``(n * x - total)`` squared, in long whole numbers where 64 bits may not do."""
    reach = n * max(int(x.max()), -int(x.min())) + int(np.abs(total).max())
    if len(total) * reach ** 2 >= 1 << 63:
        x, total = x.astype(object), total.astype(object)
    return [Decimal(int(v)) for v in ((x * n - total) ** 2).sum(1)]


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def _totals(fit: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _matrix(batch.column("x")).sum(0)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(-1, len(total))), pa.array(np.concatenate(([n], total)))], ["at", "total"])

    rows = (fit.select("x").mapInArrow(add, "at long, total long")
            .groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").toPandas()["total"].to_numpy())
    return int(rows[0]), rows[1:]


def _covariance(fit: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of the vectors, centred before they are multiplied."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x")) - mean
                total += x.T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(mean))), pa.array(list(total), pa.list_(pa.float64()))], ["at", "products"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": rows["at"][:1], "products": [np.sum(np.stack(rows["products"]), axis=0)]})

    schema = "at long, products array<double>"
    rows = fit.select("x").mapInArrow(multiply, schema).groupBy("at").applyInPandas(add, schema).toPandas()
    total = np.stack(rows.sort_values("at")["products"]) / n
    return (total + total.T) / 2


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every vector's whitened value along the ``components`` strongest directions.

    ``vectors`` needs ``vec_id`` and ``embedding`` (array of numbers), whose entries
    are rounded down to whole ``STEPS``. Directions are fitted to the distinct
    rounded vectors, each counted once. Output, one row per vector and component:
    ``vec_id``, ``component`` (from 1, strongest first), ``n`` (distinct vectors),
    ``deviation`` (decimal, the exact sum over entries of ``(n * x - sum)`` squared),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened values' covariance is from the identity).

    Null vectors, empty ones and those with null or non-finite entries are left out,
    as are vectors of another length than most. Repeated rows each have their own
    result. Directions without any variance are left out too: equal vectors, or an
    empty table, give an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(_usable(F.col("v")))
    usual = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    whole = F.transform("v", lambda c: F.floor(c * STEPS)).alias("x")
    rows = usable.where(F.size("v") == usual["size"]).select("vec_id", whole)
    fit = stored(rows.select("x").distinct(), "vectors")
    n, total = _totals(fit)
    mean = total / n
    covariance = _covariance(fit, n, mean)
    trace = float(np.trace(covariance))
    values, directions = leading_eigenpairs(covariance, components)
    kept = values > len(mean) * np.finfo(float).eps * max(trace, 0.0)
    values, directions = values[kept], directions[:, kept]
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = (_matrix(batch.column("x")) - mean) @ scaled
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(white), pa.list_(pa.float64()))],
                                                 [*batch.schema.names, "white"])

    white = fit.mapInArrow(project, "x array<long>, white array<double>")
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    found = white.agg(*[F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in project(batches):
            far = pa.array(_deviation(_matrix(batch.column("x")), n, total), pa.decimal128(38))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), far, batch.column("white")],
                                             ["vec_id", "deviation", "white"])

    shares = F.array(*[F.lit(float(v) / trace) for v in values])
    return (rows.mapInArrow(results, "vec_id long, deviation decimal(38,0), white array<double>")
            .select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))

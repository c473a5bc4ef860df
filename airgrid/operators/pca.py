"""Principal components of station means.

The heavy work is Spark's: station means are one grouped aggregation over
the readings, and the Gram matrix Z'Z of the standardised means is one more
aggregation (21 sums for six measures).  Only that p x p matrix reaches the
driver, where numpy solves the eigenproblem -- the same split that Spark
ML's PCA makes.  Scores are then column arithmetic on Spark with the
eigenvector entries as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.config import MEASURES
from airgrid.operators.sql_common import READINGS_CTE
from airgrid.session import cut_lineage

KEYS = ("station_id", "zone", "region")


def station_means(readings: DataFrame) -> DataFrame:
    """Mean of each measure per (station, zone, region); rows with a NULL key are left out."""
    rows = readings.filter(F.col("station_id").isNotNull() & F.col("zone").isNotNull()
                           & F.col("region").isNotNull())
    return rows.groupBy(*KEYS).agg(*[F.avg(m).alias(m) for m in MEASURES])


STATION_MEANS_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, zone, region, {", ".join(f"avg({m}) AS {m}" for m in MEASURES)}
FROM r WHERE station_id IS NOT NULL AND zone IS NOT NULL AND region IS NOT NULL
GROUP BY station_id, zone, region
"""


def _with_column_statistics(means: DataFrame, *statistics: Column) -> DataFrame:
    """``means`` with a column ``_s`` that holds ``statistics`` of all its rows (one row, so a cheap join)."""
    return means.crossJoin(F.broadcast(means.agg(F.struct(*statistics).alias("_s"))))


def impute_means(means: DataFrame) -> DataFrame:
    """A missing station mean becomes that measure's mean over stations."""
    rows = _with_column_statistics(means, *[F.avg(m).alias(m) for m in MEASURES])
    return rows.withColumns({m: F.coalesce(m, f"_s.{m}") for m in MEASURES}).drop("_s")


IMPUTE_MEANS_SQL = f"""
WITH s AS ({STATION_MEANS_SQL})
SELECT station_id, zone, region,
       {", ".join(f"coalesce({m}, (SELECT avg({m}) FROM s)) AS {m}" for m in MEASURES)}
FROM s
"""


def standardize(means: DataFrame) -> DataFrame:
    """Z-scores of the imputed means with the population deviation over stations.

    Imputing does not move a measure's mean, so a missing value scores 0 and only makes the
    deviation smaller.  A constant measure scores 0, one that no station has stays NULL.
    """
    deviation = lambda m: F.stddev_pop(m) * F.sqrt(F.count(m) / F.count("*"))
    rows = _with_column_statistics(means, *[F.struct(F.avg(m).alias("mean"), deviation(m).alias("deviation")).alias(m)
                                            for m in MEASURES])
    score = lambda m: F.when(F.col(f"_s.{m}.deviation") == 0, 0.0).otherwise(
        F.coalesce((F.col(m) - F.col(f"_s.{m}.mean")) / F.col(f"_s.{m}.deviation"), F.lit(0.0)))
    return rows.withColumns({m: F.when(F.col(f"_s.{m}.mean").isNotNull(), score(m)) for m in MEASURES}).drop("_s")


STANDARDIZE_SQL = f"""
WITH s AS ({STATION_MEANS_SQL}),
i AS (SELECT station_id, zone, region,
       {", ".join(f"coalesce({m}, (SELECT avg({m}) FROM s)) AS {m}" for m in MEASURES)} FROM s),
st AS (SELECT {", ".join(f"avg({m}) AS {m}_mu, stddev_pop({m}) AS {m}_sd" for m in MEASURES)} FROM i)
SELECT station_id, zone, region,
       {", ".join(f"CASE WHEN {m} IS NULL THEN NULL WHEN {m}_sd = 0 THEN 0.0 ELSE ({m} - {m}_mu) / {m}_sd END AS {m}" for m in MEASURES)}
FROM i, st
"""


@dataclass(frozen=True)
class PcaFit:
    """Two leading components of C = Z'Z / (N - 1) over the measures used."""

    measures: tuple[str, ...]
    eigenvalues: tuple[float, ...]   # all p, descending
    components: tuple[tuple[float, ...], ...]  # v1, v2 (p entries each)

    def variance_pct(self) -> list[float]:
        total = sum(self.eigenvalues)
        return [100.0 * e / total if total else float("nan") for e in self.eigenvalues[:2]]


#: Loadings closer than this are equal up to rounding.
TIE = 1e-9


def _sign(v: np.ndarray) -> np.ndarray:
    size = np.abs(v)
    i = int(np.argmax(size > size.max() - TIE))  # on ties the earlier measure
    return v if v[i] >= 0 else -v


def fit_pca(z: DataFrame, k: int = 2) -> PcaFit:
    """Fit from standardised station means (columns that are entirely NULL are left out)."""
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}")
            for i, a in enumerate(MEASURES) for b in MEASURES[i:]]
    row = z.agg(F.count(F.lit(1)).alias("_n"), *[F.count(m).alias(m) for m in MEASURES],
                *sums).first()
    used = tuple(m for m in MEASURES if row[m] > 0)
    n = row["_n"]
    p = len(used)
    c = np.zeros((p, p))
    for i, a in enumerate(used):
        for j in range(i, p):
            b = used[j]
            c[i, j] = c[j, i] = (row[f"{a}__{b}"] or 0.0) / max(n - 1, 1)
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = tuple(tuple(float(x) for x in _sign(vecs[:, i])) for i in range(min(k, p)))
    return PcaFit(used, tuple(float(v) for v in vals), comps)


def pca_scores(z: DataFrame, fit: PcaFit) -> DataFrame:
    """Projection of every station onto the fitted components (pc1, pc2)."""
    def proj(vec):
        e = F.lit(0.0)
        for m, w in zip(fit.measures, vec):
            e = e + F.col(m) * F.lit(w)
        return e
    pcs = [proj(v).alias(f"pc{i + 1}") for i, v in enumerate(fit.components)]
    while len(pcs) < 2:
        pcs.append(F.lit(None).cast("double").alias(f"pc{len(pcs) + 1}"))
    return z.select("station_id", "zone", *pcs)


def pca_loadings(spark: SparkSession, fit: PcaFit) -> DataFrame:
    """(measure, component, loading): unit eigenvector entries."""
    rows = [(m, i + 1, float(v[j])) for i, v in enumerate(fit.components)
            for j, m in enumerate(fit.measures)]
    return spark.createDataFrame(rows, "measure string, component int, loading double")


def pca_variance(spark: SparkSession, fit: PcaFit) -> DataFrame:
    """Share of variance of components 1 and 2 and the running total."""
    pct = fit.variance_pct()
    rows = [(i + 1, pct[i], float(sum(pct[: i + 1]))) for i in range(len(pct))]
    return spark.createDataFrame(rows, "component int, variance_pct double, cumulative_pct double")


def biplot_vectors(scores: DataFrame, loadings: DataFrame, stretch: float = 0.85) -> DataFrame:
    """Loadings in score space: loading x stretch x the largest absolute score."""
    s = scores.select(F.max(F.greatest(F.abs("pc1"), F.abs("pc2")))).scalar()
    wide = loadings.groupBy("measure").agg(
        F.max(F.when(F.col("component") == 1, F.col("loading"))).alias("_l1"),
        F.max(F.when(F.col("component") == 2, F.col("loading"))).alias("_l2"))
    return wide.select("measure", (F.col("_l1") * stretch * s).alias("x"),
                       (F.col("_l2") * stretch * s).alias("y"))


def top_loadings(loadings: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` measures by |loading| per component, ties to the earlier measure."""
    order = F.array_position(F.array(*[F.lit(m) for m in MEASURES]), F.col("measure"))
    w = Window.partitionBy("component").orderBy(F.round(F.abs("loading"), 9).desc(), order)
    return (loadings.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("component", F.col("rank").cast("int").alias("rank"), "measure", "loading"))


@dataclass
class PcaResult:
    means: DataFrame
    standardized: DataFrame
    fit: PcaFit
    scores: DataFrame
    loadings: DataFrame
    variance: DataFrame
    biplot: DataFrame
    top: DataFrame


def pca_analysis(readings: DataFrame) -> PcaResult:
    """Station means -> standardise -> two components, with all result tables."""
    return pca_analysis_from_means(cut_lineage(station_means(readings)))


def pca_analysis_from_means(means: DataFrame) -> PcaResult:
    """Components of given station means (one row per station), which are read several times."""
    spark = means.sparkSession
    z = standardize(means)
    fit = fit_pca(z)
    scores = pca_scores(z, fit)
    loadings = pca_loadings(spark, fit)
    return PcaResult(means, z, fit, scores, loadings, pca_variance(spark, fit),
                     biplot_vectors(scores, loadings), top_loadings(loadings))

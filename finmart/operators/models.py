"""Learned views of the mart: peer clusters of ratio profiles and a next-filing loss model.

Both train with Spark ML on the executors (k-means|| and distributed
logistic regression); features are assembled from mart columns with built-in
expressions, and no rows are collected. The feature table is checkpointed
once under the shared folder, so fitting, scaling and scoring read it instead
of recomputing the mart, and a lost executor never sends them back to the
source tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CLOSING_DATE, SIREN
from ..session import shared_dir
from .analysis import SECTOR, latest_filing_per_company

# Ratio profile of a filing: leverage, liquidity, margins, cash generation and cycle days.
PROFILE_FEATURES = [
    "taux_d_endettement",
    "autonomie_financiere",
    "ratio_de_liquidite",
    "marge_ebe",
    "caf_sur_ca",
    "capacite_de_remboursement",
    "poids_bfr_exploitation_sur_ca_jours",
    "rotation_des_stocks_jours",
    "credit_clients_jours",
    "credit_fournisseurs_jours",
]

# Inputs of the loss model: the profile plus the current result and risk indicators.
LOSS_FEATURES = PROFILE_FEATURES + ["resultat_net_sur_ca", "nb_alertes_dures", "current_loss"]


def signed_log(c: Column) -> Column:
    """sign(x) * ln(1 + |x|): keeps order and sign, tames heavy tails before scaling."""
    return F.signum(c) * F.log1p(F.abs(c))


def _features(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select("*", *[F.coalesce(signed_log(F.col(n).cast("double")), F.lit(0.0)).alias(f"_f_{n}") for n in names])


def peer_clusters(mart: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster each company's latest mart filing by its standardised ratio profile.

    Output: siren, closing date, sector, cluster id, distance to the cluster
    centre (in standardised units) and the cluster's size.
    """
    shared_dir(mart.sparkSession)
    latest = _features(latest_filing_per_company(mart), PROFILE_FEATURES).checkpoint()
    cols = [f"_f_{n}" for n in PROFILE_FEATURES]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=30),
        ]
    )
    model = pipeline.fit(latest)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(latest)
    centre = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])[F.col("cluster")]
    x = vector_to_array(F.col("_x"))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(x, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        )
    )
    out = scored.select(SIREN, CLOSING_DATE, SECTOR, F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))
    # k rows at most: a bounded broadcast.
    sizes = out.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return out.join(F.broadcast(sizes), "cluster").select(
        SIREN, CLOSING_DATE, SECTOR, "cluster", "distance", "cluster_size"
    )


def loss_training_rows(mart: DataFrame) -> DataFrame:
    """Mart rows with their label: whether the company's next mart filing shows a net loss.

    Rows without a next filing have a NULL label; they are the ones to score.
    """
    w = Window.partitionBy(SIREN).orderBy(CLOSING_DATE)
    labelled = mart.select(
        "*",
        (F.col("resultat_net") < 0).cast("double").alias("current_loss"),
        F.when(F.lead("resultat_net").over(w).isNull(), F.lit(None))
        .otherwise((F.lead("resultat_net").over(w) < 0).cast("double"))
        .alias("label"),
    )
    return _features(labelled, LOSS_FEATURES)


def fit_loss_model(train: DataFrame):
    """Fit scaling and logistic regression on labelled rows from `loss_training_rows`."""
    cols = [f"_f_{n}" for n in LOSS_FEATURES]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def next_filing_loss(mart: DataFrame) -> DataFrame:
    """Probability that each company's next filing shows a net loss, for its latest filing.

    Trains on every filing whose next filing is known and scores every
    company's latest mart filing.
    """
    shared_dir(mart.sparkSession)
    rows = loss_training_rows(mart).checkpoint()
    model = fit_loss_model(rows.where(F.col("label").isNotNull()))
    current = rows.where(F.col("label").isNull())
    scored = model.transform(current)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        SIREN,
        CLOSING_DATE,
        SECTOR,
        p.cast("double").alias("loss_probability"),
        (p >= 0.5).alias("predicted_loss"),
    )

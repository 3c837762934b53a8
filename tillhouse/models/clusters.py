"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_day

_RFM_COLUMNS = ("days_idle", "order_rows", "total_spend")
_SEED = 7


def buying_habits(orders: DataFrame) -> DataFrame:
    """Compute days since last order, order row count and spend per customer from dated orders."""
    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    last_day = truncate_to_day(F.max("order_date"))
    as_of_date = valid_orders.agg(last_day).scalar()
    return (
        valid_orders.groupBy("customer_id")
        .agg(
            last_day.alias("last_day"),
            F.count("*").alias("order_rows"),
            total("total_amount").alias("total_spend"),
        )
        .withColumn("days_idle", F.datediff(as_of_date, "last_day"))
        .select("customer_id", *_RFM_COLUMNS)
    )


def train_clusters(rfm_features: DataFrame, count: int = 5) -> PipelineModel:
    """Fit a scaling and k-means pipeline. Clusters are numbered from 1 by ascending spend.

    Features are log-transformed so that a few very large accounts do not form their own clusters.
    """
    log_exprs = {f"log_{name}": f"log1p(greatest({name}, 0))" for name in _RFM_COLUMNS}
    feature_array = F.array(*map(F.expr, log_exprs.values()))
    if not rfm_features.agg(F.min(feature_array) != F.max(feature_array)).first()[0]:
        # K-means needs at least two distinct points, so fall back to a single cluster.
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 1 AS cluster_no FROM __THIS__")]
        )

    select_list = ", ".join(f"{expr} AS {name}" for name, expr in log_exprs.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(log_exprs), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=count, seed=_SEED, maxIter=100, tol=0.01),
    ]
    fitted_stages = Pipeline(stages=stages).fit(rfm_features).stages
    centroid_spends = [centroid[-1] for centroid in fitted_stages[-1].clusterCenters()]
    ids_by_spend = ", ".join(
        map(str, sorted(range(len(centroid_spends)), key=centroid_spends.__getitem__))
    )
    rank_expr = f"int(array_position(array({ids_by_spend}), prediction))"
    relabel_stage = SQLTransformer(
        statement=f"SELECT *, {rank_expr} AS cluster_no FROM __THIS__"
    )
    return PipelineModel([*fitted_stages, relabel_stage])


def assign_clusters(model: PipelineModel, rfm_features: DataFrame) -> DataFrame:
    """Add the nearest centroid's ``cluster_no``, including for customers not seen in training."""
    return model.transform(rfm_features).select(*rfm_features.columns, "cluster_no")

"""Cluster stations by daily occupancy profile, such as residential versus office patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.session import materialize

HOURS = range(24)


def daily_profiles(fact: DataFrame) -> DataFrame:
    """Compute each station's `avg_occupancy_rate` and its `profile` of 24 hourly means.

    Hours with no readings are imputed with the station's overall mean.
    """
    hourly = fact.groupBy("station_id", "hour").agg(
        F.sum("occupancy_rate").alias("total"), F.count("*").alias("readings")
    )
    overall_mean = "sum(total) / sum(readings)"
    hourly_means = (
        f"nvl(max(IF(hour = {hour}, total / readings, NULL)), {overall_mean})"
        for hour in HOURS
    )
    return hourly.groupBy("station_id").agg(
        F.expr(overall_mean).alias("avg_occupancy_rate"),
        F.array(*map(F.expr, hourly_means)).alias("profile"),
    )


def profile_clusters(
    fact: DataFrame, clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each station a `cluster_id` and compute its profile's `distance` to the centroid.

    K-means finds only a local optimum, so the lowest-cost model of `num_runs` seeded runs is used.
    """
    profiles = materialize(daily_profiles(fact)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", F.lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=clusters, predictionCol="cluster_id", maxIter=50, solver="row"
        )
        models = [kmeans.fit(profiles, {kmeans.seed: seed}) for seed in range(num_runs)]
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)

    centroid = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in HOURS))
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of stations.
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "station_id", "avg_occupancy_rate", "cluster_id", distance.alias("distance")
    )

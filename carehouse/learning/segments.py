"""Patient segmentation by k-means clustering on hospital usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop

from carehouse.functions.measures import sum_or_zero
from carehouse.model.operational import PATIENT_KEY
from carehouse.operators.rows import drop_nulls, union_all
from carehouse.plans.parallel import parallel_map
from carehouse.sources.folders import checkpoint, materialize

# Patients are binned into grid cells this many standard deviations wide before clustering.
GRID_CELL_WIDTH = 0.1

# K-means can converge to a poor local optimum, so keep the best of several random restarts.
NUM_KMEANS_RUNS = 3

# Independent DuckDB SQL implementation of `patient_usage`, used as a reference in tests.
PATIENT_USAGE_SQL = """
    SELECT patientfullname, patientbirthdate, count(*) AS appointment_count,
        count(*) FILTER (status = 'No-show') / count(*) AS no_show_share,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM billing b
            WHERE b.patientfullname = a.patientfullname AND b.patientbirthdate = a.patientbirthdate
                AND amount > 0) AS billed
    FROM appointments a
    WHERE patientfullname IS NOT NULL AND patientbirthdate IS NOT NULL
    GROUP BY patientfullname, patientbirthdate
"""


def patient_usage(appointments: DataFrame, billing: DataFrame) -> DataFrame:
    """Return each patient's appointment count, no-show share and sum of positive bill amounts.

    Patients without appointments are excluded.
    """
    events = union_all(
        [
            appointments.selectExpr(
                *PATIENT_KEY, "int(status <=> 'No-show') AS missed"
            ),
            billing.filter("amount > 0").select(*PATIENT_KEY, "amount"),
        ]
    )
    return (
        drop_nulls(events, PATIENT_KEY)
        .groupBy(*PATIENT_KEY)
        .agg(
            count("missed").alias("appointment_count"),
            avg("missed").alias("no_show_share"),
            sum_or_zero("amount").alias("billed"),
        )
        .filter("appointment_count > 0")
    )


def segment_patients(
    appointments: DataFrame, billing: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return `patient_usage` with a k-means `segment`, numbered by ascending visit frequency."""
    usage = materialize(patient_usage(appointments, billing))
    features = [log1p("appointment_count"), col("no_show_share"), log1p("billed")]
    stddevs = usage.agg(*map(stddev_pop, features)).first()
    scaled_features = [
        feature / (stddev or 1) for feature, stddev in zip(features, stddevs)
    ]
    cell = array(
        *(
            F.round(feature / GRID_CELL_WIDTH) * GRID_CELL_WIDTH
            for feature in scaled_features
        )
    )
    cells = checkpoint(
        usage.groupBy(cell.alias("cell"))
        .count()
        .withColumn("features", array_to_vector("cell"))
    )
    num_segments = min(num_segments, cells.count())
    if num_segments < 2:
        return usage.withColumn("segment", lit(0))

    estimators = [
        KMeans(k=num_segments, weightCol="count", seed=seed, tol=GRID_CELL_WIDTH / 10)
        for seed in range(NUM_KMEANS_RUNS)
    ]
    models = parallel_map(
        usage.sparkSession, lambda estimator: estimator.fit(cells), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_to_segment = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    predictions = best_model.transform(
        usage.withColumn("features", array_to_vector(array(*scaled_features)))
    )
    return predictions.select(
        *usage.columns, cluster_to_segment[col("prediction")].alias("segment")
    )

"""User segmentation jobs based on min-max scaled user profiles."""

from functools import partial
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.ml.centroids import KMeans, Ward, fit_kmeans
from reelwise.ml.encoders import RangeScaler
from reelwise.ml.mixture import GaussianMixture
from reelwise.ml.projections import LandmarkScaling, PrincipalComponents
from reelwise.operators.frequencies import with_share
from reelwise.operators.relational import union_all
from reelwise.operators.silhouette import TOLERANCE, mean_silhouettes
from reelwise.plans.segments import build_centres_table, read_scaled_profiles
from reelwise.plans.users import PROFILE_FEATURES, read_profiles
from reelwise.runtime import (
    run_concurrently,
    resolve_output_folder,
    create_literal_df,
    materialize,
)
from reelwise.sources.csv_files import write_reports
from reelwise.sources.models import load_model, save_model
from reelwise.sources.tables import write_table, write_tables

METHOD_COLUMNS = {
    "ward": "ward_cluster",
    "kmeans": "kmeans_cluster",
    "mixture": "mixture_cluster",
}
# A loose convergence tolerance is enough: the final centroid updates barely affect inertia.
ELBOW_TOLERANCE = 0.005


def segment_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    k: int = 3,
    refit: bool = True,
    silhouette_tolerance: float = TOLERANCE,
) -> DataFrame:
    """Build user profiles from raw ratings and cluster them with Ward linkage, k-means and a Gaussian mixture.

    The scaler and the three models are saved as `user_segmentation` in `model_dir`, which defaults to the
    output directory. If `refit` is False, they are loaded from there instead. Writes `segmented_users`, the
    k-means centroids as `kmeans_centres`, and reports of cluster sizes and silhouette scores.

    Silhouette scores are computed over all users in linear time and reported with a guaranteed error bound of at most
    `silhouette_tolerance`. A tolerance of 0 computes all pairwise distances.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    profiles = materialize(read_profiles(spark, input_dir))
    if refit:
        model = _fit_segmentation(profiles, k)
        save_model(model.stages, model_dir or output_dir, "user_segmentation")
    else:
        model = load_model(spark, model_dir or output_dir, "user_segmentation")
    labelled = materialize(
        model.transform(profiles).select(
            *profiles.columns, *METHOD_COLUMNS.values(), "features"
        )
    )

    def compute_silhouettes(method: str) -> DataFrame:
        assignments = labelled.withColumnRenamed(METHOD_COLUMNS[method], "cluster")
        silhouettes = mean_silhouettes(
            assignments, "user_id", "cluster", silhouette_tolerance
        )
        return silhouettes.select(F.lit(method).alias("method"), "*")

    cluster_stats = union_all(
        run_concurrently(
            spark, *(partial(compute_silhouettes, method) for method in METHOD_COLUMNS)
        )
    ).coalesce(1)
    method_stats = cluster_stats.groupBy("method").agg(
        F.max("overall").alias("silhouette"),
        F.max("overall_error_bound").alias("error_bound"),
        F.sum("n").alias("n_users"),
    )
    cluster_sizes = with_share(
        cluster_stats.drop("overall", "overall_error_bound"), ["method"]
    )
    write_reports(
        output_dir, cluster_sizes=cluster_sizes, method_silhouettes=method_stats
    )
    scaler, _, kmeans, _ = model.stages
    users, _ = write_tables(
        output_dir,
        segmented_users=labelled.drop("features"),
        kmeans_centres=build_centres_table(spark, scaler, kmeans),
    )
    return users


def user_kmeans(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Cluster users with k-means, assigning labels with the saved and reloaded `user_kmeans` model.

    Also writes the unscaled centroids to `kmeans_centres`, which can be used as `segment_centres`.
    """
    folder = resolve_output_folder(spark, output_dir)
    profiles, scaler = read_scaled_profiles(spark, input_dir)
    kmeans = KMeans(k=k).fit(profiles)
    save_model([scaler, kmeans], folder, "user_kmeans")
    write_table(build_centres_table(spark, scaler, kmeans), folder, "kmeans_centres")
    return (
        load_model(spark, folder, "user_kmeans")
        .transform(profiles)
        .select("user_id", "cluster", "distance")
    )


def elbow_curve(
    spark: SparkSession, input_dir: str, fewest: int = 2, most: int = 9
) -> DataFrame:
    """Compute k-means inertia for a range of cluster counts, to help choose the number of segments."""
    profiles, _ = read_scaled_profiles(spark, input_dir)
    k_values = range(fewest, most + 1)
    n_users = profiles.count()
    fits_by_k = fit_kmeans(profiles, k_values, ELBOW_TOLERANCE)
    # Take the running minimum: any solution is also valid for a larger k, with the extra centroids unused.
    inertias = accumulate((fits_by_k[k].inertia for k in k_values), min)
    rows = [(k, n_users, inertia) for k, inertia in zip(k_values, inertias)]
    return create_literal_df(spark, rows, "k int, n_users bigint, inertia double")


def user_ward_clusters(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    """Cluster users with Ward linkage over micro-clusters."""
    profiles, _ = read_scaled_profiles(spark, input_dir)
    return Ward(k=k).fit(profiles).transform(profiles).select("user_id", "cluster")


def user_gaussian_mixture(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Compute each user's Gaussian mixture membership probabilities with the saved and reloaded `user_mixture` model."""
    folder = resolve_output_folder(spark, output_dir)
    profiles, scaler = read_scaled_profiles(spark, input_dir)
    save_model([scaler, GaussianMixture(k=k).fit(profiles)], folder, "user_mixture")
    labelled = load_model(spark, folder, "user_mixture").transform(profiles)
    return labelled.select(
        "user_id", "cluster", *_array_to_columns("memberships", "p", range(k))
    )


def user_pca(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project user profiles onto the first three principal components."""
    profiles, _ = read_scaled_profiles(spark, input_dir)
    projected = PrincipalComponents(k=3).fit(profiles).transform(profiles)
    return projected.select(
        "user_id", *_array_to_columns("coordinates", "c", range(1, 4))
    )


def user_mds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embed all users in three dimensions with landmark MDS, approximately preserving distances between profiles."""
    profiles, _ = read_scaled_profiles(spark, input_dir)
    embedded = LandmarkScaling(k=3).fit(profiles).transform(profiles)
    return embedded.select(
        "user_id", *_array_to_columns("coordinates", "v", range(1, 4))
    )


def _fit_segmentation(profiles: DataFrame, k: int) -> PipelineModel:
    scaler = RangeScaler(input_cols=PROFILE_FEATURES).fit(profiles)
    scaled = scaler.transform(profiles)
    ward, kmeans = run_concurrently(
        profiles.sparkSession,
        lambda: Ward(k=k, output_col=METHOD_COLUMNS["ward"]).fit(scaled),
        lambda: KMeans(k=k, output_col=METHOD_COLUMNS["kmeans"]).fit(scaled),
    )
    mixture = GaussianMixture(
        k=k, start=kmeans.settings.centres, output_col=METHOD_COLUMNS["mixture"]
    ).fit(scaled)
    return PipelineModel([scaler, ward, kmeans, mixture])


def _array_to_columns(array_col: str, prefix: str, suffixes: range) -> list[Column]:
    return [
        F.col(array_col)[index].alias(f"{prefix}{suffix}")
        for index, suffix in enumerate(suffixes)
    ]

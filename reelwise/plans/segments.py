"""Scale user profiles, and assign existing and new users to saved segments."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.ml.centroids import CentroidModel
from reelwise.ml.encoders import RangeScaler, RangeScalerModel
from reelwise.operators import summaries
from reelwise.operators.frequencies import count_rows
from reelwise.operators.relational import nans_to_nulls
from reelwise.plans.users import PROFILE_FEATURES, read_profiles
from reelwise.runtime import collect_at_most, create_literal_df, materialize
from reelwise.sources.schemas import TABLE_SCHEMAS, to_ddl
from reelwise.sources.tables import read_table

MAX_SEGMENTS = 1_000


def scale_profiles(profiles: DataFrame) -> tuple[DataFrame, RangeScalerModel]:
    """Materialize the profiles for reuse and add min-max scaled `features`. Also return the fitted scaler."""
    profiles = materialize(profiles)
    scaler = RangeScaler(input_cols=PROFILE_FEATURES).fit(profiles)
    return scaler.transform(profiles), scaler


def read_scaled_profiles(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, RangeScalerModel]:
    """Build user profiles from the ratings in `folder` and apply `scale_profiles`."""
    return scale_profiles(read_profiles(spark, folder))


def read_segmentation(
    spark: SparkSession, folder: str, profiles: DataFrame | None = None
) -> tuple[DataFrame, PipelineModel]:
    """Return the profiles with `features`, `segment_id` and `distance`, along with the segmentation model.

    `profiles` defaults to the users in `folder`. The `segment_centres` table is stored unscaled, so the
    scaler fitted on the profiles is applied to it as well.
    """
    centres = sorted(
        collect_at_most(
            read_table(spark, folder, "segment_centres"),
            MAX_SEGMENTS,
            "segment centres",
        )
    )
    if not centres:
        raise ValueError("The table segment_centres is empty.")
    profiles, scaler = scale_profiles(
        read_profiles(spark, folder) if profiles is None else profiles
    )
    centroid_model = CentroidModel(
        centres=[
            scaler.scale([centre[name] for name in PROFILE_FEATURES])
            for centre in centres
        ],
        labels=[centre.segment_id for centre in centres],
        label_type="bigint",
        output_col="segment_id",
    )
    return centroid_model.transform(profiles), PipelineModel([scaler, centroid_model])


def assign_segments(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each request's nearest segment and distance. Both are null if any feature is missing."""
    return model.transform(nans_to_nulls(requests)).select(
        "request_id", "segment_id", "distance"
    )


def describe_segments(users: DataFrame, sum_cols: Mapping[str, str]) -> DataFrame:
    """Return each segment's size and summary statistics for the profile features and the indicator `sum_cols`."""
    distribution = summaries.cumulative_distribution(
        users, [*PROFILE_FEATURES, *sum_cols.values()], ["segment_id"]
    )
    return (
        summaries.describe(distribution, ["segment_id"])
        .replace(
            {name: f"{indicator}_sum" for indicator, name in sum_cols.items()},
            subset="variable",
        )
        .withColumns(
            {
                "n_users": F.col("n"),
                "user_share": F.col("n") / count_rows(users).scalar(),
            }
        )
        .select(
            "segment_id",
            "variable",
            "n_users",
            "user_share",
            "mean",
            "std",
            "min",
            *summaries.QUARTILES,
            "max",
        )
    )


def build_centres_table(
    spark: SparkSession, scaler: RangeScalerModel, centroid_model: CentroidModel
) -> DataFrame:
    """Return the fitted centroids, unscaled, in the `segment_centres` schema for use by downstream jobs."""
    settings = centroid_model.settings
    rows = [
        (label, *scaler.unscale(centre))
        for label, centre in zip(settings.labels, settings.centres)
    ]
    return create_literal_df(spark, rows, to_ddl(TABLE_SCHEMAS["segment_centres"]))

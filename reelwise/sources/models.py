"""Save and load versioned pipeline models by name. `PipelineModel.load` can also read a version's folder."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.pipeline import PipelineModelWriter, PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import SparkSession

from reelwise.runtime import run_concurrently
from reelwise.sources.folders import (
    get_current_version,
    write_success_marker,
    next_version_path,
)


def save_model(stages: Sequence[Transformer], folder: str, name: str) -> None:
    """Save fitted stages as a new version of the pipeline `name`."""
    writer = _ConcurrentPipelineWriter(PipelineModel(list(stages)))
    writer.save(next_version_path(writer.sparkSession, _model_path(folder, name)))


def has_model(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the model has a committed version, ignoring partial writes from interrupted jobs."""
    return get_current_version(spark, _model_path(folder, name)) is not None


def load_model(spark: SparkSession, folder: str, name: str) -> PipelineModel:
    """Load the latest committed version of a pipeline saved by `save_model`."""
    path = get_current_version(spark, _model_path(folder, name))
    if path is None:
        raise FileNotFoundError(
            f"There is no finished model at {_model_path(folder, name)}."
        )
    uids = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"]
    loaders = (
        partial(DefaultParamsReader.loadParamsInstance, subdir, spark)
        for subdir in _stage_paths(path, uids)
    )
    return PipelineModel(run_concurrently(spark, *loaders))


class _ConcurrentPipelineWriter(PipelineModelWriter):
    """Write Spark's standard pipeline format, running each stage's small save job concurrently."""

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        stages = self.instance.stages
        uids = [stage.uid for stage in stages]
        param_map = {"stageUids": uids, "language": "Python"}
        run_concurrently(
            spark,
            partial(
                DefaultParamsWriter.saveMetadata,
                self.instance,
                path,
                spark,
                paramMap=param_map,
            ),
            *(
                partial(stage.save, subdir)
                for stage, subdir in zip(stages, _stage_paths(path, uids))
            ),
        )
        write_success_marker(spark, path)


def _model_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.model"


def _stage_paths(path: str, uids: Sequence[str]) -> list[str]:
    return [
        PipelineSharedReadWrite.getStagePath(uid, idx, len(uids), f"{path}/stages")
        for idx, uid in enumerate(uids)
    ]

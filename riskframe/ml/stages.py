"""Persistence for this package's pipeline stages."""

from __future__ import annotations

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)


class PersistableStage(MLReadable, MLWritable):
    """A stage that can be saved on its own or as part of a ``PipelineModel``.

    NumPy arrays in its state are stored as a Parquet table and everything else as JSON.
    """

    def state(self) -> dict[str, Any]:
        raise NotImplementedError

    @classmethod
    def from_state(cls, **state: Any):
        return cls(**state)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: PersistableStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        state = self.stage.state()
        arrays = {
            name: state.pop(name)
            for name, value in list(state.items())
            if isinstance(value, np.ndarray)
        }
        if arrays:
            table = pa.table({name: [array.ravel()] for name, array in arrays.items()})
            self.sparkSession.createDataFrame(table).write.parquet(f"{path}/data")
        extra_metadata = {
            "state": state,
            "shapes": {name: array.shape for name, array in arrays.items()},
        }
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, extra_metadata
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[PersistableStage]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> PersistableStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        state = metadata["state"]
        if metadata["shapes"]:
            table = self.sparkSession.read.parquet(f"{path}/data").toArrow()
            for name, shape in metadata["shapes"].items():
                state[name] = table[name][0].values.to_numpy().reshape(shape)
        return self.stage_class.from_state(**state)

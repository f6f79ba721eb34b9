"""Inference with a pretrained neural network in ONNX format. Requires `onnxruntime` on the executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from foldsmith.batches import apply_matrix_udf
from foldsmith.functions.scalar import ColumnOrName
from foldsmith.operators.images import CHANNELS, WHITE
from foldsmith.sources import storage

INFERENCE_BATCH_SIZE = 64


@dataclass(frozen=True)
class SavedNetwork:
    """An ONNX model whose input is a batch of `side` x `side` x 3 floats in [0, 1].

    Python workers cache broadcast values between tasks, so each creates its inference session only once.
    """

    state: Broadcast
    side: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, image_size: int) -> SavedNetwork:
        return cls(
            spark.sparkContext.broadcast({"file": storage.read_bytes(spark, path)}),
            image_size,
        )

    def outputs(self, pixels: ColumnOrName) -> Column:
        """Return the network's first output for each square image."""
        state, image_size = self.state, self.side

        def run_inference(pixel_values: np.ndarray) -> np.ndarray:
            session = _get_inference_session(state.value)
            images = (pixel_values / np.float32(WHITE)).reshape(
                -1, image_size, image_size, CHANNELS
            )
            batches = np.split(
                images, range(INFERENCE_BATCH_SIZE, len(images), INFERENCE_BATCH_SIZE)
            )
            return np.concatenate(
                [
                    session.run(None, {session.get_inputs()[0].name: batch})[0]
                    for batch in batches
                ]
            )

        return apply_matrix_udf(run_inference, pixels)


def _get_inference_session(state: dict) -> object:
    import onnxruntime

    if "session" not in state:
        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs a task on every core.
        options.intra_op_num_threads = 1
        state["session"] = onnxruntime.InferenceSession(
            state["file"], options, ["CPUExecutionProvider"]
        )
    return state["session"]

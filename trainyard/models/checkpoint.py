"""Save and load the latest state of a training run as a single checkpoint file."""

from __future__ import annotations

import io
import json
import logging
import zipfile
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from trainyard.models.network import Network
from trainyard.models.sharded_sgd import Progress, TrainingState
from trainyard.sources import files

CHECKPOINT_FILE = "checkpoint.npz"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Checkpoint:
    """Weights, optimizer accumulators and progress, with the ``settings`` needed to resume training."""

    state: TrainingState
    settings: dict[str, Any]

    def save(self, spark: SparkSession, checkpoint_dir: str) -> None:
        """Write the checkpoint in full, then atomically replace the previous one."""
        network = self.state.network
        header = {
            "progress": asdict(self.state.progress),
            "slot_count": network.slot_count,
            "layer_sizes": list(network.layer_sizes),
            "settings": self.settings,
        }
        buffer = io.BytesIO()
        arrays = {"weights": network.weights, "squares": self.state.squares}
        np.savez(buffer, header=json.dumps(header), **arrays)
        files.write_bytes_atomic(
            spark, f"{checkpoint_dir}/{CHECKPOINT_FILE}", buffer.getvalue()
        )

    @classmethod
    def load(cls, spark: SparkSession, checkpoint_dir: str) -> Checkpoint | None:
        """Load the checkpoint, or return None if it is missing or incomplete."""
        path = f"{checkpoint_dir}/{CHECKPOINT_FILE}"
        if not files.exists(spark, path):
            return None
        buffer = io.BytesIO(files.read_bytes(spark, path))
        try:
            arrays = dict(np.load(buffer))
        except (zipfile.BadZipFile, EOFError, ValueError):
            _log.warning("ignoring the incomplete checkpoint %s", path)
            return None
        header = json.loads(arrays["header"].item())
        network = Network(
            header["slot_count"], header["layer_sizes"], arrays["weights"]
        )
        state = TrainingState(
            network, arrays["squares"], Progress(**header["progress"])
        )
        return cls(state, header["settings"])

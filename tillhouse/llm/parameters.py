"""Saves and loads fitted model parameters on shared storage for reuse across runs."""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tillhouse.sources.location import Location

_PARAMETERS_FILE = "parameters.npz"


def save_parameters(spark: SparkSession, folder: str, **arrays: ArrayLike) -> None:
    """Write named arrays atomically. Fails if the folder already contains a model."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    Location(spark, folder).add_file(_PARAMETERS_FILE, buffer.getvalue())


def load_parameters(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Load arrays from :func:`save_parameters`. Pickle is disabled to prevent code execution."""
    file = Location(spark, folder) / _PARAMETERS_FILE
    if not file.exists():
        raise FileNotFoundError(f"{folder} holds no finished model")
    with np.load(io.BytesIO(file.read_bytes()), allow_pickle=False) as arrays:
        return dict(arrays)

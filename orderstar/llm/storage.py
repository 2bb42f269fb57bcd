"""Arrays in the folder that the whole cluster shares."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from orderstar.session import fresh_folder


def array_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder for arrays that tasks save."""
    path = fresh_folder(spark, name)
    path = path if ":" in path else f"file://{os.path.abspath(path)}"
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place)
    return path


def save_array(path: str, array: np.ndarray) -> None:
    """Write an array from a task. A repeated task replaces the file as a whole."""
    store, place = fs.FileSystem.from_uri(path)
    draft = f"{place}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        np.save(out, array)
    store.move(draft, place)


def map_array(path: str) -> np.ndarray:
    """Map a saved array into memory: from the shared folder where that is mounted, else from a private copy."""
    store, place = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(place, mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, store.open_input_stream(place) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")  # the mapping outlives the file's name

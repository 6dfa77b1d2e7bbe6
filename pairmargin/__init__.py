"""Second-order maximum-margin classification for large datasets on Spark."""

import sys

from pyspark import cloudpickle

from pairmargin.errors import (
    InputError,
    JobError,
    ModelError,
    SettingsError,
    StateError,
    TrainingError,
)
from pairmargin.model import Classifier, Model, Scaler
from pairmargin.training.settings import TrainingSettings

__all__ = [
    "Classifier",
    "InputError",
    "JobError",
    "Model",
    "ModelError",
    "Scaler",
    "SettingsError",
    "StateError",
    "TrainingError",
    "TrainingSettings",
]

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

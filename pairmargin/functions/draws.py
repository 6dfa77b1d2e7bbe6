"""Random draws computed from a seed and a row's key.

Unlike ``rand`` and ``randomSplit`` they do not depend on partitioning or row order, so a rerun,
a retried task and a cluster of another size all draw the same values.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    expr,
    lit,
    log,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from pairmargin.errors import SettingsError
from pairmargin.functions.sql_text import double, quote_identifier

DEFAULT_SEED = 42
TRAIN_SHARE = 0.7

_UNIFORM_BITS = 52


def _hash_key(key: Column, seed: int, purpose: str) -> Column:
    """The hex MD5 of ``<seed>:<key>:<purpose>``, which any other system can compute too."""
    return md5(concat_ws(":", lit(str(seed)), key.cast("string"), lit(purpose)))


def is_training(
    key: Column, share: float = TRAIN_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    """Whether a key falls on the training side of a split. Rows with one key stay together."""
    if not 0 <= share <= 1:
        raise SettingsError(f"the training share must be between 0 and 1, not {share}")
    if share == 1:
        return lit(True)
    return _hash_key(key, seed, "split") < f"{int(share * 2**32):08x}"


def assign_fold(key: Column, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """A key's cross-validation fold, from 0."""
    number = conv(substring(_hash_key(key, seed, "fold"), 1, 8), 16, 10).cast("bigint")
    return (number % folds).cast("int")


def uniform(seed: int, *keys: Column) -> Column:
    """A draw strictly between 0 and 1."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _UNIFORM_BITS)
    return (bits + 0.5) / 2.0**_UNIFORM_BITS


def beta_from_uniform(draw: str, b: float) -> Column:
    """Turn the uniform column ``draw`` into a Beta(1, b) draw."""
    return 1 - F.pow(col(draw), 1 / b)


def exponential_from_uniform(draw: str, scale: float) -> Column:
    """Turn the uniform column ``draw`` into a Gamma draw of shape 1."""
    return -scale * log(col(draw))


def poisson_from_uniform(draw: str, mean: float) -> Column:
    """Turn the uniform column ``draw`` into a Poisson count. Meant for small means."""
    branches, cumulative = [], 0.0
    for count in itertools.count():
        mass = math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        if count > mean and mass < 2.0**-_UNIFORM_BITS:
            break
        cumulative += mass
        branches.append(
            f"WHEN {quote_identifier(draw)} < {double(cumulative)} THEN {double(count)}"
        )
    return expr(f"CASE {' '.join(branches)} ELSE {double(count)} END")

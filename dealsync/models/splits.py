"""Deterministic train/test splits."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def assign_split(key_column: str, holdout_interval: int) -> Column:
    """Assign a split, holding out labelled rows whose key is a multiple of ``holdout_interval``."""
    return (
        when(isnull("label"), UNLABELLED)
        .when(col(key_column) % holdout_interval == 0, TEST)
        .otherwise(TRAIN)
    )

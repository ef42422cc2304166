"""Repeatable, seeded assignment of labelled comments to halves and folds.

Each assignment is a function of the comment id alone: an MD5 of the id
salted with the purpose and the seed. Rows of one id share a half and a fold,
no shuffle or sort is needed, and the result does not depend on row order,
partitioning or the other columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_bucket(id_col: Column | str, salt: str, seed: int, buckets: int) -> Column:
    """Bucket 0..buckets-1 from the first 32 bits of md5('<salt>:<seed>:<id>')."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), c))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(value, F.lit(buckets)).cast("int")


def train_test_half(id_col: Column | str = "input_id", seed: int = 42) -> Column:
    """'train' or 'test', about half each."""
    return F.when(id_bucket(id_col, "split", seed, 2) == 0, F.lit("train")).otherwise(F.lit("test"))


def fold_of(id_col: Column | str = "input_id", seed: int = 42, num_folds: int = 5) -> Column:
    """Cross-validation fold 0..num_folds-1, salted apart from the split."""
    return id_bucket(id_col, "fold", seed, num_folds)


def id_sample(id_col: Column | str = "id", seed: int = 42, fraction: float = 0.1) -> Column:
    """True for about ``fraction`` of ids, independently per id, from a seeded hash."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"sample:{seed}:"), c))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return value < F.lit(int(fraction * (1 << 32)))

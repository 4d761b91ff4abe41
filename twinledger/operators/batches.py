"""Split a backlog into batches to be applied sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def split_into_batches(
    df: DataFrame, sequence_col: str, num_batches: int
) -> list[DataFrame]:
    """Split all rows into equal-width ranges of a non-null sequence column, in ascending order."""
    if num_batches < 1:
        raise ValueError(f"at least one batch is needed, not {num_batches}")
    min_seq, max_seq = df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_seq is None:
        return [df]
    width = (max_seq - min_seq) // num_batches + 1
    return [
        df.filter(col(sequence_col).between(start, min(start + width - 1, max_seq)))
        for start in range(min_seq, max_seq + 1, width)
    ]

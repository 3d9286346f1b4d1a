"""Cutting lineage with reliable checkpoints in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablesight.session import work_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and continue from the stored copy.

    Used where a result must be read more than once and must be identical each
    time (for example a range partitioning whose bounds come from sampling):
    the checkpoint is written once, survives the loss of executors, and later
    reads never recompute it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)

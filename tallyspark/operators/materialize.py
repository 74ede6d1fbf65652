"""Materialise a DataFrame that several later branches read.

Spark recomputes a DataFrame for every branch of a plan that reads it.
When the input is expensive (shuffles, windows) and is read more than once
-- measured for a size check, then used; summarised, then joined back --
it is checkpointed once to the session's shared checkpoint folder.  The
checkpoint also cuts lineage, so a lost executor recomputes from the files,
not from the start of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import checkpoint_root, has_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back from there.

    Without a configured shared folder ``df`` is returned as it is: every
    branch then recomputes it, which is slower but gives the same result.
    """
    if not has_checkpoint_dir(df.sparkSession):
        return df
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

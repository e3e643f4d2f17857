"""Replacing a Parquet table so that a failed write leaves the earlier table readable."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sluice.sinks.versions import in_new_version
from sluice.sources.files import delete_own, list_paths, path_exists, rename

log = logging.getLogger(__name__)


def replace_parquet(df: DataFrame, path: str, *, observe_rows: bool = True) -> int | None:
    """Write ``df`` as an unpartitioned Parquet table at ``path``, replacing what was there.

    The rows go to a fresh staging folder next to ``path`` first; only when that write has
    committed is the earlier table moved aside (kept as ``<path>.__replaced-<stamp>``, never
    deleted here) and the staging folder renamed into place. A failure while writing leaves the
    earlier table untouched, and one while renaming moves it back; if the process ended between the
    two renames, the next call does. Within a version that is still being written (see
    ``sluice.sinks.versions``) there is nothing to protect, so the rows go to ``path`` at once. Returns the
    number of rows written, counted during the write.
    """
    spark = df.sparkSession
    aside = list_paths(spark, f"{path.rstrip('/')}.__replaced-*")
    if aside and not path_exists(spark, path):
        rename(spark, aside[-1], path)  # stamps sort by time
    stamp = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    in_place = in_new_version(path) and not path_exists(spark, path)
    staging = path if in_place else f"{path.rstrip('/')}.__staging-{stamp}"
    observation = Observation(f"rows_{uuid.uuid4().hex[:8]}") if observe_rows else None
    out = df.observe(observation, F.count(F.lit(1)).alias("rows")) if observation else df
    try:
        out.write.mode("errorifexists").parquet(staging)
    except Exception:
        if path_exists(spark, staging):
            delete_own(spark, staging)
        raise
    replaced = f"{path.rstrip('/')}.__replaced-{stamp}"
    if not in_place:
        if path_exists(spark, path):
            rename(spark, path, replaced)
        try:
            rename(spark, staging, path)
        except Exception:
            if path_exists(spark, replaced):
                rename(spark, replaced, path)
            raise
    rows = int(observation.get["rows"]) if observation else None
    log.info("wrote %s rows to %s", rows, path)
    return rows

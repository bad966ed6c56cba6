"""A history table as a read-only base plus the batches loaded over it.

The base is an existing history, stored in any layout. Each load of a batch
adds a snapshot to that batch's folder (`batch_id=B/snapshot-N`). Reading the
table takes every loaded batch from its newest snapshot and every other batch
from the base (a base row belongs to the batch of its stamp, unstamped rows to
`unstamped`). A load therefore costs the size of its batch, never a rewrite of
the history; a reloaded batch appears once, and not at all if its reload was empty.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BATCH_ID, STAMP_TS
from .ingest import SOURCE_FILE, batch_folder, batch_id_of_stamp, conform_to_source
from .snapshots import names_in, newest_snapshot
from .store import read_parts, union_widened


def with_batch(base: DataFrame, source: str) -> DataFrame:
    """The history's columns plus `batch_id`: the stored one, else the batch of the stamp."""
    batch = F.col(BATCH_ID) if BATCH_ID in base.columns else batch_id_of_stamp(F.col(STAMP_TS), base.sparkSession)
    return conform_to_source(base.withColumn(BATCH_ID, batch), source)


def loaded_batches(spark: SparkSession, overlay_path: str) -> dict[str, str]:
    """The newest snapshot of each loaded batch: one entry per extraction run."""
    prefix = batch_folder("", "").lstrip("/")
    ids = [n.removeprefix(prefix) for n in names_in(spark, overlay_path) if n.startswith(prefix)]
    newest = {b: newest_snapshot(spark, batch_folder(overlay_path, b)) for b in ids}
    return {b: path for b, path in newest.items() if path}


def layered_history(spark: SparkSession, base: DataFrame, overlay_path: str, source: str, merged: Collection[str] = ()) -> DataFrame:
    """The history as base rows of batches that were not loaded, plus the loaded batches.

    `merged` names snapshots of batches whose rows the base has taken in.
    """
    base = with_batch(base, source)
    loaded = {batch: path for batch, path in loaded_batches(spark, overlay_path).items() if path not in merged}
    if not loaded:
        return base
    overlay = read_parts(spark, list(loaded.values()), overlay_path)
    kept = base.where(F.coalesce(~F.col(BATCH_ID).isin(*loaded), F.lit(True)))
    return union_widened(kept, conform_to_source(overlay.drop(SOURCE_FILE), source))

"""Rows per version of a store's histories, known without reading a history.

The parts of a history are written once and never change. Each part's rows are
counted when it is first asked about, by batch and version, and the counts stay in
the store. What a history holds now follows from the counts of its present parts,
however often loads, reloads and rewrites change which parts these are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BATCH_ID, STAMP_TS
from .history import with_batch
from .store import commit, current_state, read_parts, write_part

COUNTS = "version_counts"
#: Where a state lists the parts that were counted, those without rows included.
COUNTED = f"{COUNTS}, counted parts"


def count_parts(spark: SparkSession, store: str, parts: Mapping[str, Sequence[str]]) -> DataFrame:
    """part, batch_id, stamp and n_rows of everything counted so far; `parts` (by source) that are new to the store are counted first."""
    state = current_state(spark, store)
    counted = state.get(COUNTED, [])
    new = [(source, part) for source, some in parts.items() for part in some if part not in set(counted)]
    if new:
        rows = [with_batch(spark.read.parquet(part), source).select(F.lit(part).alias("part"), BATCH_ID, STAMP_TS) for source, part in new]
        counts = reduce(DataFrame.unionByName, rows).groupBy("part", BATCH_ID, STAMP_TS).agg(F.count("*").alias("n_rows"))
        state = {COUNTS: [*state.get(COUNTS, []), write_part(counts.coalesce(1), store, COUNTS)], COUNTED: [*counted, *(part for _, part in new)]}
        commit(spark, store, state)
    return read_parts(spark, state[COUNTS])


def version_counts(spark: SparkSession, store: str, base: Mapping[str, Sequence[str]], loaded: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """source, stamp and n_rows of each version that the histories hold; unstamped rows have a NULL stamp.

    `base` has the parts of each source's history, `loaded` the parts of the batches
    laid over it, by batch: these take the place of the base's rows of their batch.
    """
    counts = count_parts(spark, store, {source: [*base[source], *loaded[source].values()] for source in base})
    held = [(source, part, False) for source, some in base.items() for part in some]
    held += [(source, part, True) for source, some in loaded.items() for part in some.values()]
    replaced = spark.createDataFrame([(source, batch) for source, some in loaded.items() for batch in some], f"source string, {BATCH_ID} string")
    rows = counts.join(F.broadcast(spark.createDataFrame(held, "source string, part string, laid_over boolean")), "part")
    here = (rows["source"] == replaced["source"]) & (rows[BATCH_ID] == replaced[BATCH_ID]) & ~rows["laid_over"]
    return rows.join(replaced, here, "left_anti").groupBy("source", STAMP_TS).agg(F.sum("n_rows").alias("n_rows"))

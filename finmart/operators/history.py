"""Slowly changing views of the register and current-state tables maintained by merges.

A merge keeps, per key, the record with the newest stamp, the incoming record
winning a tie. Merging versions in ascending order therefore equals "later
replaces earlier", and merging any version again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions.classify import null_safe_differs
from ..schemas import COMPANY_ATTRIBUTES, NAME_COLUMNS, SIREN, STAMP_TS
from .cleaning import complete_companies, latest_per_key, with_company_labels


def merge_latest(stored: DataFrame | None, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `incoming` into `stored`: newest stamp per key wins, incoming wins ties."""
    if stored is None:
        return incoming
    cols = incoming.columns
    both = stored.select(*cols, F.lit(0).alias("_incoming")).unionByName(incoming.select(*cols, F.lit(1).alias("_incoming")))
    w = Window.partitionBy(*keys).orderBy(F.col(STAMP_TS).desc_nulls_last(), F.col("_incoming").desc())
    return both.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*cols)


def stamped_at(df: DataFrame, version_us: int | None) -> DataFrame:
    """Rows of one version; `None` selects the unstamped rows."""
    if version_us is None:
        return df.where(F.col(STAMP_TS).isNull())
    return df.where(F.col(STAMP_TS) == F.timestamp_micros(F.lit(version_us)))


def company_spans(register: DataFrame) -> DataFrame:
    """Validity spans of each company's labelled attributes across register versions.

    Per version, the company's clean record (as of that version alone); then
    per company, consecutive versions with equal attributes (NULL equal to
    NULL) form one span. A version missing the company neither ends nor
    splits a span. Windows partition by company over at most one row per
    version, so their size is bounded by the number of versions.
    """
    valid = complete_companies(register.where(F.col(STAMP_TS).isNotNull()))
    per_version = with_company_labels(latest_per_key(valid, [SIREN, STAMP_TS]))
    w = Window.partitionBy(SIREN).orderBy(STAMP_TS)
    changed = None
    for c in COMPANY_ATTRIBUTES:
        d = null_safe_differs(F.col(c), F.lag(c).over(w))
        changed = d if changed is None else changed | d
    starts = per_version.select(
        SIREN, STAMP_TS, *COMPANY_ATTRIBUTES, (F.lag(STAMP_TS).over(w).isNull() | changed).alias("_starts")
    ).where(F.col("_starts"))
    spans = starts.select(
        SIREN,
        F.col(STAMP_TS).alias("valid_from"),
        F.lead(STAMP_TS).over(w).alias("valid_to"),
        *COMPANY_ATTRIBUTES,
    )
    return spans.select(
        SIREN, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *COMPANY_ATTRIBUTES
    )


def register_churn(register: DataFrame) -> DataFrame:
    """Per register version: companies entering, leaving and newly ceased against the previous version.

    Clean records are taken per version; each company's records are compared
    with its own previous version by a window over at most one row per
    version, and all counts come from one aggregation of per-record events.
    Leavers are counted at the version after their last record. The first
    version counts every company as entering.
    """
    valid = complete_companies(register.where(F.col(STAMP_TS).isNotNull()))
    per_version = with_company_labels(latest_per_key(valid, [SIREN, STAMP_TS])).select(SIREN, STAMP_TS, "etat_administratif")
    # The version stamps are one per extraction run: a short list, looked up as constants.
    stamps = sorted(r["v"] for r in per_version.select(F.unix_micros(STAMP_TS).alias("v")).distinct().collect())
    prev_of = dict(zip(stamps[1:], stamps[:-1]))
    next_of = dict(zip(stamps[:-1], stamps[1:]))
    own = F.unix_micros(STAMP_TS)

    def stamp_lookup(table: dict[int, int]):
        if not table:
            return F.lit(None).cast("timestamp")
        keyed = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
        return F.timestamp_micros(keyed[own])

    version_order = per_version.select(
        SIREN,
        STAMP_TS,
        "etat_administratif",
        stamp_lookup(next_of).alias("_next_version"),
        stamp_lookup(prev_of).alias("_prev_version"),
    )
    w = Window.partitionBy(SIREN).orderBy(STAMP_TS)
    seq = version_order.select(
        SIREN,
        STAMP_TS,
        "_next_version",
        "_prev_version",
        "etat_administratif",
        F.lag(STAMP_TS).over(w).alias("_own_prev"),
        F.lag("etat_administratif").over(w).alias("_prev_status"),
        F.lead(STAMP_TS).over(w).alias("_own_next"),
    )
    entered = F.col("_own_prev").isNull() | (F.col("_own_prev") != F.col("_prev_version"))
    left = F.col("_next_version").isNotNull() & (
        F.col("_own_next").isNull() | (F.col("_own_next") != F.col("_next_version"))
    )
    ceased = (
        (F.col("_own_prev") == F.col("_prev_version"))
        & (F.col("etat_administratif") == F.lit(rules.CEASED))
        & F.col("_prev_status").isNotNull()
        & (F.col("_prev_status") != F.lit(rules.CEASED))
    )

    def event(version, kind: str):
        return F.struct(version.alias("version"), F.lit(kind).alias("kind"))

    # Each record yields its events: present and maybe entered or ceased at its
    # version, and left at the next version when it is missing there.
    events = seq.select(
        F.explode(
            F.array(
                event(F.col(STAMP_TS), "companies"),
                event(F.when(entered, F.col(STAMP_TS)), "entered"),
                event(F.when(left, F.col("_next_version")), "left"),
                event(F.when(ceased, F.col(STAMP_TS)), "ceased"),
            )
        ).alias("e")
    ).select("e.*").where(F.col("version").isNotNull())
    return events.groupBy("version").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("companies", "entered", "left", "ceased")]
    )


def withhold_names(register: DataFrame) -> DataFrame:
    """The register history without the names of companies whose newest record withholds one.

    Every name that such a company has in any version becomes the mark for withheld
    values; NULL stays NULL. Unstamped records are older than all others, and of
    several newest ones a single withheld name is enough.
    """
    hidden = reduce(or_, [F.coalesce(F.col(c) == rules.WITHHELD, F.lit(False)) for c in NAME_COLUMNS])
    stamp = F.coalesce(F.unix_micros(STAMP_TS), F.lit(-(2**63)))
    newest = F.max(F.struct(stamp.alias("stamp"), hidden.alias("hidden"))).alias("newest")
    withheld = register.where(F.col(SIREN).isNotNull()).groupBy(SIREN).agg(newest).where("newest.hidden").select(SIREN, F.lit(True).alias("_withheld"))
    marked = register.join(withheld, SIREN, "left")
    names = {c: F.when(F.col("_withheld") & F.col(c).isNotNull(), F.lit(rules.WITHHELD)).otherwise(F.col(c)) for c in NAME_COLUMNS}
    return marked.withColumns(names).select(*register.columns)

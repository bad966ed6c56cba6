"""URL filtering by a Bloom filter cascade that is exact over the corpus.

Rules name a host and the start of a path. Every URL gives a few candidate keys:
each parent domain of its host joined with the start of its path, at each path
length that occurs in a rule. A first Bloom filter encodes the listed keys; the
corpus keys that it wrongly accepts go into a second filter, the listed keys
that this one wrongly accepts go into a third, and so on until a level accepts
nothing wrongly. For any key of the corpus, the first level that rejects it then
tells exactly whether it is listed: no page is joined with the list.

Filters are bit sets in binary literals and probing uses built-in functions
only, so the scan of the pages stays in generated code.

Defined cases: a null url or one without `://` has an empty host and path and
fits no rule; a url without a path fits only rules without one. Rules with a
null host or path are ignored, an empty rule list gives the default verdict
everywhere, and a key that is both allowed and blocked is blocked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 10
PROBES = 4
#: A level must fit in the plan that is sent to every task.
MAX_FILTER_BYTES = 32 << 20
ALLOW, BLOCK = "allow", "block"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no `://`."""
    rest = F.when(F.instr(url, F.lit("://")) > 0, F.substring(url, F.instr(url, F.lit("://")) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Keys under which a rule for this url can be listed, the longest host first, then the longest path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths, reverse=True)])
    starts = F.filter(starts, lambda s: s.isNotNull())
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda s: F.concat(h, s))))


def _bits(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * PROBES + i)), F.lit(size)) for i in range(PROBES)]


def _filter_of(keys: DataFrame, level: int) -> tuple[bytes, int]:
    """Bit set of the keys and their number. The bits set are collected, never the keys."""
    n = keys.count()
    size = 8 * max(1, math.ceil(n * BITS_PER_KEY / 8))
    if size > 8 * MAX_FILTER_BYTES:
        raise ValueError(f"{n} keys need a filter of more than {MAX_FILTER_BYTES} bytes; split the list by top-level domain")
    bits = keys.select(F.explode(F.array(*_bits(F.col("key"), level, size))).alias("bit"))
    found = bytearray(size // 8)
    by_byte = bits.groupBy(F.floor(F.col("bit") / 8).alias("byte")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.pmod("bit", F.lit(8)).cast("int"))).alias("set"))
    for row in by_byte.toLocalIterator():
        found[row["byte"]] = row["set"]
    return bytes(found), n


def _accepts(level: int, bits: bytes, key: Column) -> Column:
    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.lit(bits), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1

    accepted = F.lit(True)
    for bit in _bits(key, level, 8 * len(bits)):
        accepted = accepted & is_set(bit)
    return accepted


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[bytes]:
    """Filters that together are exact for every `key` of `universe`; `listed` has the keys to find.

    Levels alternate between listed keys and wrongly accepted corpus keys. Each
    encodes about a hundredth of the level two before it.
    """
    inside, outside = listed.select("key").distinct(), None
    levels: list[bytes] = []
    while True:
        target = inside if len(levels) % 2 == 0 else outside
        bits, n = _filter_of(target, len(levels))
        if not n:
            return levels
        accepted = _accepts(len(levels), bits, F.col("key"))
        levels.append(bits)
        if outside is None:  # the only pass over the corpus; what is left is a small share of it
            outside = universe.where(accepted).select("key").distinct().join(inside, "key", "left_anti").checkpoint()
        elif target is inside:
            outside = outside.where(accepted).checkpoint()
        else:
            inside = inside.where(accepted).checkpoint()


def is_listed(key: Column, cascade: list[bytes]) -> Column:
    """Whether a key of the universe is listed: the first level to reject it decides."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in reversed(range(len(cascade))):
        answer = F.when(~_accepts(level, cascade[level], key), F.lit(level % 2 == 1)).otherwise(answer)
    return answer


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """All columns of `pages` (url among them) with host, path, rule and verdict, which replace columns of these names.

    `rules` has verdict, host and path. A rule fits its host and all subdomains if
    the url's path starts with the rule's path; the longest host and then the
    longest path wins. Urls that no rule fits get `default`.
    """
    listed = rules.where("host is not null and path is not null").select("verdict", "path", F.concat("host", "path").alias("key"))
    lengths = [r[0] for r in listed.select(F.length("path")).distinct().collect()]
    host, path = url_parts(F.col("url").cast("string"))
    others = [f"`{c}`" for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*others, host.alias("host"), path.alias("path"))
    if not lengths:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    fits = build_cascade(listed, parts.select(F.explode(keys).alias("key")))
    blocks = build_cascade(listed.where(F.col("verdict") == BLOCK), listed)
    judged = parts.withColumn("rule", F.try_element_at(F.filter(keys, lambda k: is_listed(k, fits)), F.lit(1)))
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(is_listed(F.col("rule"), blocks), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.withColumn("verdict", verdict)

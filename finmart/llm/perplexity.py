"""Language-model scores of texts: a hierarchical Pitman-Yor model of words.

Every context is a restaurant in which the words that follow it sit at tables; each
table is a customer of the one parent restaurant that all contexts share. There,
every word has one table, and the room for new tables is the chance of a word that
training never saw. A context is the last two bytes of the word before: endings tell
language and grammar, and there are at most 65,536 of them whatever the corpus.

Seats are sampled by Gibbs sweeps, in which every customer gets up and sits down again:
one at a time of each word in each context, or in `GROUPS` groups where a word is more
frequent than that. All contexts of a word are in one task, which also has the word's
customers in the parent restaurant; only how full each context is comes from outside,
as counted before the first sweep. Numbers of tables are averaged over the later sweeps.

Words are 64-bit hashes, dealt to buckets. Texts send each bucket its words, with the
contexts and documents they are in; words that fill a bucket are scored in several
portions.

Defined cases: a null or empty text is its end token alone; repeated rows are scored
once each; without training texts every score is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from ..session import new_work_dir

CONTEXTS = 1 << 16
SWEEPS, BURN_IN = 12, 4
#: Moves in a sweep for each pair of word and context, at most; of a pair with more customers, several move at once.
GROUPS = 16
#: Customers of a pair that sit down at once, from which on they are dealt to its tables together.
BULK = 64
#: Strength of both levels: pseudo-customers that always open a new table.
STRENGTH = 1.0
#: Bytes of text in one vectorised step, and for one bucket of words.
STEP = 1 << 22
BUCKET_BYTES = 1 << 24

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
#: A random number for each byte; a word's hash is their sum, weighted by powers of `BASE`.
BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
BASE, BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
END = np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, context and text number of every token: the words of each text, then its end."""
    data = LOWER[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    ends = np.cumsum([len(t) + 1 for t in texts])  # the blank behind each text
    edge = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[data], [True]]).astype(np.int8)))
    start, stop = edge[::2], edge[1::2]
    coded = BYTE_CODES[data] * _powers(BASE, len(data))
    coded[SPACE[data]] = 0
    word = np.add.reduceat(coded, start) * _powers(BASE_INVERSE, len(data))[start] if len(start) else np.zeros(0, np.uint64)
    word = (word ^ (word >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    word ^= word >> np.uint64(32)
    suffix = data[stop - 1].astype(np.uint16) | np.where(stop - start > 1, data[stop - 2], 0).astype(np.uint16) << np.uint16(8)
    owner = np.searchsorted(ends, start, "right")
    places = np.searchsorted(owner, np.arange(len(texts)), "right")
    word, suffix, owner = np.insert(word, places, END), np.insert(suffix, places, 0), np.insert(owner, places, np.arange(len(texts)))
    return word, np.concatenate([[0], suffix[:-1]]).astype(np.uint16), owner


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        sizes = np.cumsum([len(t) if t else 0 for t in batch["text"].to_pylist()])
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + STEP)))
            part = batch.slice(first, last - first)
            yield part, [t or b"" for t in part["text"].to_pylist()]
            first = last


def _dealt(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(some):
            yield int(bucket[some[0]]), some


def _pair_counts(word: np.ndarray, context: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of word and context in order, with the sum of their counts."""
    order = np.lexsort((context, word))
    word, context = word[order], context[order]
    first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (context[1:] != context[:-1])]))
    return word[first], context[first], np.add.reduceat(n[order], first)


PAIRS = "bucket int, part int, word binary, context binary, n binary, tables binary"
PAIR_TYPES = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), *[(c, pa.binary()) for c in ("word", "context", "n", "tables")]])
#: Counts of a bucket are summed up in so many parts first.
PARTS = 8


def _pairs(bucket: int, part: int, word: np.ndarray, context: np.ndarray, n: np.ndarray) -> dict:
    """A bucket's pairs as a row; to begin with, each has one table."""
    return {"bucket": bucket, "part": part, "word": word.tobytes(), "context": context.tobytes(), "n": n.tobytes(), "tables": np.ones(len(n), np.float32).tobytes()}


def _bucket(word: np.ndarray, buckets: int) -> np.ndarray:
    return ((word >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    found = _pair_counts(_joined(rows["word"], np.uint64), _joined(rows["context"], np.uint16), _joined(rows["n"], np.int64))
    return pd.DataFrame([_pairs(rows["bucket"].iloc[0], 0, *found)])


@dataclass(frozen=True)
class Totals:
    """What a bucket needs to know about the whole corpus; `customers` and `tables` have an entry for each context."""

    tokens: int
    words: int
    customers: np.ndarray
    tables: np.ndarray
    #: Training tokens of each bucket.
    buckets: dict[int, int]
    discount: float
    parent_discount: float


class Seats:
    """The tables of some pairs of word and context, in descending order of customers `n`; `owner` and `size` have an entry for each table."""

    def __init__(self, rng: np.random.Generator, word: np.ndarray, context: np.ndarray, n: np.ndarray, totals: Totals):
        self.rng, self.n, self.totals = rng, n, totals
        _, self.of_word = np.unique(word, return_inverse=True)
        self.of_words = np.bincount(self.of_word)  # the words' customers in the parent restaurant
        self.opens = (STRENGTH + totals.discount * totals.tables[context]) / (STRENGTH + totals.tables.sum())
        self.tables = np.ones(len(n), np.int64)
        several = int(np.searchsorted(-n, -1))  # a single customer always has a table alone
        self.owner, self.size = np.arange(several), n[:several]  # at first all customers of a pair sit together

    def sweep(self) -> None:
        """Has each pair's customers get up and sit down again: one at a time, or one in `GROUPS` of a larger pair's."""
        rest = []
        large = int(np.searchsorted(-self.n, -GROUPS))  # so many pairs have more customers than groups
        for turn in range(GROUPS):
            active = int(np.searchsorted(-self.n, -max(1, turn)))
            cut = int(np.searchsorted(self.owner, active))
            rest.append((self.owner[cut:], self.size[cut:]))
            self.owner, size = self.owner[:cut], self.size[:cut].copy()
            if cut:
                up_to, of_large = np.cumsum(size), int(np.searchsorted(self.owner, large))
                end = np.cumsum(self.n[:active])[large:]
                size[np.searchsorted(up_to, end - 1 - (self.rng.random(active - large) * self.n[large:active]).astype(np.int64), "right")] -= 1
                size[:of_large] -= self.rng.binomial(size[:of_large], 1 / GROUPS)
                self.owner, self.size = self.owner[size > 0], size[size > 0]
                inside = np.bincount(self.owner, self.size, active).astype(np.int64)
                self._sit(inside, self.n[:active] - inside)
            else:
                self.size = size
        self._back(rest)

    def _back(self, rest: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.owner, self.size = (np.concatenate([x, *[r[i] for r in reversed(rest)]]) for i, x in enumerate((self.owner, self.size)))

    def _sit(self, inside: np.ndarray, coming: np.ndarray) -> None:
        """Seats `coming` customers of each pair that has tables, beside those `inside`."""
        d, rng, pairs = self.totals.discount, self.rng, len(inside)
        tables = np.bincount(self.owner, minlength=pairs)
        elsewhere = self.of_words[self.of_word[:pairs]] - self.tables[:pairs]
        others, new = inside - d * tables, self.opens[:pairs] * (elsewhere + tables - self.totals.parent_discount)
        chance = new / (new + others)
        opened = (rng.random(pairs) < chance).astype(np.int64) * (coming > 0)
        many = np.flatnonzero(coming > 1)
        opened[many] = rng.binomial(coming[many], chance[many])
        joining = coming - opened
        # Of many that join, most are dealt to the tables by Poisson numbers, and the others one by one: together that is a multinomial draw.
        most = int(np.searchsorted(-self.n[:pairs], -BULK * GROUPS))
        of_most = int(np.searchsorted(self.owner, most))
        owner = self.owner[:of_most]
        bulk = np.maximum(0, joining[:most] - 6 * np.sqrt(joining[:most]))
        dealt = rng.poisson((self.size[:of_most] - d) * (bulk / others[:most])[owner])
        dealt *= (np.bincount(owner, dealt, most) <= joining[:most])[owner]
        joining[:most] -= np.bincount(owner, dealt, most).astype(np.int64)
        who, up_to, last = np.repeat(np.arange(pairs), joining), np.cumsum(self.size - d), np.cumsum(tables) - 1
        table = np.searchsorted(up_to, up_to[last][who] - rng.random(len(who)) * others[who], "right")
        self.size = self.size + np.bincount(np.clip(table, (last - tables + 1)[who], last[who]), minlength=len(self.size))
        self.size[:of_most] += dealt
        alone = np.repeat(np.arange(pairs), opened)
        self.owner, self.size = np.insert(self.owner, last[alone] + 1, alone), np.insert(self.size, last[alone] + 1, 1)
        tables += opened
        changed = np.flatnonzero(tables != self.tables[:pairs])
        np.add.at(self.of_words, self.of_word[changed], tables[changed] - self.tables[changed])
        self.tables[changed] = tables[changed]


def seat(word: np.ndarray, context: np.ndarray, n: np.ndarray, totals: Totals, seed: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Average number of tables of each pair over the sweeps after `BURN_IN`."""
    order = np.argsort(-n, kind="stable")
    seats = Seats(np.random.default_rng(seed), word[order], context[order], n[order], totals)
    mean = np.zeros(len(n))
    for sweep in range(sweeps):
        seats.sweep()
        if sweep >= BURN_IN:
            mean[order] += seats.tables
    return mean / (sweeps - BURN_IN)


SUMMARY = "item int, customers double, tables double"
#: Items of a summary that aren't contexts: pairs and words with one and with two customers, all tokens and words; then the buckets.
OF_PAIRS, OF_WORDS, ALL, BUCKETS = range(CONTEXTS, CONTEXTS + 4)


def _summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for row in (row for batch in batches for row in batch.itertuples()):
        word, context, n, tables = _arrays(row.word, row.context, row.n, row.tables)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        seated = np.round(np.add.reduceat(tables, first))
        extra = [(OF_PAIRS, (n == 1).sum(), (n == 2).sum()), (OF_WORDS, (seated == 1).sum(), (seated == 2).sum()), (ALL, n.sum(), len(first)), (BUCKETS + row.bucket, n.sum(), 0)]
        kinds, at = np.unique(context, return_inverse=True)
        yield pd.DataFrame({"item": kinds, "customers": np.bincount(at, n), "tables": np.bincount(at, tables)})
        yield pd.DataFrame(extra, columns=["item", "customers", "tables"])


def _totals(model: DataFrame) -> Totals:
    """Sums over the buckets: at most one row for each context and bucket comes to the driver."""
    found = {r["item"]: (r["customers"], r["tables"]) for r in model.mapInPandas(_summarize, SUMMARY).groupBy("item").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).collect()}
    customers, tables = np.array([found.get(c, (0.0, 0.0)) for c in range(CONTEXTS)]).T
    discount = lambda ones, twos: min(0.95, max(0.05, ones / max(1, ones + 2 * twos)))
    tokens, words = found.get(ALL, (0, 0))
    buckets = {i - BUCKETS: int(n) for i, (n, _) in found.items() if i >= BUCKETS}
    return Totals(int(tokens), int(words), customers, tables, buckets, discount(*found.get(OF_PAIRS, (0, 0))), discount(*found.get(OF_WORDS, (0, 0))))


def _arrays(word: bytes, context: bytes, n: bytes, tables: bytes) -> tuple[np.ndarray, ...]:
    return np.frombuffer(word, np.uint64), np.frombuffer(context, np.uint16), np.frombuffer(n, np.int64), np.frombuffer(tables, np.float32)


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "perplexity")
    df.write.parquet(path)
    return df.sparkSession.read.schema(PAIRS).parquet(path)


def train(texts: DataFrame, buckets: int) -> tuple[DataFrame, Totals]:
    """The seated model of `texts` (text as bytes), one row for each bucket, and its totals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() % PARTS
        for _, some in _steps(batches):
            word, context, _ = tokenize(some)
            rows = [_pairs(b, part, *_pair_counts(word[at], context[at], np.ones(len(at), np.int64))) for b, at in _dealt(_bucket(word, buckets))]
            yield pa.RecordBatch.from_pylist(rows, PAIR_TYPES)

    def seated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            tables = seat(*_arrays(row.word, row.context, row.n, row.tables)[:3], start, row.bucket)
            yield pd.DataFrame([row._replace(tables=tables.astype(np.float32).tobytes())])

    counts = texts.mapInArrow(count, PAIRS)
    for keys in (["bucket", "part"], ["bucket"]):
        counts = counts.groupBy(*keys).applyInPandas(_merge, PAIRS)
    counts = _stored(counts)
    start = _totals(counts)
    model = _stored(counts.mapInPandas(seated, PAIRS))
    return model, _totals(model)


KEYS, SUMS = ["line", "doc_id", "trained"], ["n_tokens", "n_known", "base_score", "score"]


def _add(rows: pa.Table) -> pa.Table:
    """Adds up what the buckets say of the documents of one step."""
    flat = pa.table({c: pc.list_flatten(rows[c]) for c in [*KEYS, *SUMS]})
    added = flat.group_by(KEYS).aggregate([(c, "sum") for c in SUMS])
    return added.select([*KEYS, *[f"{c}_sum" for c in SUMS]]).rename_columns([*KEYS, *SUMS])


def _scorer(totals: Totals, schema: pa.Schema):
    """Scores a portion of the tokens of one bucket: a row for each step, with sums for the documents that they are in."""
    in_context = totals.customers + STRENGTH
    back_off = (STRENGTH + totals.discount * totals.tables) / in_context
    at_parent = STRENGTH + totals.tables.sum()
    new_word = (STRENGTH + totals.parent_discount * totals.words) / at_parent
    base_total = totals.tokens + 0.5 * (totals.words + 1)

    def score(tokens: pa.Table, model: pa.Table) -> pa.Table:
        row = model.to_pylist()[0] if len(model) else dict.fromkeys(("word", "context", "n", "tables"), b"")
        word, context, n, tables = _arrays(row["word"], row["context"], row["n"], row["tables"])
        names, first = np.unique(word, return_index=True)
        # One more entry behind each array stands for what training never saw.
        names = np.append(names, np.uint64(0))
        count, parent = np.zeros(len(names)), np.full(len(names), new_word)
        if len(n):
            count[:-1] = np.add.reduceat(n, first)
            parent[:-1] = (np.add.reduceat(tables.astype(np.float64), first) - totals.parent_discount) / at_parent
        key = lambda at, context: at.astype(np.uint64) << np.uint64(16) | context
        pairs = np.append(key(np.searchsorted(names[:-1], word), context), np.uint64(2**64 - 1))
        share = np.append(n - totals.discount * tables, 0)
        out = []
        for row in tokens.to_pylist():
            asked, before = np.frombuffer(row["word"], np.uint64), np.frombuffer(row["context"], np.uint16)
            at = np.searchsorted(names[:-1], asked)
            at = np.where(names[at] == asked, at, len(names) - 1)
            pair = np.searchsorted(pairs[:-1], key(at, before))
            seated = np.where(pairs[pair] == key(at, before), share[pair], 0)
            chance = seated / in_context[before] + back_off[before] * parent[at]
            begin = np.cumsum(row["lengths"]) - row["lengths"]
            values = np.ones(len(at), np.int64), (count[at] > 0).astype(np.int64), np.log10((count[at] + 0.5) / base_total), np.log10(chance)
            sums = {c: np.add.reduceat(v, begin) for c, v in zip(SUMS, values, strict=True)}
            out.append({"step": row["step"], "line": row["lines"], "doc_id": row["docs"], "trained": row["trained"], **sums})
        return pa.Table.from_pylist(out, schema)

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of the texts of `docs` (doc_id, text, trained), learned from those where `trained` holds.

    One row for each of `docs`: doc_id, trained, n_tokens, n_known (tokens that
    training has), train_tokens, base_score (log10 probability by smoothed word
    counts) and score (log10 probability by the model). Other columns are ignored.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"), F.coalesce("trained", F.lit(False)).alias("trained"))
    buckets = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_BYTES
    model, totals = train(rows.where("trained").select("text"), buckets)
    mean = max(1.0, totals.tokens / buckets)
    portions = {b: int(np.ceil(n / mean / 2)) for b, n in totals.buckets.items() if n > 2 * mean}
    id_type = rows.schema["doc_id"].dataType

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = TaskContext.get().partitionId() << 33
        types = pa.schema([("bucket", pa.int32()), ("portion", pa.int32()), ("step", pa.int64()), ("lines", pa.list_(pa.int64())), ("docs", pa.list_(to_arrow_type(id_type))), ("trained", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())), ("word", pa.binary()), ("context", pa.binary())])
        for step, (part, texts) in enumerate(_steps(batches)):
            word, context, owner = tokenize(texts)
            ids, trained, found = part["doc_id"].to_pylist(), part["trained"].to_pylist(), []
            for bucket, at in _dealt(_bucket(word, buckets)):
                of, lengths = np.unique(owner[at], return_counts=True)
                portion = (line + step) % portions.get(bucket, 1)
                found.append({"bucket": bucket, "portion": portion, "step": line, "lines": line + of, "docs": [ids[i] for i in of], "trained": [trained[i] for i in of], "lengths": lengths, "word": word[at].tobytes(), "context": context[at].tobytes()})
            line += len(texts)
            yield pa.RecordBatch.from_pylist(found, types)

    name = id_type.simpleString()
    dealt = rows.mapInArrow(deal, f"bucket int, portion int, step bigint, lines array<bigint>, docs array<{name}>, trained array<boolean>, lengths array<int>, word binary, context binary")
    # A word that fills its bucket is scored in several portions, each with the bucket's model.
    spread = F.create_map(*[F.lit(x) for item in portions.items() for x in item])[F.col("bucket")] if portions else F.lit(None).cast("int")
    copies = model.withColumn("portion", F.explode(F.sequence(F.lit(0), F.coalesce(spread, F.lit(1)) - 1)))
    kinds = {"line": "bigint", "doc_id": name, "trained": "boolean", "n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}
    scored_schema = T.StructType.fromDDL("step bigint, " + ", ".join(f"{c} array<{kind}>" for c, kind in kinds.items()))
    scorer = _scorer(totals, to_arrow_schema(scored_schema))
    scored = dealt.groupBy("bucket", "portion").cogroup(copies.groupBy("bucket", "portion")).applyInArrow(scorer, scored_schema)
    sums = scored.groupBy("step").applyInArrow(_add, ", ".join(f"{c} {kind}" for c, kind in kinds.items()))
    learned = F.lit(totals.tokens > 0)
    scores = [F.when(learned, F.col(c)).alias(c) for c in ("base_score", "score")]
    return sums.select("doc_id", "trained", "n_tokens", "n_known", F.lit(totals.tokens).cast("bigint").alias("train_tokens"), *scores)

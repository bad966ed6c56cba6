"""Packing: documents become token sequences of a fixed length with little padding.

Tokens stay in table order. Where one sequence ends and the next begins is
chosen by dynamic programming over document and sentence ends: the cost of a
sequence is its padding plus a penalty for cutting inside a document. The best
earlier cut within reach comes from a queue kept in ascending order of cost, so
each possible cut is handled in constant time.

A task packs the documents of its own partition as they stream by, so nothing is
shuffled or sorted and memory holds one batch and one stretch of tokens. Only the
rest at a partition's end doesn't fill a sequence; it is cut into lengths that are
powers of two, which need no padding.

Defined cases: a null or empty text is its end token alone; repeated documents are
packed once per row; a document longer than a sequence spans several.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Padding, in tokens, that a cut inside a document must save: at a sentence's end, and elsewhere.
SENTENCE_CUT, TORN_SENTENCE = 4, 16
#: Distance of possible cuts within a sentence.
STRIDE = 16
#: Tokens for which cuts are chosen together.
STRETCH = 1 << 20

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary for the slower library that takes any text.
TOKENIZER_FILE = "byte_bpe_50k.json"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in `folder`, a local path on every machine."""
    with open(os.path.join(folder, VOCABULARY_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(VOCABULARY_FILE, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def text_encoder(folder: str, encoding: tiktoken.Encoding) -> Callable[[str], np.ndarray]:
    """Turns a text into its ids."""

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern gives up on about a million blanks in a row
            tokenizer = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def sentence_ends(encoding: tiktoken.Encoding) -> np.ndarray:
    """For each id, whether its token ends a sentence or line."""
    ends = np.zeros(encoding.n_vocab, bool)
    for i in range(encoding.n_vocab - len(SPECIAL_TOKENS)):
        ends[i] = encoding.decode_single_token_bytes(i)[-1:] in (b".", b"!", b"?", b"\n")
    return ends


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Cuts among ascending `places` that minimise padding plus penalties, the last place always included.

    The stretch starts at 0; neighbouring places must lie within `size` of each other.
    What lies before the last place isn't padded: more tokens follow, or it is split.
    """
    costs, before = [0], [0]
    at = [0, *places.tolist()]
    queue: deque[int] = deque([0])  # cuts within reach, ascending in place and in cost
    keys = [0]  # cost of a cut plus its place: what differs between cuts with the same successor
    for j, (here, penalty) in enumerate(zip(at[1:], penalties.tolist(), strict=True), 1):
        while here - at[queue[0]] > size:
            queue.popleft()
        i = queue[0]
        cost = keys[i] + size - here + penalty
        costs.append(cost)
        before.append(i)
        keys.append(key := cost + here)
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [at[-1]], min(range(bisect_left(at, at[-1] - size), len(at) - 1), key=costs.__getitem__)
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


class Packer:
    """Packs a stream of tokenised documents; `add` and `finish` return tables of pieces."""

    def __init__(self, ends: np.ndarray, size: int, first_sequence: int, id_type: pa.DataType):
        self.ends, self.size, self.sequence, self.id_type = ends, size, first_sequence, id_type
        self.tokens, self.doc_ids, self.starts, self.totals, self.lengths = np.zeros(0, np.uint32), [], [], [], []

    def add(self, doc_ids: list, documents: list[np.ndarray]) -> pa.RecordBatch | None:
        self.tokens = np.concatenate([self.tokens, *documents])
        self.doc_ids += doc_ids
        self.starts += [0] * len(documents)
        self.totals += [len(d) for d in documents]
        self.lengths += [len(d) for d in documents]
        return self._pack(self._cuts()[:-1]) if len(self.tokens) >= STRETCH else None

    def finish(self) -> pa.RecordBatch | None:
        if not len(self.tokens):
            return None
        cuts = self._cuts()
        last = cuts[-2] if len(cuts) > 1 else 0
        rest = cuts.pop() - last
        for power in reversed(range(self.size.bit_length())):
            if rest >> power & 1:
                last += 1 << power
                cuts.append(last)
        return self._pack(cuts)

    def _cuts(self) -> list[int]:
        """The last cut is the end of the tokens."""
        whole = np.cumsum(self.lengths)
        places = np.union1d(np.flatnonzero(self.ends[self.tokens]) + 1, whole)
        gaps = np.diff(places, prepend=0)
        more = (gaps - 1) // STRIDE  # possible cuts inside each sentence
        nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        torn = np.repeat(places - gaps, more) + STRIDE * nth
        penalties = np.concatenate([np.where(np.isin(places, whole), 0, SENTENCE_CUT), np.full(len(torn), TORN_SENTENCE)])
        places = np.concatenate([places, torn])
        order = np.argsort(places)
        return choose_cuts(places[order], penalties[order], self.size)

    def _pack(self, cuts: list[int]) -> pa.RecordBatch | None:
        """Pieces up to the last cut; what follows stays for later."""
        if not cuts:
            return None
        cut, whole = np.array(cuts), np.cumsum(self.lengths)
        begins, end = whole - self.lengths, int(cut[-1])
        first = np.union1d(np.concatenate([[0], cut[:-1]]), begins[begins < end])
        length = np.diff(first, append=end)
        doc, window = np.searchsorted(whole, first, "right"), np.searchsorted(cut, first, "right")
        starts, totals = np.array(self.starts), np.array(self.totals)
        data = self.tokens[:end].astype("<u4").tobytes()
        ids = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((np.append(first, end) * 4).astype(np.int32)), pa.py_buffer(data)])
        pieces = pa.RecordBatch.from_arrays(
            [
                pa.array([self.doc_ids[i] for i in doc], self.id_type),
                pa.array(starts[doc] + first - begins[doc]),
                pa.array(length),
                ids,
                pa.array(totals[doc]),
                pa.array(self.sequence + window),
                pa.array(first - np.concatenate([[0], cut])[window]),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.sequence += len(cut)
        k = int(np.searchsorted(whole, end, "right"))  # the first document with tokens left
        self.tokens, self.doc_ids = self.tokens[end:], self.doc_ids[k:]
        used = end - begins[k] if k < len(whole) else 0
        self.starts, self.totals, self.lengths = self.starts[k:], self.totals[k:], self.lengths[k:]
        if used > 0:
            self.starts[0] += int(used)
            self.lengths[0] -= int(used)
        return pieces


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of the documents of `docs` (doc_id, text) in sequences of at most `size` tokens, a power of two.

    Each row is a stretch of one document in one sequence: doc_id, start (tokens
    of the document before it), length, ids (unsigned 32-bit little-endian),
    doc_tokens, sequence_id and offset (tokens of the sequence before it). Each
    document ends with the id `END_OF_DOCUMENT`. Other columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(folder)
        encode = text_encoder(folder, encoding)
        end, packer = np.array([END_OF_DOCUMENT], np.uint32), None
        for batch in batches:
            packer = packer or Packer(sentence_ends(encoding), size, TaskContext.get().partitionId() << 33, batch.column("doc_id").type)
            for some in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                documents = [np.append(encode(t.as_py() or ""), end) for t in some.column("text")]
                if pieces := packer.add(some.column("doc_id").to_pylist(), documents):
                    yield pieces
        if packer and (pieces := packer.finish()):
            yield pieces

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, `offset` bigint")

"""Packing tokenised texts into sequences of a fixed length by cutting-stock column generation.

A text becomes token ids and one closing id.  It is cut only where it must be: into
whole sequences and one shorter rest.  How the pieces share sequences is a cutting-stock
problem over the histogram of their lengths.  A linear program weighs patterns, which
are sets of lengths that fill one sequence; a knapsack solved by dynamic programming
finds the pattern that would improve the program most, until none does.  The weights are
rounded down, what is left over is packed one sequence at a time, and the pieces of each
length, ranked, take the places that the patterns hold for that length.

The histogram and the patterns are small whatever the corpus size, so they are made on
Spark's driver.  Texts are read once, and only short rows are shuffled.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinesim.llm.texts import read_documents
from cinesim.operators.partitioning import default_buckets
from cinesim.sources.store import new_run_dir, write_table

LENGTH = 1024
END_ID = 0
#: Lengths are rounded up to multiples of this for the patterns; a piece wastes less than so many places.
STEP = 4
#: The linear program ends once its total is proven to be this near the fewest sequences.
NEAR_BEST = 1.002
#: Longest word whose ids are kept for its next use, and how many words are kept.
_SHORT, _KEPT = 32, 500_000
#: A single space between two other characters starts a new word for the tokenizer, whatever stands around it.
_SPLIT = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level tokenizers split a text before they merge bytes.
_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def fast_encoding(tokenizer: str) -> tiktoken.Encoding:
    """The merges of a byte-level tokenizer for a library that applies them several times faster, without special tokens."""
    model = json.loads(tokenizer)["model"]
    vocabulary = {token: i for token, i in model["vocab"].items() if not token.startswith("<|")}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("only tokenizers whose ids are in the order of their merges can be used")
    # Printable bytes stand for themselves in the vocabulary, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}
    return tiktoken.Encoding("words", pat_str=_TOKEN, mergeable_ranks=ranks, special_tokens={})


class WordIds(dict[str, bytes]):
    """Packed ids of words after a space; frequent words are encoded once.

    The two libraries may know different versions of Unicode, so words with other than
    Latin characters, or with a special token, are left to the tokenizer's own.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer, self.fast = Tokenizer.from_str(tokenizer), fast_encoding(tokenizer)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if max(word) < "\u0250" and "<|" not in word:
            ids = array("I", self.fast.encode_ordinary(" " + word)).tobytes()
        else:
            ids = self.encode(" " + word)
        if len(word) <= _SHORT:
            if len(self) >= _KEPT:
                self.clear()
            self[word] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        first, *rest = _SPLIT.split(text or "")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(documents: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """The texts of ``documents`` (doc_id, text) as pieces of at most ``length`` ids.

    ``tokenizer`` is the JSON text of a byte-level tokenizer.  ``ids`` holds little-endian
    unsigned 32-bit numbers, ``start`` is the number of the document's ids before the piece,
    and ``doc_tokens`` counts all its ids with the closing one.  Null and empty texts
    have the closing id only, repeated rows are texts of their own, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, last = WordIds(shared.value), np.array([end_id], "<u4").tobytes()
        for rows in batches:
            for at in range(0, len(rows), 256):
                found = []
                for doc_id, text in zip(rows.doc_id[at : at + 256], rows.text[at : at + 256], strict=True):
                    ids = words.text_ids(text) + last
                    n = len(ids) // 4
                    found += [(doc_id, i, min(length, n - i), n, ids[4 * i : 4 * (i + length)]) for i in range(0, n, length)]
                yield pd.DataFrame(found, columns=[c.split()[0] for c in PIECES.split(", ")])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``capacity``: its value, and how often each size is in it."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room], choice[room] = best[room - 1], -1
        if fitting[room]:
            worth = values[: fitting[room]] + best[room - sizes[: fitting[room]]]
            top = int(worth.argmax())
            if worth[top] > best[room]:
                best[room], choice[room] = worth[top], top
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(best[capacity]), counts


def weighed_patterns(sizes: np.ndarray, needed: np.ndarray, capacity: int, near_best: float = NEAR_BEST) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and their weights, which use each size as often as needed with the fewest sequences.

    The revised simplex method keeps one pattern per size.  The duals price the sizes, and
    the best pattern at these prices enters.  No total can be below the sum of all sizes over
    the capacity, nor below the present one over the value of the best pattern.
    """
    fewest = float(needed @ sizes) / capacity
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    weights = inverse @ needed
    while True:
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(prices, sizes, capacity)
        if value <= near_best or weights.sum() <= near_best * fewest:
            return patterns, weights
        column = inverse @ pattern
        ratio = np.where(column > 1e-9, np.maximum(weights, 0) / np.where(column > 1e-9, column, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        inverse[out] /= column[out]
        column[out] = 0
        inverse -= np.outer(column, inverse[out])
        weights = inverse @ needed


def fullest(left: Counter[int], capacity: int) -> Counter[int]:
    """The largest size left over and those others that fill its sequence best."""
    first = max(left)
    room, reached = capacity - first, [1]
    items = [size for size, n in sorted(left.items(), reverse=True) for _ in range(min(n - (size == first), room // size))]
    for size in items:
        reached.append((reached[-1] | reached[-1] << size) & ((1 << room + 1) - 1))
    at, chosen = reached[-1].bit_length() - 1, Counter([first])
    for size, before in zip(reversed(items), reversed(reached[:-1]), strict=True):
        if not before >> at & 1:
            chosen[size] += 1
            at -= size
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns, as numbers of pieces by size, with how many sequences use each; every piece of the histogram has a place."""
    sizes = np.array(sorted(s for s, n in histogram.items() if n), dtype=np.int64)
    if not len(sizes):
        return []
    patterns, weights = weighed_patterns(sizes, np.array([histogram[s] for s in sizes.tolist()], float), capacity)
    left, plan = Counter({s: histogram[s] for s in sizes.tolist()}), []
    for pattern, weight in zip(patterns.T.astype(int).tolist(), weights.tolist(), strict=True):
        own = {s: n for s, n in zip(sizes.tolist(), pattern, strict=True) if n}
        times = min([int(weight + 1e-6), *(left[s] // n for s, n in own.items())])
        if times > 0:
            plan.append((own, times))
            left.subtract({s: n * times for s, n in own.items()})
    left = +left
    while left:
        chosen = fullest(left, capacity)
        plan.append((dict(chosen), 1))
        left -= chosen
    return plan


def packed(pieces: DataFrame, length: int = LENGTH, step: int = STEP) -> DataFrame:
    """``pieces`` with the sequence of each, ``sequence_id``, and its place there, ``offset``; sequences are numbered from 0.

    ``pieces`` has a column ``length`` with numbers from 1 to the length of a sequence;
    its other columns stay as they are.  It is read several times, so pass a written table.
    The pieces of a sequence follow each other without a gap, and an empty table gives an
    empty result.
    """
    size, bucket = F.ceil(F.col("length") / step).cast("int"), F.pmod(F.xxhash64(*pieces.columns), F.lit(4 * default_buckets(pieces))).cast("int")
    sized = pieces.select(F.struct(*pieces.columns).alias("piece"), size.alias("size"), bucket.alias("bucket"))
    counts = sized.groupBy("size", "bucket").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["size"]: r.n for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    # Places by size: which of its ranks a pattern takes, how many in each sequence, its first sequence and its first slot there.
    places: dict[int, list[tuple[int, int, int, int]]] = {s: [] for s in histogram}
    taken, sequences = Counter(), 0
    for pattern, times in packing_plan(histogram, length // step):
        slot = 0
        for s, n in pattern.items():
            places[s].append((taken[s], n, sequences, slot))
            taken[s] += n * times
            slot += n
        sequences += times
    lookup = {s: np.array(rows, np.int64).T for s, rows in places.items()}

    @F.pandas_udf("sequence_id long, slot long")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        found = np.zeros((2, len(sizes)), np.int64)
        for s in sizes.unique():
            own = np.flatnonzero(sizes == s)
            first, each, sequence, slot = lookup[s]
            rank = ranks.to_numpy()[own]
            row = np.searchsorted(first, rank, side="right") - 1
            turn = rank - first[row]
            found[:, own] = sequence[row] + turn // each[row], slot[row] + turn % each[row]
        return pd.DataFrame(found.T, columns=["sequence_id", "slot"])

    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("size").orderBy("bucket")) - F.col("n"))
    own = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("piece"))
    ranked = sized.withColumn("own", own).join(before, ["size", "bucket"]).select("piece", "size", (F.col("before") + F.col("own") - 1).alias("rank"))
    placed = ranked.select("piece", place("size", "rank").alias("at"))
    earlier = Window.partitionBy("at.sequence_id").orderBy("at.slot")
    offset = F.sum("piece.length").over(earlier) - F.col("piece.length")
    return placed.select("piece.*", F.col("at.sequence_id").alias("sequence_id"), offset.cast("long").alias("offset"))


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file; by default the byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where the ids of all documents in ``folder`` go, with a checksum of each piece's ids."""
    pieces = token_pieces(read_documents(spark, folder), tokenizer_text(tokenizer))
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    summed = write_table(summed, f"{new_run_dir(spark, 'packing')}/pieces")
    return packed(summed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

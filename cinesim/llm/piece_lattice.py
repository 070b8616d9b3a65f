"""SentencePiece encoding and decoding over a relational lattice.

A task looks at each distinct word of its texts once.  A word is cut where no piece can
reach across, which leaves fewer and shorter parts.  All substrings
of a part up to the longest piece are exploded and equi-joined to the piece table; the
matches are the edges of the part's lattice.  They are folded for many parts at once:
for a unigram model by Viterbi, the path with the best total score; for a BPE model by
its own rule, which merges the best neighbouring pair until none is a piece.
Characters without a piece become byte pieces.

The piece table is broadcast, and words stay in the task of their texts, so neither texts
nor words are shuffled or written to disk, however many there are.

The fold keeps the cuts of a part in the bits of one number.  The few longer parts, such
as lines of ``=`` or encoded data, are folded one by one by the same rules, in time that
grows almost linearly with their length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cinesim.llm.texts import read_documents

#: A task forgets the words that it has seen when there are so many.
WORDS_HELD = 500_000
#: Characters of texts, edges, and ids that are worked on at a time.
TEXT_CHARS = 4_000_000
FOLD_EDGES = 500_000
OUT_IDS = 1_000_000
SPACE = "▁"
#: What a character without a piece adds to a path, below the worst score of a piece.
_UNKNOWN = -10
#: White space, then letters or other characters, or else both; no piece may reach over the end of such a word.
_WORDS = (re.compile(f"{SPACE}*[^\\W\\d_]+|{SPACE}*(?:[^\\w{SPACE}\n]|[\\d_])+|{SPACE}+|\n"), re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"))
#: Longer parts are folded one by one; the cuts of the others fit into the bits of an integer.
_LONG = 60
_NORMAL, _BYTE = 1, 6


@dataclass
class Pieces:
    """The piece table of a SentencePiece model file, whose texts are used as they are but for a space put before them."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    as_bytes: list[bytes]
    unigram: bool
    inner_pairs: frozenset[str]
    word: re.Pattern[str]
    longest: int
    unknown: float

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rule, kind = model.normalizer_spec, model.trainer_spec.model_type
        if rule.precompiled_charsmap or not rule.add_dummy_prefix or rule.remove_extra_whitespaces or not model.trainer_spec.byte_fallback or kind not in (1, 2):
            raise ValueError(f"{path}: only unigram and BPE models with byte pieces and without text normalisation can be used")
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        word = next((w for w in _WORDS if all(len(w.findall(p)) < 2 for p in normal)), None)
        if word is None:
            raise ValueError(f"{path}: a piece reaches over the end of a word")
        as_bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else b"" for p in model.pieces]
        pairs = frozenset(p[i : i + 2] for p in normal for i in range(len(p) - 1))
        byte_ids = [i for i, p in enumerate(model.pieces) if p.type == _BYTE]
        scores = {p: model.pieces[i].score for p, i in normal.items()}
        return cls(normal, scores, byte_ids, as_bytes, kind == 1, pairs, word, max(map(len, scores), default=1), min(scores.values(), default=0.0) + _UNKNOWN)

    def words(self, text: str | None) -> list[str]:
        return self.word.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def parts(self, word: str) -> list[str]:
        """The word, cut between characters that are neighbours in no piece."""
        if self.inner_pairs.issuperset(map(add, word, word[1:])):
            return [word]
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.inner_pairs]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def long_ids(self, word: str) -> bytes:
        """The ids of a long part, as packed 32-bit numbers."""
        cuts = best_cuts(word, self.scores, self.longest, self.unknown) if self.unigram else merged_cuts(word, self.scores)
        ids: list[int] = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            known = self.ids.get(word[a:b])
            ids += [known] if known is not None else [self.byte_ids[x] for x in word[a:b].encode()]
        return np.array(ids, np.int32).tobytes()


def merged_cuts(word: str, scores: dict[str, float]) -> list[int]:
    """Cuts of a long part after all merges, as :func:`merged` finds them; a merge only looks at its neighbours again."""
    end = len(word)
    after, before = list(range(1, end + 2)), list(range(-1, end))
    pairs = [(-scores[word[i : i + 2]], i, i + 1, i + 2) for i in range(end - 1) if word[i : i + 2] in scores]
    heapify(pairs)
    while pairs:
        _, start, middle, stop = heappop(pairs)
        if after[start] != middle or after[middle] != stop:
            continue  # one of the two has been merged since
        after[start], before[stop], after[middle] = stop, start, -1
        for a, b, c in ((before[start], start, stop), (start, stop, after[stop])):
            if a >= 0 and c <= end and word[a:c] in scores:
                heappush(pairs, (-scores[word[a:c]], a, b, c))
    cuts = [0]
    while cuts[-1] < end:
        cuts.append(after[cuts[-1]])
    return cuts


def best_cuts(word: str, scores: dict[str, float], longest: int, unknown: float) -> list[int]:
    """Cuts of a long part on the path with the best total score, as :func:`viterbi` finds them."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        ways = [(best[a][0] + scores[word[a:end]], a) for a in range(max(0, end - longest), end) if word[a:end] in scores]
        best.append(max([*ways, (best[end - 1][0] + unknown, end - 1)]))
    cuts = [len(word)]
    while cuts[-1]:
        cuts.append(best[cuts[-1]][1])
    return cuts[::-1]


#: An edge's start and end are one number, ``start << _PLACE | end``.
_PLACE = 6


def _masks(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits of both ends of each edge, and those of the places between them."""
    start, end = np.int64(1) << (at >> _PLACE), np.int64(1) << (at & (1 << _PLACE) - 1)
    return start | end, end - 2 * start


def merged(part: np.ndarray, at: np.ndarray, rank: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Cuts of each part after all merges, one bit per place: time and again the best-scored pair of neighbours, the first of equals, is joined.

    An edge joins two neighbours if both of its ends are cuts and one cut lies between them.  Better edges have a lower ``rank``.
    """
    cuts = (np.int64(2) << lengths) - 1
    bits = int(rank.max(initial=0)).bit_length()
    order = np.sort(((part.astype(np.int64) << bits | rank) << 2 * _PLACE) | at)  # one number an edge sorts fastest
    part, (ends, inside) = order >> bits + 2 * _PLACE, _masks(order & (1 << 2 * _PLACE) - 1)
    while len(part):
        now = cuts[part]
        between = now & inside
        whole = (now & ends) == ends
        joins = np.flatnonzero(whole & (between != 0) & (between & (between - 1) == 0))
        best = joins[np.diff(part[joins], prepend=-1) != 0]
        cuts[part[best]] -= between[best]
        # What has lost an end or all between can't join any more, and a part without a merge is done.
        going = np.zeros(len(cuts), bool)
        going[part[best]] = True
        left = np.flatnonzero(whole & (between != 0) & going[part])
        part, ends, inside = part[left], ends[left], inside[left]
    return cuts


def viterbi(part: np.ndarray, at: np.ndarray, score: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Cuts of the path with the best total score, one bit per place."""
    places = np.cumsum(lengths + 1) - lengths - 1
    best, back = np.zeros(len(places) + lengths.sum()), np.zeros(len(places) + lengths.sum(), np.int64)
    starts, ends = at >> _PLACE, at & (1 << _PLACE) - 1
    for end in range(1, lengths.max(initial=0) + 1):
        to = np.flatnonzero(ends == end)
        total = best[places[part[to]] + starts[to]] + score[to]
        order = np.lexsort((starts[to], total, part[to]))
        last = order[np.diff(part[to][order], append=-1) != 0]
        place = places[part[to][last]] + end
        best[place], back[place] = total[last], starts[to][last]
    left, cuts = lengths.astype(np.int64), np.ones(len(places), np.int64)
    while left.any():
        cuts |= np.int64(1) << left
        left = back[places + left]
    return cuts


class PartNumbers(dict[str, bytes]):
    """The numbers of a word's parts, as packed 32-bit numbers: from 0 for parts of the lattice, from -1 down for long ones."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.short: dict[str, int] = {}
        self.long: dict[str, int] = {}
        self.sent = [0, 0]

    def __missing__(self, word: str) -> bytes:
        short, long = self.short, self.long
        numbers = [short.setdefault(x, len(short)) if len(x) <= _LONG else long.setdefault(x, -1 - len(long)) for x in self.pieces.parts(word)]
        self[word] = packed = np.array(numbers, np.int32).tobytes()
        return packed

    def new_parts(self) -> Iterator[pa.RecordBatch]:
        """Parts that have come since the last call; the long ones with their ids."""
        short, long = list(islice(self.short, self.sent[0], None)), list(islice(self.long, self.sent[1], None))
        if short:
            yield part_rows(range(self.sent[0], len(self.short)), part=short)
        if long:
            yield part_rows(range(-1 - self.sent[1], -1 - len(self.long), -1), packed=[self.pieces.long_ids(x) for x in long])
        self.sent = [len(self.short), len(self.long)]


def part_rows(number: Sequence[int | None], part: list[str] | None = None, doc_id: list[int | None] | None = None, packed: list[bytes] | None = None) -> pa.RecordBatch:
    columns = {"number": (number, pa.int32()), "part": (part, pa.string()), "doc_id": (doc_id, pa.int64()), "packed": (packed, pa.binary())}
    return pa.RecordBatch.from_pydict({k: pa.nulls(len(number), t) if v is None else pa.array(v, t) for k, (v, t) in columns.items()})


class PartIds:
    """The ids of parts by their numbers."""

    def __init__(self, pieces: Pieces, scores: np.ndarray):
        self.pieces, self.scores = pieces, scores
        self.ranks = np.unique(-scores, return_inverse=True)[1]
        self.edges: list[pa.RecordBatch] = []
        self.n_edges = self.n_parts = 0
        self.short: list[tuple[np.ndarray, np.ndarray]] = []
        self.long: list[bytes] = []
        self.table: tuple[np.ndarray, ...] | None = None

    def add_edges(self, edges: pa.RecordBatch) -> None:
        self.table = None
        self.edges.append(edges)
        self.n_edges += len(edges)
        if self.n_edges >= FOLD_EDGES:
            self.fold(last=False)

    def add_long(self, packed: list[bytes]) -> None:
        self.table = None
        self.long += packed

    def fold(self, last: bool = True) -> None:
        """Fold the edges that wait; those of the last part stay if more of them may come."""
        if not self.edges:
            return
        rows = pa.Table.from_batches(self.edges)
        number = rows["number"].to_numpy()
        whole = len(number) if last else int(np.searchsorted(number, number[-1]))
        self.edges, self.n_edges = rows.slice(whole).to_batches(), len(number) - whole
        if not whole:
            return
        steps = np.diff(number[:whole], prepend=self.n_parts - 1)
        if steps[0] != 1 or steps.min() < 0 or steps.max() > 1:
            raise RuntimeError("the parts of words came in another order than they left")
        part = number[:whole] - self.n_parts
        at, ids = rows["at"].to_numpy()[:whole].astype(np.int64), rows["id"].to_numpy()[:whole]
        ends, inside = _masks(at)
        lengths = np.bincount(part[inside == 0])
        if self.pieces.unigram:
            cuts = viterbi(part, at, self.scores[ids], lengths)
        else:
            pairs = np.flatnonzero(inside)
            cuts = merged(part[pairs], at[pairs], self.ranks[ids[pairs]], lengths)
        used = np.flatnonzero((cuts[part] & (ends | inside)) == ends)
        part, ids = part[used], ids[used]
        unknown = ids < 0
        if unknown.any():
            as_bytes = [c.encode() for c in rows["letter"].take(pa.array(used[unknown])).to_pylist()]
            width = np.ones(len(ids), np.int64)
            width[unknown] = [len(x) for x in as_bytes]
            part, ids = np.repeat(part, width), np.repeat(ids, width)
            ids[ids < 0] = np.array(self.pieces.byte_ids)[np.frombuffer(b"".join(as_bytes), np.uint8)]
        self.short.append((ids.astype(np.int32), np.bincount(part, minlength=len(cuts))))
        self.n_parts += len(cuts)

    def of(self, numbers: bytes) -> np.ndarray:
        """The ids of a text that consists of the parts with these numbers."""
        if self.table is None:
            self.fold()
            long = self.long[::-1]  # negative numbers count from the end
            ids = np.concatenate([*(x for x, _ in self.short), np.frombuffer(b"".join(long), np.int32)])
            counts = np.concatenate([*(x for _, x in self.short), np.array([len(x) // 4 for x in long], np.int64)])
            self.table = ids, np.cumsum(counts) - counts, counts
        ids, starts, counts = self.table
        parts = np.frombuffer(numbers, np.int32)
        n = counts[parts]
        return ids[np.arange(n.sum()) + np.repeat(starts[parts] - np.cumsum(n) + n, n)]


def lattice_edges(parts: DataFrame, pieces: Pieces) -> DataFrame:
    """``number, at, id, letter`` of every edge of every ``part``, beside ``doc_id, packed``.

    Every character has an edge of its own; one that is no piece has the id -1, and itself as ``letter``.
    Rows without a part stay as they are.  The join only looks pieces up, so the rows keep their order.
    """
    table = parts.sparkSession.createDataFrame(list(pieces.ids.items()), "piece string, id int")
    length, start, end = F.length("part"), F.col("start"), F.col("end")
    starts = parts.select("*", F.explode_outer(F.when(F.col("part").isNotNull(), F.sequence(F.lit(0), length - 1))).alias("start"))
    spans = starts.select("*", F.explode_outer(F.sequence(start + 1, F.least(start + pieces.longest, length))).alias("end"))
    found = spans.withColumn("piece", F.substr("part", start + 1, end - start)).join(F.broadcast(table), "piece", "left")
    found = found.where(F.col("id").isNotNull() | F.col("part").isNull() | (end - start == 1))
    letter = F.when(F.col("id").isNull(), F.col("piece")).alias("letter")
    return found.select("number", (start * (1 << _PLACE) + end).alias("at"), F.coalesce("id", F.lit(-1)).alias("id"), letter, "doc_id", "packed")


def encoded_texts(documents: DataFrame, pieces: Pieces, words_held: int = WORDS_HELD) -> DataFrame:
    """``doc_id, ids`` for every row of ``documents`` (doc_id, text).

    The ids are those that the model's own encoder gives.  Null and empty texts have
    no ids, repeated rows get equal rows, other columns are ignored, and an empty
    table gives an empty result.
    """
    shared, kind = documents.sparkSession.sparkContext.broadcast(vars(pieces)), Pieces  # plain values, as workers may lack this package

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """New parts, then the texts that need them; an empty row says that numbers begin anew."""
        p = kind(**shared.value)
        numbers, doc_ids, packed, chars = PartNumbers(p), [], [], 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"], strict=True):
                text = text.as_py()
                doc_ids.append(doc_id)
                packed.append(b"".join(map(numbers.__getitem__, p.words(text))))
                chars += len(text or "")
                if chars >= TEXT_CHARS or len(numbers) >= words_held:
                    yield from numbers.new_parts()
                    yield part_rows([None] * len(packed), doc_id=doc_ids, packed=packed)
                    doc_ids, packed, chars = [], [], 0
                if len(numbers) >= words_held:
                    yield part_rows([None])
                    numbers = PartNumbers(p)
        yield from numbers.new_parts()
        yield part_rows([None] * len(packed), doc_id=doc_ids, packed=packed)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = kind(**shared.value)
        scores = np.full(len(p.as_bytes) + 1, p.unknown)  # the last is that of the id -1
        scores[list(p.ids.values())] = [p.scores[x] for x in p.ids]
        found = PartIds(p, scores)
        for rows in filter(len, batches):
            sort = np.select([rows["at"].is_valid(), rows["number"].is_valid(), rows["packed"].is_valid()], [0, 1, 2], 3)
            bounds = [0, *(np.flatnonzero(np.diff(sort)) + 1).tolist(), len(sort)]
            for a, b in zip(bounds, bounds[1:], strict=False):
                some = rows.slice(a, b - a)
                if sort[a] == 0:
                    found.add_edges(some.select(["number", "at", "id", "letter"]))
                elif sort[a] == 1:
                    found.add_long(some["packed"].to_pylist())
                elif sort[a] == 2:
                    yield from id_rows(some["doc_id"].to_pylist(), (found.of(x.as_py()) for x in some["packed"]))
                else:
                    found = PartIds(p, scores)

    parts = documents.select("doc_id", "text").mapInArrow(split, "number int, part string, doc_id long, packed binary")
    return lattice_edges(parts, pieces).mapInArrow(assemble, "doc_id long, ids array<int>")


def id_rows(doc_ids: list[int | None], all_ids: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of the result, in batches of a bounded size."""
    held, n = [], 0
    for last, ids in enumerate(all_ids, 1):
        held.append(ids)
        n += len(ids)
        if last == len(doc_ids) or n >= OUT_IDS:
            ends = np.cumsum([0, *map(len, held)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(held))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids[last - len(held) : last], pa.int64()), lists], ["doc_id", "ids"])
            held, n = [], 0


def decoded_texts(spark: SparkSession, pieces: Pieces) -> Callable[[str | Column], Column]:
    """A column function from ids to texts, the inverse of the encoding; null stays null.

    It looks each id up in a constant array.  Ids up to the last byte piece have their bytes there in hexadecimal digits.
    """
    first = max(pieces.byte_ids, default=-1) + 1
    low = F.split(F.lit(",".join(x.hex() for x in pieces.as_bytes[:first])), ",", -1)
    high = F.split(F.lit("\0".join(x.decode() for x in pieces.as_bytes[first:])), "\0", -1)

    def decode(ids: str | Column) -> Column:
        texts = F.transform(ids, lambda i: F.when(i >= first, F.get(high, i - first)).otherwise(F.unhex(F.get(low, i)).cast("string")))
        return F.regexp_replace(F.make_valid_utf8(F.array_join(texts, "")), "^ ", "")

    return decode


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Piece ids of all documents in ``folder``, their number, and the text that they decode to."""
    pieces = Pieces.load(model or model_path())
    coded = encoded_texts(read_documents(spark, folder), pieces)
    return coded.select("doc_id", F.size("ids").alias("n_ids"), "ids", decoded_texts(spark, pieces)("ids").alias("decoded"))

"""Near duplicates: a Jaccard join on word n-grams with rare-first prefix filtering.

Two texts are linked when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  The n-grams of a set are ordered by rarity; linked sets must
then share one of their first few, the prefix.  Texts meet on prefix n-grams, and
three bounds drop most of these pairs without looking at the sets: their lengths,
the places of the shared n-gram, and the bits in which short sketches of the sets
differ.  Each pair that is left is verified once on the whole sets.

Texts with equal sets are one text here.  A large group of near copies would still
give a pair for every two of them, so pairs are formed in two steps: first every
text meets only one text of its length class per n-gram, then only texts
meet that the first step has not connected.  These bring brief sketches along, so
few texts that merely share passages become pairs.  No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesim.llm.texts import encoded, read_documents, window_hashes, word_hashes
from cinesim.operators.graph import component_roots
from cinesim.sources.store import new_run_dir, write_table

WORDS = 4
PERCENT = 85
#: Texts that meet one text are verified in parts of so many.
PART_TEXTS = 256
#: N-grams are counted in so many slots; only the order of rare and frequent ones depends on it.
SLOTS = 1 << 16
#: Sketches that go with every n-gram of a text have at most so many bits, so they rule out fewer of the long texts.
BRIEF_BITS = 1024
#: A filter of so many bits spares the texts without a pair a second shuffle.
FILTER_BITS = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ngram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Distinct hashed n-grams of a text, A-Z lower-cased; a text with fewer words is one n-gram, without words it has none."""
    found = word_hashes(_LOWER[encoded(text)])
    return np.unique(window_hashes(found, min(words, len(found)))) if len(found) else found


def slot_of(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams & np.uint64(SLOTS - 1)).astype(np.int64)


def rare_first(ngrams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The n-grams as positive numbers that sort by frequency level, then by hash."""
    return np.sort((levels[slot_of(ngrams)] << np.uint64(56)) | (ngrams >> np.uint64(8))).view(np.int64)


def frequency_levels(documents: DataFrame, words: int = WORDS) -> np.ndarray:
    """Per slot, half steps of the binary logarithm of how many n-grams of all documents fall into it."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for rows in batches:
            for text in rows.text:
                np.add.at(total, slot_of(ngram_set(text, words)), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    rows = documents.select("text").mapInPandas(counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    levels = np.zeros(SLOTS, np.uint64)
    for slot, n in rows:
        levels[slot] = int(2 * np.log2(n + 1))
    return levels


def least_overlap(n: Column, m: Column, percent: int) -> Column:
    """The fewest common n-grams with which sets of ``n`` and ``m`` are linked."""
    return F.ceil(F.lit(percent) * (n + m) / F.lit(100 + percent) - F.lit(1e-9))


def _filters(percent: int, a: str, b: str) -> Column:
    """Length and positional filter for the columns ``n`` and ``place`` of structs ``a`` and ``b``."""
    n, m, i, j = (F.col(f"{t}.{c}") for t, c in ((a, "n"), (b, "n"), (a, "place"), (b, "place")))
    most = F.least(i, j) + 1 + F.least(n - i - 1, m - j - 1)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (most >= least_overlap(n, m, percent))


def sketch(ids: np.ndarray, most_bits: int = 1 << 30) -> np.ndarray:
    """One to two bits per n-gram, in a power of two of 64-bit numbers: whether an odd number of n-grams fall on a bit.

    An n-gram that only one of two sets has changes one bit, so the sets differ in at least as many n-grams as their sketches in bits.
    """
    bits = min(most_bits, max(64, 1 << int(len(ids)).bit_length()))
    odd = (np.bincount(ids & (bits - 1), minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64)


def differing_bits(a: str, b: str) -> Column:
    """In how many bits two sketches differ, the longer one folded to half its length; 0 if it is longer still."""
    words = F.least(F.size(a), F.size(b))
    xor = lambda x, y: x.bitwiseXOR(y)
    folded = lambda s: F.when(F.size(s) > words, F.zip_with(F.slice(s, 1, words), F.slice(s, words + 1, F.size(s)), xor)).otherwise(F.col(s))
    return F.coalesce(F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(xor(x, y))), F.lit(0), lambda total, n: total + n), F.lit(0))


def _alike(n: Column, m: Column, a: str, b: str, percent: int) -> Column:
    """Whether the sketches ``a`` and ``b`` of sets of ``n`` and ``m`` n-grams allow a link."""
    return differing_bits(a, b) <= n + m - 2 * least_overlap(n, m, percent)


class NgramJoin:
    """One run of the join over ``documents`` (doc_id, text), with its tables below ``work_dir``."""

    def __init__(self, documents: DataFrame, work_dir: str, words: int = WORDS, percent: int = PERCENT) -> None:
        self.documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        self.work_dir, self.words, self.percent = work_dir, words, percent
        spark = documents.sparkSession
        self.levels = spark.sparkContext.broadcast(frequency_levels(self.documents, words))
        self.sets = write_table(self._described(), f"{work_dir}/sets")

    def _classes(self, *columns: str) -> DataFrame:
        """Texts with equal sets as one row: the key of the set, their smallest id, and columns that are equal among them."""
        same = [F.first(c).alias(c) for c in columns]
        return self.sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), *same)

    def _described(self) -> DataFrame:
        levels, words, percent = self.levels, self.words, self.percent

        def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                found = []
                for text in rows.text:
                    ids = rare_first(ngram_set(text, words), levels.value)
                    n = len(ids)
                    found.append((n, key_of(ids), ids[: n - -(-percent * n // 100) + 1], sketch(ids), sketch(ids, BRIEF_BITS)))
                yield pd.DataFrame(found, columns=["n", "key", "prefix", "sketch", "brief"]).assign(doc_id=rows.doc_id.to_numpy(), text_key=rows.text_key.to_numpy())[["doc_id", "text_key", "n", "key", "prefix", "sketch", "brief"]]

        return self.documents.mapInPandas(describe, "doc_id long, text_key long, n int, key long, prefix array<long>, sketch array<long>, brief array<long>")

    def _meetings(self) -> DataFrame:
        """Prefix n-grams of at least two texts, each with the text of its length class that has the fewest rarer n-grams.

        In a group of near copies that is one with few changes, so it is linked with most of them.
        """
        rows = self._classes("n", "prefix").select("key", "n", F.posexplode("prefix").alias("place", "ngram"))
        packed = rows.select("ngram", "key", (F.shiftleft(F.col("n").cast("long"), 32) + F.col("place")).alias("n_place"))
        met = packed.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("ngram"))).where("texts > 1")
        text = F.struct(F.shiftright("n_place", 32).cast("int").alias("n"), "key", F.col("n_place").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("place"))
        met = met.select("ngram", text.alias("t")).withColumn("length_class", F.floor(F.log("t.n") / F.log(F.lit(100 / self.percent))).cast("int"))
        near = Window.partitionBy("ngram", "length_class").orderBy("t.place", "t")
        return met.withColumn("first", F.first("t").over(near)).drop("length_class")

    def _verified(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) of set keys that are linked.

        The whole sets of all ``b`` that meet one ``a`` come together with the set of
        ``a``, in parts of bounded size, and a task holds one ``a`` at a time.
        """
        of = lambda c: self._classes("n", "sketch").select(F.col("key").alias(c), F.struct("n", "sketch", "doc_id").alias(f"of_{c}"))
        close = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("needed", least_overlap(F.col("of_a.n"), F.col("of_b.n"), self.percent))
        close = close.where(_alike(F.col("of_a.n"), F.col("of_b.n"), "of_a.sketch", "of_b.sketch", self.percent))
        part = F.floor((F.row_number().over(Window.partitionBy("a").orderBy("b")) - 1) / PART_TEXTS)
        close = close.select("a", "b", "needed", F.col("of_a.doc_id").alias("doc_a"), F.col("of_b.doc_id").alias("doc_b")).withColumn("part", part.cast("int"))
        close = write_table(close, f"{self.work_dir}/{name}-pairs")
        heads = close.select("a", "part", F.col("a").alias("key"), F.col("doc_a").alias("doc_id"), F.lit(0).cast("long").alias("needed")).distinct()
        texts = heads.unionByName(close.select("a", "part", F.col("b").alias("key"), F.col("doc_b").alias("doc_id"), "needed"))

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            head, own = None, np.empty(0, np.int64)
            for rows in batches:
                links = []
                for a, key, needed, ids in zip(rows.a, rows.key, rows.needed, rows.ids, strict=True):
                    if needed == 0:
                        head, own = a, np.frombuffer(ids, np.int64)
                    elif a == head and len(np.intersect1d(own, np.frombuffer(ids, np.int64), assume_unique=True)) >= needed:
                        links.append((a, key))
                yield pd.DataFrame(links, columns=["a", "b"])

        full = self._full_sets(texts).repartition("a", "part").sortWithinPartitions("a", "part", "needed")
        return write_table(full.mapInPandas(compare, "a long, b long"), f"{self.work_dir}/{name}-links")

    def _full_sets(self, texts: DataFrame) -> DataFrame:
        """``texts`` (key, doc_id, ...) with their whole sets, made again from the documents that a bit filter lets through."""
        slot = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(FILTER_BITS))
        words_of = texts.select(slot.alias("slot")).groupBy((F.col("slot") / 32).cast("int").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits"))
        bits = np.zeros(FILTER_BITS // 32, np.int64)
        for at, value in words_of.collect():
            bits[at] = value
        spark = texts.sparkSession
        passing, levels, words = spark.sparkContext.broadcast(bits), self.levels, self.words

        def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                at = rows.doc_id.fillna(0).astype("int64").to_numpy() % FILTER_BITS
                rows = rows[(passing.value[at // 32] >> (at % 32)) & 1 == 1]
                ids = [rare_first(ngram_set(t, words), levels.value) for t in rows.text]
                yield pd.DataFrame({"key": [key_of(i) for i in ids], "ids": [i.tobytes() for i in ids]}).assign(doc_id=rows.doc_id.to_numpy())

        made = self.documents.mapInPandas(again, "key long, ids binary, doc_id long")
        wanted = texts.withColumnsRenamed({"key": "wanted", "doc_id": "chosen"})
        same = (F.col("key") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("chosen"))
        return made.join(wanted, same).select("a", "part", "key", "needed", "ids")

    def links(self) -> DataFrame:
        """Pairs of set keys that connect all linked texts: every link between two texts is a path of these."""
        meetings = write_table(self._meetings(), f"{self.work_dir}/meetings")
        near_first = meetings.where((F.col("t.key") != F.col("first.key")) & _filters(self.percent, "first", "t"))
        first = near_first.select(F.col("first.key").alias("a"), F.col("t.key").alias("b")).distinct()
        links = self._verified(first, "first")
        roots = write_table(component_roots(links, f"{self.work_dir}/first-components"), f"{self.work_dir}/first-roots")
        placed = meetings.select("ngram", "t", F.col("t.key").alias("node")).join(roots, "node", "left").select("ngram", "t", F.coalesce("root", "node").alias("root"))
        apart = placed.withColumn("roots", F.min("root").over(Window.partitionBy("ngram")) != F.max("root").over(Window.partitionBy("ngram"))).where("roots")
        sketches = self._classes("brief").select(F.col("key").alias("node"), "brief")
        apart = apart.drop("roots").withColumn("node", F.col("t.key")).join(sketches, "node").drop("node")
        apart = write_table(apart, f"{self.work_dir}/apart")
        a, b = (apart.select("ngram", F.col("t").alias(c), F.col("root").alias(f"root_{c}"), F.col("brief").alias(f"brief_{c}")) for c in ("a", "b"))
        near = _filters(self.percent, "a", "b") & _alike(F.col("a.n"), F.col("b.n"), "brief_a", "brief_b", self.percent)
        rest = a.join(b, "ngram").where((F.col("root_a") != F.col("root_b")) & (F.col("a") < F.col("b")) & near)
        rest = rest.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()
        return links.unionByName(self._verified(rest.join(write_table(first, f"{self.work_dir}/tried"), ["a", "b"], "left_anti"), "rest"))

    def components(self) -> DataFrame:
        """``doc_id, n_shingles, component_id`` for every row of the documents."""
        roots = component_roots(self.links(), f"{self.work_dir}/components")
        placed = self._classes().join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
        least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        of_key = placed.join(least, "root").select("key", "component_id")
        rows = self.sets.select("doc_id", "n", F.when(F.col("n") > 0, F.col("key")).alias("key"))
        return rows.join(of_key, "key", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


    def firsts(self) -> DataFrame:
        """``doc_id, text_key`` of one document of each group, the first by id, and of all texts without words."""
        roots = component_roots(self.links(), f"{self.work_dir}/components").withColumnRenamed("node", "key")
        first = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_key")
        of_key = self.sets.where("n > 0").groupBy("key").agg(F.min(first).alias("first")).join(roots, "key", "left")
        of_group = of_key.groupBy(F.coalesce("root", "key").alias("root")).agg(F.min("first").alias("first"))
        return of_group.select("first.doc_id", "first.text_key").unionByName(self.sets.where("n = 0").select("doc_id", "text_key").distinct())


def key_of(ids: np.ndarray) -> int:
    return int.from_bytes(blake2b(ids.tobytes(), digest_size=8).digest(), "big", signed=True)


def near_duplicate_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest id that can be reached over links.  Null texts
    and texts without words have no n-grams and are linked with nothing.  Repeated
    rows get equal rows, rows without an id belong to the component of their text,
    other columns are ignored, and an empty table gives an empty result.
    """
    return NgramJoin(documents, new_run_dir(documents.sparkSession, "near-duplicates"), words, percent).components()


def without_near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of ``documents`` for each group of near duplicates, the first by id; ids may be null or repeated.

    Texts without words belong to no group; of those only exact repeats are dropped.
    """
    firsts = NgramJoin(documents, new_run_dir(documents.sparkSession, "near-duplicates"), words, percent).firsts()
    kept = firsts.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``folder``."""
    return near_duplicate_groups(read_documents(spark, folder))

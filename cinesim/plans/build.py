"""The offline build: raw exports to stored item, vector, score and neighbour tables.

A :class:`CatalogBuild` owns one run folder below the shared checkpoint
folder and builds each stored table at most once, on first use:

    movies + credits --join, clean, tag, stem--> items (pos, id, title, tags)
    items + stop terms --count--> term_counts --cut--> vocabulary, postings
    postings --tiled cosine--> similarity (src, dst, score), clustered by src
    similarity --binary16, zstd--> serving scores
    postings --tiled top-k--> neighbour tables

Every stored table is written and read back, so each later stage starts from
files: lineage stays short, and a lost executor never recomputes the stages
before the last written table.  The parameters and the stop list are stored first,
so a build opened from its files goes on exactly as it began.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesim.functions import nested
from cinesim.functions.precision import rounds_above_zero, to_half
from cinesim.functions.stemming import stem_document
from cinesim.operators import catalog, ranking, similarity, tags, vectors
from cinesim.operators.partitioning import dense_positions
from cinesim.sources import store
from cinesim.sources.tables import read_credits, read_movies, read_stop_terms

NESTED_COLUMNS = {"genres": False, "keywords": False, "cast": False, "crew": True}  # column -> needs 'job'


#: What the stored tables depend on, besides the exports and the stop list.
PARAMETERS = ("vocabulary_size", "k", "cast_names", "director_job", "left_out")


class InvalidNestedCells(ValueError):
    """Raised when a nested cell feeding the build cannot be decoded."""


class CatalogBuild:
    """Lazily built, written tables of one catalog build."""

    def __init__(
        self,
        spark: SparkSession,
        movies: DataFrame | None,
        credits: DataFrame | None,
        stop_terms: DataFrame | None = None,
        run_dir: str | None = None,
        vocabulary_size: int = vectors.DEFAULT_VOCABULARY_SIZE,
        k: int = ranking.DEFAULT_K,
        block: int = similarity.DEFAULT_BLOCK,
        cast_names: int = tags.DEFAULT_CAST_NAMES,
        director_job: str = tags.DEFAULT_DIRECTOR_JOB,
        left_out: str | None = None,
    ):
        self.spark = spark
        self.movies = movies
        self.credits = credits
        self._stop_terms = stop_terms
        self.run_dir = run_dir or store.new_run_dir(spark, "build")
        self.vocabulary_size = vocabulary_size
        self.k = k
        self.block = block
        self.cast_names = cast_names
        self.director_job = director_job
        self.left_out = left_out

    @classmethod
    def from_exports(cls, spark: SparkSession, base_dir: str, **kw) -> CatalogBuild:
        """A build over the Parquet exports found in ``base_dir``."""
        return cls(spark, read_movies(spark, base_dir), read_credits(spark, base_dir), read_stop_terms(spark, base_dir), **kw)

    @classmethod
    def open(cls, spark: SparkSession, run_dir: str, movies: DataFrame | None = None, credits: DataFrame | None = None, **kw) -> CatalogBuild:
        """A stored build, from its files alone; tables that it lacks are made from those that it has.

        Its parameters and stop list are the stored ones; other parameters in ``kw`` than
        those it was built with raise an error.  The exports are needed only to finish
        a build that was interrupted before its ``documents`` were written, and to merge new films.
        """
        if not store.is_stored(spark, f"{run_dir}/parameters"):
            raise ValueError(f"{run_dir} holds no stored build")
        parameters = json.loads(store.stored_table(spark, f"{run_dir}/parameters").first()[0])
        return cls(spark, movies, credits, run_dir=run_dir, **(parameters | kw))

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def _stored(self, name: str, make: Callable[[], DataFrame], compression: str = "zstd") -> DataFrame:
        self.stop_terms  # stored before any other table
        return store.stored_table(self.spark, self.path(name), make, compression)

    @cached_property
    def stop_terms(self) -> DataFrame:
        """The stored stop list.  The parameters are stored after it, so where they are found the list is whole."""
        given = self.spark.createDataFrame([], "term string") if self._stop_terms is None else self._stop_terms.select("term")
        stored = store.stored_table(self.spark, self.path("stop_terms"), lambda: given.coalesce(1))
        own = {name: getattr(self, name) for name in PARAMETERS}
        parameters = store.stored_table(self.spark, self.path("parameters"), lambda: self.spark.createDataFrame([(json.dumps(own),)], "parameters string").coalesce(1))
        built_with = {"left_out": None} | json.loads(parameters.first()[0])
        if built_with != own:
            raise ValueError(f"{self.run_dir} was built with {built_with}, not with {own}")
        return stored

    # -- items -------------------------------------------------------------

    @cached_property
    def documents(self) -> DataFrame:
        """Distinct cleaned joined rows with ``copies``, a validity flag and stemmed ``tags``.

        One narrow pass decodes the nested cells, builds and stems the tag
        document, and flags rows holding a cell that cannot be decoded (those
        get no tags, so a bad cell never raises half-way through a task).
        """

        def make() -> DataFrame:
            if self.movies is None or self.credits is None:
                raise ValueError(f"{self.run_dir} holds no finished documents table, and no exports were given to make it")
            joined = catalog.cleaned_join(self.movies, self.credits)
            return tag_documents(joined, self.cast_names, self.director_job, self.left_out)

        return self._stored("documents", make)

    def check_nested_cells(self) -> None:
        """Write the undecodable cells feeding the build to a quarantine table and stop if any."""
        bad = self.documents.where(F.col("_invalid"))
        if bad.limit(1).count() == 0:
            return
        cells = None
        for c, need_job in NESTED_COLUMNS.items():
            part = bad.where(nested.invalid_cell(F.col(c), need_job)).select(
                F.lit("movies" if c in ("genres", "keywords") else "credits").alias("source"),
                F.col("id" if c in ("genres", "keywords") else "movie_id").alias("row_id"),
                F.lit(c).alias("column_name"),
            )
            cells = part if cells is None else cells.unionByName(part)
        store.write_table(cells.distinct(), self.path("quarantine_nested_cells"))
        raise InvalidNestedCells(f"undecodable nested cells; see {self.path('quarantine_nested_cells')}")

    @cached_property
    def join_report(self) -> DataFrame:
        """``measure, value``: nulls per tag column of the joined rows before cleaning, and repeated rows after.

        Both come from per-title summaries of each export.  The report is
        written beside the item table.
        """
        nulls = {r["column_name"]: r["nulls"] for r in catalog.joined_null_counts(self.movies, self.credits).collect()}
        repeated = catalog.joined_duplicates(self.movies, self.credits).first()[0]
        report = [(f"nulls:{c}", int(nulls[c] or 0)) for c in catalog.TAG_INPUT_COLUMNS] + [("repeated_rows", int(repeated))]
        return store.write_table(self.spark.createDataFrame(report, "measure string, value bigint"), self.path("join_report"))

    @cached_property
    def items(self) -> DataFrame:
        """``pos, id, movie_id, title, tags``: one row per cleaned joined row.

        ``pos`` is dense, ``0 .. N-1``, in ``(id, movie_id)`` order; repeated
        joined rows are identical and take consecutive positions.
        """

        def make() -> DataFrame:
            self.check_nested_cells()
            numbered = dense_positions(self.documents, ["id", "movie_id"], copies_col="copies")
            return numbered.select(F.col("pos").cast("long"), "id", "movie_id", "title", "tags").sortWithinPartitions("pos")

        return self._stored("items", make)

    @cached_property
    def positions(self) -> DataFrame:
        """``pos, id, movie_id, title`` of the items, numbered from the keys alone while there are no tags."""
        columns = ["pos", "id", "movie_id", "title"]
        if "items" in self.__dict__ or store.is_stored(self.spark, self.path("items")):
            return self.items.select(*columns)

        def make() -> DataFrame:
            keys = self._stored("item_keys", lambda: catalog.joined_keys(self.movies, self.credits))
            return dense_positions(keys, ["id", "movie_id"], copies_col="copies").select(F.col("pos").cast("long"), *columns[1:])

        return self._stored("positions", make)

    @cached_property
    def n_items(self) -> int:
        """The number of items, for plans that count on dense positions."""
        n, last = self.items.agg(F.count(F.lit(1)), F.max("pos")).first()
        if n and last != n - 1:
            raise ValueError(f"films were withdrawn from {self.run_dir}: it serves its stored tables, but new ones need a new build")
        return n

    def without(self, column: str) -> CatalogBuild:
        """A build of the same items whose tags leave out one of the metadata columns."""
        own = {name: getattr(self, name) for name in PARAMETERS} | {"left_out": column}
        other = CatalogBuild(self.spark, self.movies, self.credits, self.stop_terms, block=self.block, **own)
        cells = self.documents.drop("_invalid", "tags")
        other.documents = other._stored("documents", lambda: tag_documents(cells, self.cast_names, self.director_job, column))
        return other

    # -- vectors -----------------------------------------------------------

    @cached_property
    def term_counts(self) -> DataFrame:
        return self._stored("term_counts", lambda: vectors.term_counts(self.items, self.stop_terms))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self._stored("vocabulary", lambda: vectors.top_vocabulary(self.term_counts, self.vocabulary_size).coalesce(1))

    @cached_property
    def postings(self) -> DataFrame:
        return self._stored("postings", lambda: vectors.postings(self.term_counts, self.vocabulary).sortWithinPartitions("pos", "term_id"))

    # -- scores ------------------------------------------------------------

    @cached_property
    def similarity(self) -> DataFrame:
        """Full-precision scores of all positive pairs, clustered by ``src`` for lookups."""

        def make() -> DataFrame:
            scores = similarity.tiled_pair_scores(self.postings, self.n_items, self.block)
            return similarity.cluster_by_src(scores, self.n_items)

        return self._stored("similarity", make)

    @cached_property
    def half_similarity(self) -> DataFrame:
        """Serving copy: scores rounded to binary16, pairs rounding to 0 omitted, zstd-compressed.

        A narrow rewrite of the stored table, so it keeps its clustering by ``src``.
        """

        def make() -> DataFrame:
            return self.similarity.where(rounds_above_zero(F.col("score"))).select("src", "dst", to_half(F.col("score")).alias("score"))

        return self._stored("similarity_half", make, compression="zstd")

    # -- neighbours --------------------------------------------------------

    def top(self, half: bool = False) -> DataFrame:
        """``src, dst, score, rank``: each seed's best ``k + 1`` items (rank 1..k+1), written.

        Computed from the tiles, so no table of all pairs is needed.
        """
        name = f"top_{'half' if half else 'full'}"
        if name not in self.__dict__:

            def make() -> DataFrame:
                cands = similarity.tiled_candidates(self.postings, self.n_items, self.k + 1, self.block, half=half)
                return similarity.top_per_seed(cands, self.n_items, self.k + 1)

            self.__dict__[name] = self._stored(name, make)
        return self.__dict__[name]

    def neighbours(self, skip: str = "first", half: bool = False) -> DataFrame:
        """``seed_pos, rank, dst_pos, id, title, score`` for every seed, written."""
        name = f"neighbours_{skip}_{'half' if half else 'full'}"
        if name not in self.__dict__:

            def make() -> DataFrame:
                ranked = ranking.attach_items(ranking.ranks_from_top(self.top(half), self.k, skip), self.items)
                return ranked.select("seed_pos", "rank", "dst_pos", "id", "title", "score").sortWithinPartitions("seed_pos", "rank")

            self.__dict__[name] = self._stored(name, make)
        return self.__dict__[name]

    def stored_neighbours(self, skip: str = "first") -> DataFrame:
        """Neighbours ranked on the stored half-precision scores (read back from the serving copy)."""
        top = similarity.top_per_seed(self.half_similarity, self.n_items, self.k + 1)
        return ranking.ranks_from_top(top, self.k, skip)

    def finish(self) -> DataFrame:
        """``table_name, rows, reused`` of the six tables that serve lookups, after making the missing ones."""
        tables = {
            "items": ("items", lambda: self.items),
            "vocabulary": ("vocabulary", lambda: self.vocabulary),
            "postings": ("postings", lambda: self.postings),
            "similarity": ("similarity", lambda: self.similarity),
            "serving_similarity": ("similarity_half", lambda: self.half_similarity),
            "neighbours": ("neighbours_first_full", lambda: self.neighbours()),
        }
        rows = []
        for name, (place, table) in tables.items():
            reused = store.is_stored(self.spark, self.path(place))
            rows.append((name, table().count(), reused))
        return self.spark.createDataFrame(rows, "table_name string, rows bigint, reused boolean")


def tag_documents(
    joined: DataFrame,
    cast_names: int = tags.DEFAULT_CAST_NAMES,
    director_job: str = tags.DEFAULT_DIRECTOR_JOB,
    left_out: str | None = None,
) -> DataFrame:
    """Joined rows with ``_invalid`` (an undecodable nested cell) and stemmed ``tags``.

    Each nested cell is decoded once (non-strictly) and read by both the check
    and the tag builder.
    """
    decoded = joined.select(
        "*", *[nested.decode_records(F.col(c), strict=False).alias(f"_{c}") for c in NESTED_COLUMNS]
    )
    invalid = F.lit(False)
    for c, need_job in NESTED_COLUMNS.items():
        invalid = invalid | nested.decoded_invalid(F.col(c), F.col(f"_{c}"), need_job)
    flagged = decoded.withColumn("_invalid", invalid)
    tokens = tags.tag_tokens(cast_names, director_job, {c: F.col(f"_{c}") for c in NESTED_COLUMNS}, left_out)
    unstemmed = F.when(~F.col("_invalid"), F.lower(F.array_join(tokens, " ")))
    return flagged.select(
        "id", "movie_id", "title", "overview", "genres", "keywords", "cast", "crew", "copies", "_invalid",
        stem_document(unstemmed).alias("tags"),
    )


def unstemmed_items(build: CatalogBuild) -> DataFrame:
    """``pos, id, title, tags`` with the lower-cased tag document before stemming."""
    docs = build.documents.drop("tags")
    with_tags = tags.with_unstemmed_tags(docs, cast_names=build.cast_names, director_job=build.director_job, left_out=build.left_out)
    keyed = with_tags.select("id", "movie_id", F.col("tags").alias("unstemmed"))
    return build.items.join(keyed, ["id", "movie_id"]).select("pos", "id", "title", F.col("unstemmed").alias("tags"))

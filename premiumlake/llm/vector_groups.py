"""Near-duplicate embeddings by product quantisation.

Vectors are put into coarse lists by their nearest centroid, and what is left
of them is coded in small parts, for each length of vectors on its own.  Each vector is compared with the members of
the lists near it: first by adding up distances looked up for their codes,
which with the known coding error rules out most, then by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.llm.components import connected_components
from premiumlake.sources.tables import checkpoint_dir

MIN_COSINE = 0.9
#: Vectors that centroids and codes are fitted on, at most; every vector is indexed.
SAMPLE = 20_000
#: Vectors of a list, on average.
LIST_SIZE = 200
MAX_LISTS = 4096
PARTS, CODES = 8, 64
#: A list is searched if a neighbour of the vector can be in it unless the neighbour lies further towards
#: the list than so many standard deviations of a random direction.
REACH = 3.0
#: Members, and vectors to compare with them, of one group; longer lists are split into more groups.
MEMBERS, SEEKERS = 4096, 16384


def _kmeans(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    rng = np.random.default_rng(0)
    centers = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        near = nearest(points, centers)
        size = np.bincount(near, minlength=len(centers))
        sums = np.stack([np.bincount(near, column, len(centers)) for column in points.T], axis=1)
        centers = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centers)
    return centers.astype(np.float32)


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half = (centers * centers).sum(axis=1) / 2
    return np.concatenate([np.argmax(points[i:i + 4096] @ centers.T - half, axis=1)
                           for i in range(0, len(points), 4096)] or [np.zeros(0, int)])


@dataclass
class Quantiser:
    """Centroids of the coarse lists, and the codebook of each part of a residual."""

    centroids: np.ndarray
    books: list[np.ndarray]

    def encode(self, vectors: np.ndarray, home: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the parts of each vector of list ``home``, and the length of the coding error."""
        left, codes = vectors - self.centroids[home], []
        parts = np.array_split(left, len(self.books), axis=1)
        for part, book in zip(parts, self.books):
            codes.append(nearest(part, book))
            part -= book[codes[-1]]
        return np.stack(codes), np.sqrt((left * left).sum(axis=1))

    def products(self, seekers: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Dot products of whole vectors with coded ones, added up from tables."""
        total = np.repeat((seekers @ self.centroids[home])[:, None], codes.shape[1], axis=1)
        for part, book, code in zip(np.array_split(seekers, len(self.books), axis=1), self.books, codes):
            total += (part @ book.T)[:, code]
        return total

    def lists(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest list of each vector, and which lists can hold its neighbours."""
        c, home = self.centroids, nearest(vectors, self.centroids)
        apart = np.sqrt(np.maximum((c * c).sum(1)[:, None] + (c * c).sum(1) - 2 * c @ c.T, 1e-12))
        far = (c * c).sum(axis=1) - 2 * vectors @ c.T
        border = (far - far[np.arange(len(far)), home][:, None]) / (2 * apart[home])  # to the border with each list
        margin = REACH * np.sqrt((2 - 2 * MIN_COSINE) / vectors.shape[1])
        near = border <= min(margin, np.sqrt(2 - 2 * MIN_COSINE))
        near[np.arange(len(near)), home] = True
        return home, near


def fit_quantiser(sample: np.ndarray, total: int) -> Quantiser:
    """Fit lists for ``total`` unit vectors on a sample of them."""
    centroids = _kmeans(sample, int(min(max(total // LIST_SIZE, 1), MAX_LISTS)))
    left = sample - centroids[nearest(sample, centroids)]
    return Quantiser(centroids, [_kmeans(part, CODES) for part in np.array_split(left, min(PARTS, left.shape[1]), axis=1)])


def unit_vectors(lists: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision; the lists have equal lengths."""
    rows = lists.flatten().to_numpy().astype(float).reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def search_group(table: pa.Table, index: Quantiser) -> pa.Table:
    """``a``, ``b`` and ``n`` for one group of members and seekers of one list.

    Each seeker (``a``) with linked members gets their number ``n`` and the
    smallest id ``b`` that these links connect it to; rows without ``n`` connect
    members, so that the rows connect all that is linked.
    """
    home = table["list"][0].as_py()
    seeks = table["seeks"].to_numpy()
    ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
    vectors = unit_vectors(table["embedding"].combine_chunks())
    member, member_ids = vectors[~seeks], ids[~seeks]
    codes, error = index.encode(member.astype(np.float32), home)
    label, out = member_ids.copy(), []
    rows = max(1, (1 << 19) // max(len(member), 1))
    seekers, seeker_ids = vectors[seeks], ids[seeks]
    for at in range(0, len(seekers) if len(member) else 0, rows):
        part, part_ids = seekers[at:at + rows], seeker_ids[at:at + rows]
        i, j = np.nonzero(index.products(part.astype(np.float32), codes, home) + error >= MIN_COSINE - 1e-4)
        exact = np.concatenate([np.einsum("ij,ij->i", part[i[k:k + 65536]], member[j[k:k + 65536]])
                                for k in range(0, len(i), 65536)] or [np.zeros(0)])
        linked = (exact >= MIN_COSINE) & (part_ids[i] != member_ids[j])
        i, j = i[linked], j[linked]
        if not len(i):
            continue
        old, own = label.copy(), part_ids.copy()
        while True:
            was = own.copy()
            np.minimum.at(own, i, label[j])
            np.minimum.at(label, j, own[i])
            if (own == was).all():
                break
        some = np.bincount(i, copies[~seeks][j], len(part))
        hit, moved = some > 0, old != label
        joined = np.unique(np.stack([old[moved], label[moved]]), axis=1)
        out.append((np.append(part_ids[hit], joined[0]), np.append(own[hit], joined[1]),
                    np.append(some[hit], np.zeros(joined.shape[1]))))
    a, b, n = (np.concatenate([x[k] for x in out] or [np.zeros(0)]) for k in range(3))
    kind = table["vec_id"].type
    return pa.table({"a": pa.array(a.astype(np.int64)).cast(kind), "b": pa.array(b.astype(np.int64)).cast(kind),
                     "n": pa.array(n.astype(np.int64))})


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Group the rows of ``vectors`` (vec_id, embedding) by links of at least MIN_COSINE.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable) and ``kept`` (whether that is its own).  A
    vector that is null, empty or zero, or has null, infinite or NaN components,
    is linked with nothing, and so are rows without an id.  Only vectors of
    equal length are compared.  Equal vectors are searched for once and count
    as links of each other.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    number = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    rows = vectors.select("vec_id", F.col("embedding").cast(f"array<{number}>").alias("embedding"))
    sound = rows.where(F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0))
    distinct = (sound.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                .withColumn("width", F.size("embedding")).checkpoint())
    indexes = {}
    for width, total in distinct.groupBy("width").count().where("count > 1").collect():  # a single vector has no neighbour
        sample = distinct.where(F.col("width") == width).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
        indexes[width] = fit_quantiser(unit_vectors(sample["embedding"].combine_chunks()).astype(np.float32), total)
    if indexes:
        found = _search(distinct, indexes).checkpoint()
    else:
        found = distinct.select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b"), F.lit(0).alias("n"))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("links"))
    groups = connected_components(found.select("a", "b"))
    named = (distinct.join(links, distinct["vec_id"] == links["first"], "left")
             .join(groups, distinct["vec_id"] == groups["node"], "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    alone = F.when(F.col("vec_id").isNull(), None)
    return rows.join(named, "embedding", "left").select(
        "vec_id", alone.otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        alone.otherwise(F.coalesce("component_id", "vec_id")).alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _search(distinct: DataFrame, indexes: dict[int, Quantiser]) -> DataFrame:
    """Send each vector to its own list as a member and to all near lists as a seeker, and search these.

    ``indexes`` has the lists of each length of vectors; those of other lengths are not searched.
    """
    id_type, vector_type = (distinct.schema[c].dataType.simpleString() for c in ("vec_id", "embedding"))
    sent = distinct.sparkSession.sparkContext.broadcast(indexes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width, at in ((w, i) for w in np.unique(widths).tolist() if w in sent.value
                              for i in range(0, np.count_nonzero(widths == w), 2048)):
                some = batch.take(pa.array(np.flatnonzero(widths == width)[at:at + 2048]))
                home, near = sent.value[width].lists(unit_vectors(some["embedding"]).astype(np.float32))
                row, to = np.nonzero(near)
                row, to = np.append(np.arange(len(home)), row), np.append(home, to)
                seeks = np.arange(len(row)) >= len(home)
                moved = some.select(["width", "vec_id", "copies", "embedding"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(to.astype(np.int32)), pa.array(seeks), *moved.columns],
                                                 ["list", "seeks", "width", "vec_id", "copies", "embedding"])

    placed = distinct.mapInArrow(place, f"list int, seeks boolean, width int, vec_id {id_type}, copies long, embedding {vector_type}")
    size = (placed.groupBy("width", "list").agg(
        F.ceil(F.count_if(~F.col("seeks")) / MEMBERS).cast("int").alias("members"),
        F.ceil(F.count_if("seeks") / SEEKERS).cast("int").alias("seekers")))
    # A list has a group for each pair of a block of members and one of seekers.
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("seeks"), F.col("seekers")).otherwise(F.col("members"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("seeks"), F.col("members")).otherwise(F.col("seekers")) - 1))
    grouped = (placed.join(F.broadcast(size), ["width", "list"])  # one row for each of at most MAX_LISTS lists of a length
               .where("members > 0").select("*", own.alias("own"), other.alias("other"))
               .withColumn("block", F.when(F.col("seeks"), F.struct(F.col("other").alias("m"), F.col("own").alias("s")))
                           .otherwise(F.struct(F.col("own").alias("m"), F.col("other").alias("s"))))
               .select("width", "list", "block.m", "block.s", "seeks", "vec_id", "copies", "embedding"))
    return grouped.groupBy("width", "list", "m", "s").applyInArrow(
        lambda table: search_group(table, sent.value[table["width"][0].as_py()]), f"a {id_type}, b {id_type}, n long")


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))

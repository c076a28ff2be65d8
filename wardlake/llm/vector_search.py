"""Nearest vectors by cosine, from an inverted-list index whose candidates are dropped after a few of their dimensions.

Vectors are scaled to length one and turned by a random rotation, which spreads what tells two of them apart evenly over
all dimensions. The squared distance over the first d of D dimensions, times D/d, then estimates the whole one. Each
probed list is scanned in blocks of dimensions; after each block a candidate goes on only while its estimate doesn't
exceed the distance to beat by more than chance allows. Candidates that last are compared in full, on the original
numbers.

The lists come from k-means on a sample, as does the number of lists that a search has to probe: as many as held nearly
all true neighbours of the sample's own vectors. All vectors are indexed. Equal vectors are searched and compared once.
Lists are dealt over bins of bounded size, a large one over several, and a task keeps one bin while searches stream by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.components import store

#: Most vectors that the index is fitted on, most of them that a search takes its first distance to beat from, most
#: lists, vectors in a bin, and the share of true neighbours in the sample that probed lists have to hold.
SAMPLE, FIRST_LOOK, MOST_LISTS, BIN, HELD = 16_384, 2_048, 1_024, 16_384, 0.98
#: How many times the wanted neighbours a search knows to lie within the first distance to beat.
SPARE = 4
#: Dimensions of a block, and how many standard errors an estimate may lie above the distance to beat.
BLOCK, ERRORS = 16, 2.1
_KEY = ["key_a", "key_b"]


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows, scaled by a power of two so that no square overflows; shorter ones end in zeros."""
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), dims))
    rows[np.arange(dims) < length[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to each of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


@dataclass
class Index:
    """What a sample tells about all vectors: the rotation, the lists' centres, how many lists to probe, and some of the
    sample's vectors."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    seen: np.ndarray

    def turned(self, rows: np.ndarray) -> np.ndarray:
        return ((rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ self.rotation).astype(np.float32)

    def probed(self, turned: np.ndarray) -> np.ndarray:
        """Whether a search for each row probes each list."""
        distance = _squares(turned, self.centres)
        return distance <= np.partition(distance, self.probes - 1, axis=1)[:, self.probes - 1, None]


def fit_index(sample: np.ndarray, lists: int, k: int) -> Index:
    """Fit an index of ``lists`` lists at most to the vectors in ``sample``, for searches of ``k`` neighbours."""
    rng = np.random.default_rng(11)
    index = Index(np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0], sample[:0], 1, sample[:0])
    turned = index.turned(sample)
    index.seen = turned[:FIRST_LOOK]
    index.centres = turned[rng.permutation(len(turned))[:lists]]
    for _ in range(10):
        nearest = _squares(turned, index.centres).argmin(axis=1)
        sums = np.zeros_like(index.centres)
        np.add.at(sums, nearest, turned)
        size = np.bincount(nearest, minlength=len(sums))
        index.centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], index.centres).astype(np.float32)
    if len(turned) > k:
        home = _squares(turned, index.centres).argmin(axis=1)
        distance = _squares(index.seen, turned)
        np.fill_diagonal(distance, np.inf)
        true = np.argpartition(distance, k - 1, axis=1)[:, :k]
        place = _squares(index.seen, index.centres).argsort(axis=1).argsort(axis=1)
        index.probes = 1 + int(np.quantile(np.take_along_axis(place, home[true], axis=1), HELD, method="higher"))
    return index


def _best(search: np.ndarray, score: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best scores of each search, ties to the smaller id."""
    order = np.lexsort((least, -score, search))
    searches = search[order]
    first = np.searchsorted(searches, searches)
    return order[np.arange(len(order)) - first < k]


def scan(index: Index, bin_rows: dict, queries: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search a bin: places of the query and of the vector, and the cosine, for the ``k`` best of each query."""
    dims = index.rotation.shape[0]
    turned, vectors = queries["turned"], bin_rows["turned"]
    beat = queries["beat"].copy()
    probed = index.probed(turned)
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for number in np.unique(bin_rows["list"]):
        searches, places = np.flatnonzero(probed[:, number]), np.flatnonzero(bin_rows["list"] == number)
        partial = _squares(turned[searches, :BLOCK], vectors[places, :BLOCK])
        seen = min(BLOCK, dims)
        query, vector = np.nonzero(partial * (dims / seen) <= _limit(beat[searches], seen, dims)[:, None])
        partial, query, vector = partial[query, vector], searches[query], places[vector]
        while seen < dims:
            block = slice(seen, seen + BLOCK)
            partial = partial + ((turned[query, block] - vectors[vector, block]) ** 2).sum(axis=1)
            seen = min(seen + BLOCK, dims)
            stays = partial * (dims / seen) <= _limit(beat[query], seen, dims)
            partial, query, vector = partial[stays], query[stays], vector[stays]
        cosine = np.einsum("ij,ij->i", queries["full"][query], bin_rows["full"][vector])
        cosine /= queries["norm"][query] * bin_rows["norm"][vector]
        query, vector, cosine = (np.concatenate(pair) for pair in zip(found, (query, vector, cosine)))
        kept = _best(query, cosine, bin_rows["least"][vector], k)
        found = query[kept], vector[kept], cosine[kept]
        full = np.flatnonzero(np.bincount(found[0], minlength=len(beat)) == k)
        last = np.searchsorted(found[0], full, side="right") - 1
        beat[full] = np.minimum(beat[full], 2 - 2 * found[2][last])
    return found


def _limit(beat: np.ndarray, seen: int, dims: int) -> np.ndarray:
    """The estimate from ``seen`` dimensions above which a candidate is given up. The last test only leaves room for
    rounding."""
    return beat * (1 + ERRORS / np.sqrt(seen)) ** 2 + 1e-5 if seen < dims else beat + 1e-5


def _floats(column: pa.Array, kind: type, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, dims)


_SCANNED = "bin int, query boolean, key_a long, key_b long, list int, ids array<long>, beat double, turned binary, full binary"


def _describe(index: Index, query: bool, k: int, bins: dict | None = None):
    """Rows for the scan. Vectors get their list, searches a distance that more than ``k`` vectors lie within."""
    dims = index.rotation.shape[0]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)):
                full = _matrix(part.column("vector"), dims)
                turned = index.turned(full)
                n, place = len(turned), np.arange(len(turned))
                home, beat = np.zeros(n, np.int32), np.full(n, np.inf)
                if query:
                    if len(index.seen) >= SPARE * k:
                        beat = np.partition(_squares(turned, index.seen), SPARE * k - 1, axis=1)[:, SPARE * k - 1] + 1e-4
                    to = [np.unique(np.concatenate([bins[number] for number in np.flatnonzero(row)])) for row in index.probed(turned)]
                    place, target = np.repeat(place, [len(t) for t in to]), np.concatenate(to)
                else:
                    home = _squares(turned, index.centres).argmin(axis=1).astype(np.int32)
                    target = np.zeros(n, np.int32)
                turned_rows, full_rows = ([row.tobytes() for row in rows] for rows in (turned, full))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(target.astype(np.int32)),
                        pa.array([query] * len(place), pa.bool_()),
                        *[part.column(name).take(pa.array(place)) for name in _KEY],
                        pa.array(home[place]),
                        part.column("ids").take(pa.array(place)),
                        pa.array(np.asarray(beat, float)[place]),
                        pa.array([turned_rows[i] for i in place], pa.binary()),
                        pa.array([full_rows[i] for i in place], pa.binary()),
                    ],
                    names=[field.split()[0] for field in _SCANNED.split(", ")],
                )

    return describe


def _search(index: Index, k: int):
    """Scan bins in rows ordered by bin, its vectors first."""
    dims = index.rotation.shape[0]

    def read(rows: pa.Table) -> dict:
        full = _floats(rows.column("full"), np.float64, dims)
        return {"turned": _floats(rows.column("turned"), np.float32, dims), "full": full, "norm": np.linalg.norm(full, axis=1),
                "beat": rows.column("beat").to_numpy(), "list": rows.column("list").to_numpy()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, vectors = None, [], None
        for batch in batches:
            number = batch.column("bin").to_numpy()
            query = batch.column("query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(query.astype(int)) != 0)) + 1
            edges = [0, *cuts, len(number)] if len(number) else [0]
            for start, end in zip(edges, edges[1:]):
                if number[start] != current:
                    current, waiting, vectors = number[start], [], None
                if not query[start]:
                    waiting.append(batch.slice(start, end - start))
                    continue
                if not waiting:
                    continue
                if vectors is None:
                    table = pa.Table.from_batches(waiting)
                    ids = table.column("ids").combine_chunks()
                    vectors = read(table) | {"ids": ids, "least": np.array([i[0] for i in ids.to_pylist()])}
                for at in range(start, end, 512):
                    part = pa.Table.from_batches([batch.slice(at, min(512, end - at))])
                    query_at, vector_at, cosine = scan(index, vectors, read(part), k)
                    yield pa.RecordBatch.from_arrays(
                        [*[part.column(c).combine_chunks().take(pa.array(query_at)) for c in _KEY],
                         pa.array(cosine), vectors["ids"].take(pa.array(vector_at))],
                        names=[*_KEY, "score", "ids"],
                    )

    return search


def _bins(sizes: dict[int, int], lists: int) -> dict[int, list[int]]:
    """The bins of each list: small lists share one, a large one has several."""
    bins, number, room = {}, 0, BIN
    for name in range(lists):
        size = sizes.get(name, 0)
        if size > room and room < BIN:
            number, room = number + 1, BIN
        pieces = max(1, -(-size // BIN))
        bins[name] = list(range(number, number + pieces))
        number, room = (number + pieces, BIN) if pieces > 1 else (number, room - size)
    return bins


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query``, an expression over ``vec_id``, picks the queries, which are
    compared with every row but their own. Equal scores go to the smaller id. A query has fewer than ``k`` rows only if
    there are fewer candidates. Vectors that are NULL, empty or zero, or hold a NULL, NaN or infinite number take no part,
    as rows without an id don't; a shorter vector counts as ending in zeros. Neighbours are found with high probability
    rather than certainty; scores are exact.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & usable)
    rows = rows.withColumns({name: F.xxhash64(F.lit(name), "vector") for name in _KEY})

    smallest = F.row_number().over(Window.partitionBy(*_KEY).orderBy("vec_id"))
    members = rows.withColumn("place", smallest).where(F.col("place") <= k + 1)
    groups = members.groupBy(*_KEY).agg(F.array_sort(F.collect_list("vec_id")).alias("ids"), F.first("vector").alias("vector"))
    groups = store(groups, "different-vectors")
    count, dims = groups.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    share = int(min(1.0, SAMPLE / count) * (1 << 30))
    sample = groups.where(F.pmod("key_a", F.lit(1 << 30)) <= share).select("vector").toArrow()
    index = fit_index(_matrix(sample.column(0).combine_chunks(), dims), min(MOST_LISTS, int(count**0.5)), k)

    indexed = store(groups.mapInArrow(_describe(index, False, k + 1), _SCANNED), "vector-index")
    bins = _bins({r["list"]: r["count"] for r in indexed.groupBy("list").count().collect()}, len(index.centres))
    places = F.lit([bins[name][0] for name in range(len(bins))])[F.col("list")]
    pieces = F.lit([len(bins[name]) for name in range(len(bins))])[F.col("list")]
    dealt = indexed.withColumn("bin", (places + F.pmod("key_b", pieces)).cast("int"))

    def look_up(wanted: DataFrame, index: Index) -> DataFrame:
        searches = wanted.mapInArrow(_describe(index, True, k + 1, bins), _SCANNED)
        tasks = max(max(b) for b in bins.values()) + 1
        in_bins = dealt.unionByName(searches).repartition(tasks, "bin").sortWithinPartitions("bin", "query")
        found = in_bins.mapInArrow(_search(index, k + 1), "key_a long, key_b long, score double, ids array<long>")
        best = F.row_number().over(Window.partitionBy(*_KEY).orderBy(F.desc("score"), F.col("ids")[0]))
        hits = found.withColumn("place", best).where(F.col("place") <= k + 1).select(*_KEY, "score", F.explode("ids").alias("vec_id"))
        ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("cost"), "vec_id")))
        return store(hits.groupBy(*_KEY).agg(ordered.alias("hits")), "vector-hits")

    queries = rows.where(is_query).select("vec_id", *_KEY)
    wanted = groups.join(queries.select(*_KEY).distinct(), _KEY, "left_semi")
    hits = look_up(wanted, index)
    members_in_all = groups.agg(F.sum(F.size("ids"))).first()[0]
    enough = hits.where(F.size("hits") >= min(k + 1, members_in_all))
    short = wanted.join(enough, _KEY, "left_anti")
    if not short.isEmpty():  # too few neighbours in the probed lists: search all of them, without a distance to beat
        hits = enough.unionByName(look_up(short, replace(index, probes=len(index.centres), seen=index.seen[:0])))
    answers = queries.withColumnRenamed("vec_id", "query_id").join(hits, _KEY)
    others = F.slice(F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score")
    )

"""Blocked k-nearest-neighbour search.

Exact nearest-neighbour search must score every query against every candidate
that shares its key, but it need not *emit* or *move* those pairs.
:func:`block_top_k` packs vectors into compressed blocks, moves each block once, and lets
every block of queries meet every block of candidates in a Cartesian product, which
reads blocks again instead of writing copies.  A task keeps the best ``k`` found so far for one
block of queries while candidates stream past it, each block scored as a NumPy matrix
product.  So what is written grows with the vectors and results, not with their pairs.

Keys keep apart what must not be compared: with ``(model, dim)`` vectors of another model
or length never meet.  For inverted-file search both sides also list *cells*, and only
vectors with a cell in common are scored; a vector is not copied for its cells.

Order within a query is by distance rounded to 9 decimals, then by candidate id.
Distances are squared Euclidean in float64; the matrix-product shortcut only
preselects, and the kept candidates' distances are recomputed element-wise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from docsift.io import cut_lineage, ship_package, write_once

ROUND = 9
SLACK = 1e-7
# Vectors and results of the queries, and vectors of the candidates, that one task is given.
HELD_BYTES = 128 << 20
# Queries in one block.
BLOCK = 4096
# Distances computed at once, and exact ones recomputed at once.
TILE_CELLS = 1 << 21
PAIRS = 1 << 15
# Fewer comparisons than this are not worth a task of their own.
TASK_PAIRS = 1 << 22


def stack(vectors) -> np.ndarray:
    if len(vectors) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in vectors])


def joined_frames(parts: list[dict], columns: list[str]) -> pd.DataFrame:
    """One frame of the ``columns`` of all ``parts``; a single value in a part stands for each of its rows."""
    if not parts:
        return pd.DataFrame(columns=columns, dtype=object)
    sizes = [max(np.size(v) for v in part.values()) for part in parts]
    filled = {c: np.concatenate([np.broadcast_to(np.asarray(part[c]), n)
                                 for part, n in zip(parts, sizes, strict=True)]) for c in columns}
    return pd.DataFrame({c: pd.Series(v.tolist(), dtype=object if v.dtype.kind in "OU" else v.dtype) for c, v in filled.items()})


def _vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _cells(column: pa.Array) -> dict[int, np.ndarray]:
    """The rows that list each cell."""
    owner, cells = column.value_parent_indices().to_numpy(), column.flatten().to_numpy()
    if not len(cells):
        return {}
    order = np.argsort(cells, kind="stable")
    names, first = np.unique(cells[order], return_index=True)
    return dict(zip(names.tolist(), np.split(owner[order], first[1:]), strict=True))


class _Block:
    """A packed block: names and vectors, the ids that decide between equal distances, and rows by cell."""

    def __init__(self, packed: pa.Scalar):
        batch = unpacked(packed)
        # A vector with NaN or infinity is at no distance from any other.
        sound = np.isfinite(_vectors(batch.column("_vec"))).all(axis=1)
        if not sound.all():
            batch = batch.filter(pa.array(sound))
        self.names = np.stack([batch.column(c).to_numpy() for c in ("_s0", "_s1")], axis=1)
        self.vectors = _vectors(batch.column("_vec")) if len(batch) else np.zeros((0, 0))
        self.norms = (self.vectors * self.vectors).sum(1)
        self.ids = [c.to_numpy(zero_copy_only=False) for c in batch.column("_ids").flatten()]
        self.cells = _cells(batch.column("_cells")) if "_cells" in batch.schema.names else None


class _Nearest:
    """The best ``k`` candidates so far of a block of queries."""

    def __init__(self, k: int, asked: _Block):
        self.k, self.asked = k, asked
        self.reach = np.full(len(asked.vectors), np.inf)
        self.found: list[tuple[np.ndarray, ...]] = []
        self.waiting = 0

    def meet(self, held: _Block) -> None:
        """Score the candidates of ``held``, with cells only those that share one with a query."""
        if not len(held.vectors) or not len(self.asked.vectors):
            return
        if held.cells is None:
            self.offer(np.arange(len(self.asked.vectors)), held, np.arange(len(held.vectors)))
        else:
            for cell in self.asked.cells.keys() & held.cells.keys():
                self.offer(self.asked.cells[cell], held, held.cells[cell])
        if self.found:
            self.settle()

    def offer(self, rows: np.ndarray, held: _Block, those: np.ndarray) -> None:
        """Score ``those`` candidates for the queries ``rows``."""
        vectors, norms = held.vectors[those], held.norms[those]
        turned, longest = -2 * vectors.T, norms.max(initial=0)
        # What rounding can do to a distance from the matrix product grows with the squared norms.
        rounding = (vectors.shape[1] + 8) * 2 * np.finfo(vectors.dtype).eps
        step = max(1, TILE_CELLS // len(vectors))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            rough = self.asked.vectors[some] @ turned
            rough += norms
            own, reach = self.asked.norms[some], self.reach[some]
            slack = SLACK + rounding * (own.astype(np.float64) + longest)
            limit = reach - own + slack
            open_ends = np.flatnonzero(np.isinf(reach))
            if len(open_ends) and len(vectors) > self.k:
                limit[open_ends] = np.partition(rough[open_ends], self.k - 1, axis=1)[:, self.k - 1] + 2 * slack[open_ends]
            query, near = np.nonzero(rough <= limit[:, None])
            query, near = some[query], those[near]
            for part in range(0, len(query), PAIRS):
                q, c = query[part : part + PAIRS], near[part : part + PAIRS]
                apart = ((held.vectors[c].astype(np.float64) - self.asked.vectors[q]) ** 2).sum(1)
                self.found.append((q, apart, held.names[c], *(i[c] for i in held.ids)))
                self.waiting += len(q)
                if self.waiting > max(PAIRS, 2 * len(self.reach) * self.k):
                    self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        """Keep the best ``k`` of each query: ``(query, distance, name, ids...)``."""
        query, apart, names, *ids = (np.concatenate(c) for c in zip(*self.found, strict=True))
        order = np.lexsort([names[:, 1], names[:, 0], *reversed(ids), np.round(apart, ROUND), query])
        # Two vectors can share several cells.
        again = (query[order][1:] == query[order][:-1]) & (names[order][1:] == names[order][:-1]).all(axis=1)
        order = order[np.r_[True, ~again]]
        first = np.searchsorted(query[order], np.arange(len(self.reach)))
        place = np.arange(len(order)) - first[query[order]]
        kept = order[place < self.k]
        last = order[place == self.k - 1]
        self.reach[query[last]] = apart[last] + 10.0**-ROUND
        self.found, self.waiting = [tuple(c[kept] for c in (query, apart, names, *ids))], 0
        return self.found[0]

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self.found:
            query, apart, names, *_ = self.settle()
            asked = self.asked.names[query]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (asked[:, 0], asked[:, 1], names[:, 0], names[:, 1], apart)],
                                             ["_q0", "_q1", "_c0", "_c1", "distance"])


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpacked(block: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def pack_rows(rows: DataFrame, most: int) -> DataFrame:
    """``_key, _block``: compressed blocks of at most ``most`` rows, all of one key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), most):
                yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([_packed(batch.slice(at, most))])], ["_key", "_block"])

    return rows.mapInArrow(run, "_key long, _block binary")


def meetings(asked: DataFrame, held: DataFrame, q_parts: int, c_parts: int) -> DataFrame:
    """``_number, _asked, _held``: every block of ``asked`` with every block of ``held`` that has its ``_key``.

    The Cartesian product reads the parts of both sides once for each pair of them and writes no copies.  In
    a task the rows of one block of ``asked`` follow each other."""
    numbered = asked.select(F.monotonically_increasing_id().alias("_number"), "_key", F.col("_block").alias("_asked")).repartition(q_parts)
    other = held.withColumnRenamed("_block", "_held").repartition(c_parts)
    return numbered.join(other.hint("shuffle_replicate_nl"), "_key").select("_number", "_asked", "_held")


def _pack(most: int):
    """Vectors to compressed blocks of at most ``most`` vectors of one key.  Of equal vectors in a batch the first id stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            spot = np.stack([batch.column(c).to_numpy() for c in ("_key", "_s0", "_s1")])
            ids = [c.to_numpy(zero_copy_only=False) for c in batch.column("_ids").flatten()]
            order = np.lexsort([*reversed(ids), *spot[::-1]])
            order = order[np.r_[True, (np.diff(spot[:, order]) != 0).any(axis=0)]]
            keys = spot[0][order]
            for rows in np.split(order, np.flatnonzero(np.diff(keys)) + 1):
                for part in np.array_split(rows, -(-len(rows) // most)):
                    block = _packed(batch.take(pa.array(part)))
                    yield pa.RecordBatch.from_arrays([pa.array([spot[0][part[0]]]), pa.array([block])], ["_key", "_block"])

    return run


def _search(k: int):
    """Pairs of blocks, those of one block of queries together, to the best ``k`` candidates of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, best = None, None
        for batch in batches:
            for at, asked, held in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                if at != number:
                    if best:
                        yield from best.rows()
                    number, best = at, _Nearest(k, _Block(asked))
                best.meet(_Block(held))
        if best:
            yield from best.rows()

    return run


def block_pairs(queries: DataFrame, candidates: DataFrame, keys: list[str], *, query_id: str, cand_ids: list[str],
                max_queries: int = 1024, max_candidates: int = 4096) -> PandasCogroupedOps:
    """Every block of queries beside every block of candidates that shares its ``keys``, ready for ``applyInPandas``."""
    spark = queries.sparkSession
    ship_package(spark)
    # Both sides are read three times below (counts, block assignment); write
    # them once to the shared checkpoint folder so upstream work such as
    # embedding runs once and a lost executor does not redo it.
    q = cut_lineage(queries)
    c = cut_lineage(candidates)

    # One row per key: how many query and candidate blocks it needs.
    qn = q.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nq"))
    cn = c.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nc"))
    grid = qn.join(cn, keys).select(
        *keys,
        F.ceil(F.col("_nq") / F.lit(max_queries)).cast("int").alias("_qblocks"),
        F.ceil(F.col("_nc") / F.lit(max_candidates)).cast("int").alias("_cblocks"),
    )
    qb = q.join(grid, keys).select(
        *q.columns,
        F.pmod(F.xxhash64(query_id), F.col("_qblocks")).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.col("_cblocks") - 1)).alias("_cb"),
    )
    cb = c.join(grid, keys).select(
        *c.columns,
        F.pmod(F.xxhash64(*cand_ids), F.col("_cblocks")).cast("int").alias("_cb"),
        F.explode(F.sequence(F.lit(0), F.col("_qblocks") - 1)).alias("_qb"),
    )
    block_keys = [*keys, "_qb", "_cb"]
    # Spread block pairs over a fixed number of tasks.  An explicit partition
    # count is not coalesced by adaptive execution, which would otherwise pack
    # every small-but-CPU-heavy block pair into one task.
    grid = cut_lineage(grid)
    pairs = grid.agg(F.sum(F.col("_qblocks") * F.col("_cblocks"))).first()[0] or 1
    cap = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)
    n = int(max(1, min(pairs, cap)))
    return qb.repartition(n, *block_keys).groupBy(*block_keys).cogroup(cb.repartition(n, *block_keys).groupBy(*block_keys))


def _spots(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """``vectors`` with two independent hashes, ``_s0`` and ``_s1``, of keys and vector; rows without either go."""
    there = F.lit(True)
    for name in (*keys, "_vec"):
        there &= F.col(name).isNotNull()
    return vectors.where(there).select("*", F.xxhash64(*keys, "_vec").alias("_s0"), F.xxhash64(F.lit(1), *keys, "_vec").alias("_s1"))


def _blocks(asked: DataFrame, held: DataFrame, keys: list[str], k: int, max_queries: int) -> tuple[DataFrame, tuple]:
    """``(keys, _nq, _nc, _qblocks, _cblocks)`` of each key: its queries and candidates and into how many parts they
    are dealt; and the largest of each over all keys."""
    spark = asked.sparkSession
    width = 8 if "double" in asked.schema["_vec"].dataType.simpleString() else 4
    qn = asked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nq"), F.max(F.size("_vec")).alias("_dim"))
    cn = held.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nc"))
    sizes = cut_lineage(qn.join(cn, keys))
    tasks = 3 * spark.sparkContext.defaultParallelism
    total = sizes.agg(F.sum(F.col("_nq").cast("double") * F.col("_nc"))).first()[0] or 1.0
    pairs = F.col("_nq").cast("double") * F.col("_nc")
    # Enough pairs of parts for all cores, unless they become too small to be worth a task.
    wanted = F.greatest(F.lit(1.0), F.least(F.ceil(pairs * tasks / total), F.ceil(pairs / TASK_PAIRS)))
    most = F.greatest(F.lit(1), F.least(F.lit(max_queries), F.floor(F.lit(HELD_BYTES) / (width * F.col("_dim") + 64 * k))))
    fitting = F.ceil(F.col("_nc") * width * F.col("_dim") / F.lit(HELD_BYTES))
    balanced = F.least(F.round(F.sqrt(wanted * F.col("_nq") / F.col("_nc"))), wanted)
    cut = sizes.select("*", wanted.alias("_wanted"), fitting.alias("_fitting"),
                       F.greatest(F.lit(1), F.ceil(F.col("_nq") / most), balanced).cast("int").alias("_qblocks"))
    cut = cut.select(*keys, "_nq", "_nc", "_qblocks", F.greatest("_fitting", F.ceil(F.col("_wanted") / F.col("_qblocks"))).cast("int").alias("_cblocks"))
    return cut, tuple(n or 1 for n in cut.agg(*[F.max(c) for c in ("_nq", "_nc", "_qblocks", "_cblocks")]).first())


def block_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_id: str,
    query_vec: str,
    cand_ids: list[str],
    cand_vec: str,
    keys: list[str],
    exclude_self: bool = False,
    max_queries: int = 1 << 20,
    max_candidates: int = 4096,
    rank_col: str = "rank",
    cells: str | None = None,
) -> DataFrame:
    """Best ``k`` candidates per query among those sharing all ``keys``.

    ``queries``: ``query_id, query_vec, keys...``; ``candidates``:
    ``cand_ids..., cand_vec, keys...``.  Returns ``query_id, rank,
    cand_ids..., distance``.  Vectors of one key must share one length.
    With ``exclude_self`` a candidate whose first id equals the query id is
    skipped.  ``cells`` names a column of both sides that lists cells, equal for equal vectors: only
    candidates that share a cell with the query count.  A task is given at most ``max_queries`` queries, fewer
    if their vectors are long, and scores ``max_candidates`` candidates at once.
    """
    ship_package(queries.sparkSession)
    # Written once, so that upstream work such as embedding runs once.
    listed = [F.col(cells).alias("_cells")] if cells else []
    q = write_once(_spots(queries.select(F.col(query_id).alias("_qid"), F.col(query_vec).alias("_vec"), *keys, *listed), keys), "queries")
    ids = F.struct(*cand_ids)
    c = write_once(_spots(candidates.select(ids.alias("_ids"), F.col(cand_vec).alias("_vec"), *keys, *listed), keys), "candidates")
    depth = k
    if exclude_self:
        # A query may find itself first, as often as its id is listed.
        depth += c.groupBy(*keys, f"_ids.{cand_ids[0]}").count().agg(F.max("count")).first()[0] or 0

    _, (asks, holds, q_parts, c_parts) = _blocks(q, c, keys, depth, max_queries)

    def packed(vectors: DataFrame, named: Column, count: int, parts: int, most: int) -> DataFrame:
        rows = vectors.select(F.xxhash64(*keys).alias("_key"), "_s0", "_s1", "_vec", named.alias("_ids"), *(["_cells"] if cells else []))
        return rows.mapInArrow(_pack(max(1, min(most, -(-count // parts)))), "_key long, _block binary")

    asked = packed(q, F.struct(F.lit(0)), asks, q_parts, min(max_queries, BLOCK))
    near = meetings(asked, packed(c, F.col("_ids"), holds, c_parts, max_candidates), q_parts, c_parts).mapInArrow(_search(depth), "_q0 long, _q1 long, _c0 long, _c1 long, distance double")

    # Back from vectors to ids; of candidates with one vector only the first ones can count.
    def best(rows: DataFrame, by: list[str], order: list, most: int, name: str = "_place") -> DataFrame:
        return rows.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(name) <= most)

    # Equal vectors of several blocks were found several times.
    near = near.repartition("_q0", "_q1").dropDuplicates(["_q0", "_q1", "_c0", "_c1"])
    closest = F.rank().over(Window.partitionBy("_q0", "_q1").orderBy(F.round("distance", ROUND)))
    near = near.withColumn("_place", closest).where(F.col("_place") <= depth).drop("_place")
    nearest = [F.round("distance", ROUND), "_ids"]
    named = best(c.select(F.col("_s0").alias("_c0"), F.col("_s1").alias("_c1"), "_ids"), ["_c0", "_c1"], ["_ids"], depth).drop("_place")
    found = best(near.join(named, ["_c0", "_c1"]), ["_q0", "_q1"], nearest, depth).select("_q0", "_q1", "_ids", "distance")
    hits = q.select("_qid", F.col("_s0").alias("_q0"), F.col("_s1").alias("_q1")).join(found, ["_q0", "_q1"])
    if exclude_self:
        hits = hits.where(F.coalesce(F.col(f"_ids.{cand_ids[0]}") != F.col("_qid"), F.lit(True)))
    if cells:
        hits = hits.dropDuplicates(["_qid", "_ids"])
    ranked = best(hits, ["_qid"], nearest, k, rank_col)
    return ranked.select(F.col("_qid").alias(query_id), F.col(rank_col).cast("int").alias(rank_col), "_ids.*", "distance")

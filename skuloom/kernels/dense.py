"""Batch kernels for unit vectors: nearest-centroid assignment, search routing and per-tile top-k."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skuloom.kernels.arrays import from_lists, pack, to_lists, unpack

# Sentinel cell for a facet that is small enough to search exhaustively.
NO_CELL = -1
# Number of consecutive cells shuffled together as one shard (``shelf`` in the schemas).
CELLS_PER_SHARD = 16

_CHUNK_VALUES = 1 << 20
_SEARCH_VALUES = (
    128  # Estimated size of one search and its results, used to size chunks.
)
_ANGLE_TOLERANCE = 1e-6

Batches = Iterable[pa.RecordBatch]


def _iter_chunks(indices: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Split ``indices`` into chunks to bound memory use when each row needs ``width`` values."""
    chunk_size = max(1, _CHUNK_VALUES // max(width, 1))
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )


def normalize_vectors(batches: Batches, dimensions: int) -> Iterator[pa.RecordBatch]:
    """Convert the last column, ``vector``, to packed unit vectors, dropping rows with invalid vectors."""
    for batch in batches:
        batch = batch.filter(
            batch["vector"].value_lengths().fill_null(0).to_numpy() == dimensions
        )
        if len(batch):
            matrix = from_lists(batch["vector"])
            max_abs = np.abs(matrix).max(axis=1)
            is_valid = np.isfinite(max_abs) & (max_abs > 0)
            matrix = matrix[is_valid] / max_abs[is_valid, None]
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            yield batch.drop_columns(["vector"]).filter(is_valid).append_column(
                "vector", pack(matrix)
            )


def as_lists(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Convert the last column, the packed ``vector``, to a list column."""
    for batch in filter(len, batches):
        yield batch.drop_columns(["vector"]).append_column(
            "vector", to_lists(unpack(batch["vector"]))
        )


def _to_unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Normalize finite vectors to unit length, leaving zero vectors unchanged."""
    matrix = from_lists(column)
    matrix /= np.maximum(
        np.abs(matrix).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def tile_cosines(queries: pa.Table, products: pa.Table) -> pa.Table:
    """Compute all product-query cosine similarities in a tile and return them as a single row.

    ``queries`` lists each query ``row``. ``products`` lists each product ``row`` with its ``cosines`` to those queries.
    """
    cosines = np.empty((len(products), len(queries)))
    if cosines.size:
        np.matmul(
            _to_unit_vectors(products["vector"]),
            _to_unit_vectors(queries["vector"]).T,
            out=cosines,
        )
    scored = pa.StructArray.from_arrays(
        [products["row"].combine_chunks(), to_lists(cosines)], ["product", "cosines"]
    )
    columns = {"queries": queries["row"].combine_chunks(), "products": scored}
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(rows)], rows)
            for name, rows in columns.items()
        }
    )


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    bias = (centroids**2).sum(axis=1) / 2
    chunks = _iter_chunks(np.arange(len(vectors)), len(centroids))
    return np.concatenate(
        [(vectors[rows] @ centroids.T - bias).argmax(axis=1) for rows in chunks]
    ).astype(np.int32)


def cell_sums(vectors: np.ndarray, cells: np.ndarray, n_cells: int) -> np.ndarray:
    """Return one row per cell: the sum of its vectors, followed by their count."""
    return np.stack(
        [np.bincount(cells, weights, n_cells) for weights in (*vectors.T, None)], axis=1
    )


def lloyd_partial_sums(
    batches: Batches, centroids: np.ndarray, prev_centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a task's ``cell_sums``, followed by the number of vectors reassigned since ``prev_centroids``."""
    sums = np.zeros((len(centroids), centroids.shape[1] + 1))
    n_reassigned = 0
    for batch in batches:
        vectors = unpack(batch["vector"])
        cells = nearest_centroids(vectors, centroids)
        sums += cell_sums(vectors, cells, len(centroids))
        n_reassigned += np.count_nonzero(
            cells != nearest_centroids(vectors, prev_centroids)
        )
    yield pa.record_batch({"part": [np.append(sums, n_reassigned).tobytes()]})


def assign_cells(
    batches: Batches, centroids: np.ndarray, anchors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Append each vector's ``cell`` and its Euclidean ``distance`` from that cell's anchor vector."""
    for batch in batches:
        vectors = unpack(batch["vector"])
        cells = nearest_centroids(vectors, centroids)
        distances = np.linalg.norm(vectors - anchors[cells], axis=1)
        yield batch.append_column("cell", pa.array(cells)).append_column(
            "distance", pa.array(distances)
        )


def nearest_cells(
    searches: pa.RecordBatch, centroids: np.ndarray, layout: dict
) -> list[np.ndarray]:
    """Return each search's nearest ``probes`` cells, adding more until they cover ``reach`` candidates."""
    order = np.argsort(-unpack(searches["vector"]) @ centroids.T, axis=1, kind="stable")
    sizes = layout["size"][order]
    n_probes, min_candidates = (
        searches[name].to_numpy()[:, None] for name in ("probes", "reach")
    )
    probe_masks = (np.arange(len(centroids)) < n_probes) | (
        sizes.cumsum(axis=1) - sizes < min_candidates
    )
    return [cells[mask] for cells, mask in zip(order, probe_masks)]


def candidate_cells(
    searches: pa.RecordBatch, centroids: np.ndarray, layout: dict
) -> np.ndarray:
    """Return a mask per search of the cells that may contain a match with a cosine of at least ``floor``.

    A cell's vectors lie within its radius, and on its side of the hyperplane halfway to any other centroid.
    Each constraint gives a lower bound on the angle between those vectors and the query vector.
    """
    cosines = np.clip(unpack(searches["vector"]) @ centroids.T, -1, 1)
    radius_bound = np.arccos(cosines) - layout["radius"]
    centroid_distances = np.sqrt(
        np.maximum(
            2 - 2 * centroids[cosines.argmax(axis=1)] @ centroids.T, _ANGLE_TOLERANCE
        )
    )
    hyperplane_bound = np.arcsin(
        np.minimum(
            (cosines.max(axis=1, keepdims=True) - cosines) / centroid_distances, 1
        )
    )
    max_angle = (
        np.arccos(np.clip(searches["floor"].to_numpy(), -1, 1)) + _ANGLE_TOLERANCE
    )
    return np.maximum(radius_bound, hyperplane_bound) <= max_angle[:, None]


def layouts_by_facet(layouts: pa.Table) -> dict[str, dict[str, np.ndarray]]:
    """Convert ``(facet, cells)`` rows to ``cell``, ``size`` and ``radius`` arrays keyed by facet."""
    return {
        facet.as_py(): {
            name: cells.values.field(name).to_numpy()
            for name in ("cell", "size", "radius")
        }
        for facet, cells in zip(layouts["facet"], layouts["cells"])
    }


def _encode_row_cells(cells: pa.Array) -> np.ndarray:
    """Encode each (row, cell) pair as one integer, offset so that ``NO_CELL`` gets its own shard."""
    rows = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    return (rows << 32) + cells.flatten().to_numpy() + CELLS_PER_SHARD


def _build_shard_masks(cells: pa.Array, visited: pa.Array | None) -> pa.Array:
    """Group each row's unvisited cells by shard, as a list of ``(shelf, mask)`` with one bit per cell."""
    keys = np.sort(_encode_row_cells(cells))
    if visited is not None:
        keys = keys[~np.isin(keys, _encode_row_cells(visited), assume_unique=True)]
    starts = np.flatnonzero(np.diff(keys // CELLS_PER_SHARD, prepend=-1))
    shard_ids = (keys[starts] & 0xFFFFFFFF) // CELLS_PER_SHARD - 1
    masks = np.bitwise_or.reduceat(1 << keys % CELLS_PER_SHARD, starts)
    shards = pa.StructArray.from_arrays(
        [shard_ids.astype(np.int32), masks.astype(np.int32)], ["shelf", "mask"]
    )
    offsets = np.searchsorted(keys[starts] >> 32, np.arange(len(cells) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), shards)


def route_searches(
    batches: Batches, centroids: np.ndarray, layouts: dict, selector: Callable
) -> Iterator[pa.RecordBatch]:
    """Append ``cells``: those ``selector`` picks in each search's facet, or ``NO_CELL`` if it has no layout.

    Also append ``shelves``: the same cells grouped by shard, excluding any the search has already ``visited``.
    """
    for batch in batches:
        facets = batch["facet"].to_numpy(zero_copy_only=False)
        routes = [[NO_CELL]] * len(batch)
        for facet in layouts.keys() & set(facets):
            cells = layouts[facet]["cell"]
            facet_centroids = centroids[cells]
            for rows in _iter_chunks(np.flatnonzero(facets == facet), len(cells)):
                for row, selection in zip(
                    rows, selector(batch.take(rows), facet_centroids, layouts[facet])
                ):
                    routes[row] = cells[selection]
        selected_cells = pa.array(routes, pa.list_(pa.int32()))
        shards = _build_shard_masks(
            selected_cells,
            batch["visited"] if "visited" in batch.schema.names else None,
        )
        yield batch.append_column("cells", selected_cells).append_column(
            "shelves", shards
        )


def route_facet(
    searches: pa.Table, centroids: np.ndarray, layout: pa.Table, selector: Callable
) -> pa.Table:
    """Apply ``route_searches`` to one facet's searches, given that facet's layout row if it has one."""
    return pa.Table.from_batches(
        route_searches(
            searches.to_batches(), centroids, layouts_by_facet(layout), selector
        )
    )


def top_k_in_tile(searches: pa.Table, candidates: pa.Table, step: float) -> pa.Table:
    """Return each search's top ``depth`` candidates with a cosine of at least its ``floor``.

    Candidates are ranked by cosine, rounded to a multiple of ``step`` unless that is 0, with ties broken by ``id``.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(searches) and len(candidates):
        candidates = candidates.sort_by("id")
        queries = unpack(searches["vector"])
        vectors = unpack(candidates["vector"])
        depth = np.minimum(searches["depth"].to_numpy(), len(vectors))
        min_cosine = searches["floor"].to_numpy()
        for k in np.unique(depth):
            for rows in _iter_chunks(
                np.flatnonzero(depth == k), len(vectors) + int(k) * vectors.shape[1]
            ):
                cosines = queries[rows] @ vectors.T
                # Most probes find nothing in the cell that meets the threshold, so skip ranking for them.
                has_match = cosines.max(axis=1) >= min_cosine[rows]
                rows = rows[has_match]
                cosines = cosines[has_match]
                cutoff = np.maximum(
                    np.partition(cosines, -k, axis=1)[:, -k] - step, min_cosine[rows]
                )
                query_idx, vector_idx = np.nonzero(cosines >= cutoff[:, None])
                cosine = cosines[query_idx, vector_idx]
                order = np.lexsort(
                    (-np.floor(cosine / step + 0.5) if step else -cosine, query_idx)
                )
                top_k = order[
                    np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                    < k
                ]
                query_idx = rows[query_idx[top_k]]
                vector_idx = vector_idx[top_k]
                # Recompute pairwise so that equal vectors get equal cosines regardless of their position in the tile.
                results.append(
                    (
                        query_idx,
                        vector_idx,
                        np.clip(
                            (queries[query_idx] * vectors[vector_idx]).sum(axis=1),
                            -1,
                            1,
                        ),
                    )
                )
    query_idx, vector_idx, cosine = map(np.concatenate, zip(*results))
    matches = searches.select(["search_id", "depth"]).take(query_idx)
    return matches.append_column("id", candidates["id"].take(vector_idx)).append_column(
        "cosine", pa.array(cosine)
    )


def _positions_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(order, starts[1:])))


def top_k_in_shard(searches: pa.Table, candidates: pa.Table, step: float) -> pa.Table:
    """Run ``top_k_in_tile`` per facet and cell, for the searches whose ``mask`` includes that cell."""
    search_rows = searches.select(
        ["search_id", "depth", "floor", "vector"]
    ).combine_chunks()
    candidate_rows = candidates.select(["id", "vector"]).combine_chunks()
    results = [top_k_in_tile(search_rows[:0], candidate_rows[:0], step)]
    if len(searches) and len(candidates):
        facet_names = pc.unique(searches["facet"])
        facets = candidates["facets"].combine_chunks()
        rows_by_facet = _positions_by_key(
            pc.index_in(searches["facet"], facet_names).to_numpy()
        )
        masks = searches["mask"]
        parent_indices = np.repeat(
            np.arange(len(candidates)), facets.value_lengths().fill_null(0).to_numpy()
        )
        facet_ids = pc.index_in(facets.flatten(), facet_names).fill_null(-1).to_numpy()
        parent_indices = parent_indices[facet_ids >= 0]
        facet_ids = facet_ids[facet_ids >= 0]
        masks = masks.to_numpy()
        keys = (
            facet_ids * CELLS_PER_SHARD
            + candidates["cell"].to_numpy()[parent_indices] % CELLS_PER_SHARD
        )
        for key, positions in _positions_by_key(keys).items():
            rows = rows_by_facet[key // CELLS_PER_SHARD]
            if len(rows := rows[masks[rows] & (1 << key % CELLS_PER_SHARD) > 0]):
                results.append(
                    top_k_in_tile(
                        search_rows.take(rows),
                        candidate_rows.take(parent_indices[positions]),
                        step,
                    )
                )
    return pa.concat_tables(results).combine_chunks()


def _search_small_facets(
    searches: pa.Table, candidates: pa.Table
) -> Iterator[pa.Table]:
    """Brute-force many small facets at once, yielding every candidate in a search's facet that meets its ``floor``."""
    facet_names = pc.unique(searches["facet"])
    facets = candidates["facets"].combine_chunks()
    facet_ids = pc.index_in(facets.flatten(), facet_names).fill_null(-1).to_numpy()
    order = np.argsort(facet_ids)
    search_facet_ids = pc.index_in(searches["facet"], facet_names).to_numpy()
    parent_indices = np.repeat(
        np.arange(len(candidates)), facets.value_lengths().fill_null(0).to_numpy()
    )[order]
    starts, ends = (
        np.searchsorted(facet_ids[order], search_facet_ids, side)
        for side in ("left", "right")
    )
    queries = unpack(searches["vector"])
    vectors = unpack(candidates["vector"])
    pair_ends = np.cumsum(ends - starts)
    chunk_size = max(1, _CHUNK_VALUES // vectors.shape[1])
    for chunk_start in range(0, pair_ends[-1], chunk_size):
        pairs = np.arange(chunk_start, min(chunk_start + chunk_size, pair_ends[-1]))
        query_idx = np.searchsorted(pair_ends, pairs, "right")
        vector_idx = parent_indices[ends[query_idx] - pair_ends[query_idx] + pairs]
        cosine = np.clip((queries[query_idx] * vectors[vector_idx]).sum(axis=1), -1, 1)
        matches = (
            searches.select(["search_id", "depth"])
            .take(query_idx)
            .append_column("id", candidates["id"].take(vector_idx))
        )
        yield matches.append_column("cosine", pa.array(cosine)).filter(
            cosine >= searches["floor"].to_numpy()[query_idx]
        )


def top_k_in_partition(
    batches: Batches, searches: pa.Table, step: float
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of each search's top-k matches in a partition, probing the shards in its ``shelves``.

    This is fastest when the candidates are clustered by cell.
    """
    shards = searches["shelves"].combine_chunks()
    searches = searches.drop_columns("shelves")
    search_indices = np.repeat(
        np.arange(len(searches)), shards.value_lengths().to_numpy()
    )
    shard_ids, masks = shards.flatten().flatten()
    probes_by_shard = _positions_by_key(shard_ids.to_numpy())
    exhaustive_searches = searches.take(search_indices[shard_ids.to_numpy() < 0])
    for batch in filter(len, batches):
        candidates = pa.Table.from_batches([batch])
        for shard_id, rows in _positions_by_key(
            batch["cell"].to_numpy() // CELLS_PER_SHARD
        ).items():
            if shard_id in probes_by_shard:
                for chunk in _iter_chunks(probes_by_shard[shard_id], _SEARCH_VALUES):
                    shard_searches = searches.take(search_indices[chunk]).append_column(
                        "mask", masks.take(chunk)
                    )
                    yield from top_k_in_shard(
                        shard_searches, candidates.take(rows), step
                    ).to_batches()
        if len(exhaustive_searches):
            yield from (
                result
                for table in _search_small_facets(exhaustive_searches, candidates)
                for result in table.to_batches()
            )

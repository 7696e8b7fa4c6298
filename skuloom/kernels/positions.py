"""Positional index entries for the words in each product field."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ENTRIES_TYPE = "array<struct<term: string, field: int, positions: array<int>, product_words: bigint>>"


def _list_item_indices(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened item's parent list index and its position within that list."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    parent_idx = np.repeat(np.arange(len(lists)), lengths)
    return parent_idx, (
        np.arange(len(parent_idx)) - (np.cumsum(lengths) - lengths)[parent_idx]
    ).astype(np.int32)


def build_position_entries(products: pa.Array, n_fields: int) -> pa.Array:
    """Build each product's positional index entries, one per field and distinct word.

    A product holds one list of words per field. For a duplicated product, the sequence of fields repeats.
    """
    texts = products.flatten()
    words = texts.flatten().dictionary_encode()
    (product_idx, field_idx), (text_idx, position) = _list_item_indices(
        products
    ), _list_item_indices(texts)
    product = product_idx[text_idx]
    field = field_idx[text_idx] % n_fields
    term = words.indices.to_numpy()
    keys = (product * n_fields + field) * len(words.dictionary) + term
    order = (
        np.lexsort((position, keys))
        if field_idx.max(initial=0) >= n_fields
        else np.argsort(keys, kind="stable")
    )
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    first_idx = order[starts]
    columns = {
        "term": words.dictionary.take(term[first_idx]),
        "field": field[first_idx],
        "positions": pa.ListArray.from_arrays(
            np.append(starts, len(order)).astype(np.int32), position[order]
        ),
        "product_words": np.bincount(product)[product[first_idx]],
    }
    offsets = np.searchsorted(product[first_idx], np.arange(len(products) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns))
    )

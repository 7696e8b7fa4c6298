"""Interval join between a batch's tokens and sections, both represented as spans of the concatenated texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from skuloom.llm.kernels.ragged import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from skuloom.llm.kernels.texts import Batches, slice_batches
from skuloom.llm.kernels.tokens import character_offsets

ALLOCATION_RULES = ("largest", "first", "last")

_SLICE_BYTES = 2 << 20


class Sections(NamedTuple):
    """Flattened sections of a batch of texts in input order, with the section count per text."""

    names: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def _sections_from_pattern(texts: pa.Array, pattern: re.Pattern) -> Sections:
    matches_per_text = [
        list(pattern.finditer(text or "")) for text in texts.to_pylist()
    ]
    matches = list(chain.from_iterable(matches_per_text))
    spans = np.fromiter(chain.from_iterable(map(re.Match.span, matches)), np.int64)
    names = pa.array([match.lastgroup for match in matches], pa.string())
    return Sections(
        names, spans[0::2], spans[1::2], np.array(list(map(len, matches_per_text)))
    )


def _sections_from_lists(section_lists: pa.Array) -> Sections:
    names, starts, ends = section_lists.flatten().flatten()
    counts = pc.list_value_length(section_lists).fill_null(0).to_numpy()
    return Sections(
        names, starts.fill_null(0).to_numpy(), ends.fill_null(2**62).to_numpy(), counts
    )


def allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count allocated and boundary-crossing tokens per section. Sections must be sorted, disjoint and non-empty."""
    overlap_start = np.searchsorted(token_ends, starts, "right")
    overlap_end = np.searchsorted(token_starts, ends)
    contained_start = np.searchsorted(token_starts, starts).clip(
        overlap_start, overlap_end
    )
    contained_end = np.searchsorted(token_ends, ends, "right").clip(
        contained_start, overlap_end
    )

    # Expand only boundary-crossing tokens into (token, section) pairs, then pick one section per token by the rule.
    n_before = contained_start - overlap_start
    n_after = overlap_end - contained_end
    tokens = np.concatenate(
        [concat_ranges(overlap_start, n_before), concat_ranges(contained_end, n_after)]
    )
    sections = np.concatenate([segment_ids(n_before), segment_ids(n_after)])
    overlaps = np.minimum(token_ends[tokens], ends[sections]) - np.maximum(
        token_starts[tokens], starts[sections]
    )
    order = np.lexsort(
        (
            sections,
            {"largest": -overlaps, "first": sections, "last": -sections}[rule],
            tokens,
        )
    )
    assignments = sections[order[run_start_mask(tokens[order])]]
    return (
        contained_end
        - contained_start
        + np.bincount(assignments, minlength=len(starts)),
        n_before + n_after,
    )


def _resolve_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim overlaps in favor of earlier sections; return the non-empty sections' indices and starts in text order."""
    order = np.argsort(starts, kind="stable")
    new_starts = np.maximum(
        starts[order], np.concatenate([[0], np.maximum.accumulate(ends[order])])[:-1]
    )
    has_text = new_starts < ends[order]
    return order[has_text], new_starts[has_text]


def count_by_section(
    batches: Batches, encoder: Broadcast, pattern: re.Pattern | None, rule: str
) -> Iterator[pa.RecordBatch]:
    """Count tokens per section for ``token_counts.attribute_tokens``.

    If ``pattern`` is None, sections are read from the ``sections`` column.
    """
    for batch in slice_batches(batches, _SLICE_BYTES):
        token_starts, token_ends, token_offsets = encoder.value.spans(batch["text"])
        text_offsets = character_offsets(batch["text"])
        doc_tokens = np.diff(token_offsets)
        sections = (
            _sections_from_pattern(batch["text"], pattern)
            if pattern
            else _sections_from_lists(batch["sections"])
        )

        row_ids = segment_ids(sections.counts)
        shifts = text_offsets[row_ids]
        lengths = np.diff(text_offsets)[row_ids]
        starts = sections.starts.clip(0, lengths)
        ends = sections.ends.clip(starts, lengths)
        valid, new_starts = _resolve_overlaps(starts + shifts, ends + shifts)
        n_tokens, n_crossing = np.zeros((2, len(row_ids)), np.int64)
        n_tokens[valid], n_crossing[valid] = allocate_tokens(
            token_starts, token_ends, new_starts, (ends + shifts)[valid], rule
        )

        section_batch = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_ids),
                "section_no": (
                    np.arange(len(row_ids))
                    - lengths_to_offsets(sections.counts)[row_ids]
                ).astype(np.int32),
                "section": sections.names,
                "start": starts,
                "end": ends,
                "n_tokens": n_tokens,
                "n_crossing": n_crossing,
                "doc_tokens": doc_tokens[row_ids],
            }
        )
        yield section_batch

        n_unallocated = doc_tokens - np.bincount(row_ids, n_tokens, len(batch)).astype(
            np.int64
        )
        remainder = {
            field.name: pa.nulls(len(batch), field.type)
            for field in section_batch.schema
        }
        remainder |= {"doc_id": batch["doc_id"], "doc_tokens": doc_tokens}
        remainder |= {
            "n_tokens": n_unallocated,
            "n_crossing": np.zeros_like(n_unallocated),
        }
        yield pa.record_batch(remainder).filter(
            (n_unallocated > 0) | (sections.counts == 0)
        )

"""Pack tokenized documents into fixed-length training sequences using online, bounded-space bin packing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skuloom.llm.corpus import DOC_ID
from skuloom.llm.kernels.windows import (
    ID_BYTES,
    TASK_SHIFT,
    merge_leftovers,
    pack_partition,
)
from skuloom.llm.tokenizer import TokenizerFile
from skuloom.runtime import materialize_as_parquet, estimate_task_count

_TASKS_PER_MERGE = 8

_SEQUENCES_SCHEMA = """
    sequence_id bigint,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>,
    token_ids binary, leftover boolean"""


def pack_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 128,
    max_padding: int = 8,
) -> DataFrame:
    """Return packed sequences ``(sequence_id, n_tokens, pieces, token_ids)`` containing every token exactly once.

    Each document is encoded as its token IDs followed by ``end_id``, so a null or empty text yields only
    ``end_id``. A document fills as many whole sequences as possible, and the remainder goes into the
    best-fitting of the task's ``open_windows``, with ties going to the oldest. If none has room, the
    fullest window is closed. If that would leave more than ``max_padding`` slots unused, the document is
    split to fill them. With ``max_padding=capacity``, a document that fits in one sequence is never split.

    Only windows still open at the end of a task are shuffled. They are repacked in groups of eight tasks,
    which bounds the merge size at any scale and leaves at most one sequence per merge over the padding limit.

    ``token_ids`` holds little-endian unsigned 32-bit values, without padding. ``pieces`` is an ordered list
    of ``(doc_id, start, length, doc_tokens, offset)`` giving each piece's position in its document and in
    the sequence. Sequence IDs are unique but not consecutive.
    """
    if min(capacity, open_windows) < 1 or max_padding < 0:
        raise ValueError(
            "Packing needs a positive capacity, an open window and a padding limit of 0 or more."
        )
    limits = {"capacity": capacity, "max_padding": max_padding}
    encoder = tokenizer.broadcast(documents.sparkSession)
    pack = partial(
        pack_partition, encoder=encoder, end_id=end_id, max_open=open_windows, **limits
    )

    # Materialize once so that closed and leftover windows come from the same task attempt.
    texts = documents.selectExpr(DOC_ID, "make_valid_utf8(text) AS text")
    packed = materialize_as_parquet(
        texts.mapInArrow(pack, _SEQUENCES_SCHEMA), "sequences", "leftover"
    )
    merged = (
        packed.filter("leftover")
        .withColumn(
            "merge_no",
            expr(f"int(shiftright(sequence_id, {TASK_SHIFT}) DIV {_TASKS_PER_MERGE})"),
        )
        .repartitionById(estimate_task_count(packed), "merge_no")
        .groupBy("merge_no")
        .applyInArrow(
            lambda leftovers: merge_leftovers(leftovers, **limits), _SEQUENCES_SCHEMA
        )
    )
    sequences = packed.filter("NOT leftover").unionByName(merged)
    return sequences.selectExpr(
        "sequence_id",
        f"length(token_ids) DIV {ID_BYTES} AS n_tokens",
        "pieces",
        "token_ids",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output into one row per piece, with its ``token_ids`` and their CRC-32."""
    token_ids_sql = f"substring(token_ids, piece.offset * {ID_BYTES} + 1, piece.length * {ID_BYTES})"
    explode_sql = f"inline(transform(pieces, piece -> struct(piece AS piece, {token_ids_sql} AS ids)))"
    return sequences.selectExpr("sequence_id", explode_sql).selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(ids) AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "ids AS token_ids",
    )

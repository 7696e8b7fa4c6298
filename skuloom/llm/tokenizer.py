"""Broadcast a tokenizer file to executors."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from skuloom.llm.corpus import broadcast_with_code
from skuloom.llm.kernels.tokens import Encoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` JSON file on the driver; executors do not need a local copy.

    With ``special_as_text``, a special token such as ``<|endoftext|>`` inside a document is encoded
    as ordinary text rather than as its special token ID.
    """

    path: str
    special_as_text: bool = False

    @classmethod
    def named(cls, name: str) -> TokenizerFile:
        """Resolve a file name against the directory in the ``TOKENIZER_DIR`` environment variable."""
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise RuntimeError(
                f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
            )
        return cls(os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name))

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the file's ``Encoder``. Its size depends on the vocabulary, not on the data."""
        return broadcast_with_code(
            spark,
            Encoder(Path(self.path).read_text(encoding="utf-8"), self.special_as_text),
        )

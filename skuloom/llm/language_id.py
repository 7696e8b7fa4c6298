"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuloom.llm.corpus import DOC_ID, UNDETERMINED_LANGUAGE
from skuloom.llm.kernels.char_grams import classify, count_cells

MAX_CELLS = (
    1 << 24
)  # Limit on languages times buckets; caps the broadcast matrix at 64 MiB.
HASH_BITS = 18

_VALID_TEXT_SQL = "make_valid_utf8(text) AS text"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier whose size depends on the number of languages, not the amount of text.

    Features are character n-grams of length one to ``max_order``, extracted after lowercasing the
    text and collapsing everything between words to a single space. ``log_likelihoods`` has one row
    per language and one column per hash bucket.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        max_order: int = 4,
        hash_bits: int = HASH_BITS,
        smoothing: float = 0.1,
    ) -> LanguageIdentifier:
        """Fit on all ``(lang, text)`` rows with a language and non-empty text, including duplicates.

        The matrix is bounded by ``MAX_CELLS``, which allows 64 languages at 18 hash bits and 256 at
        16. The number of buckets never depends on the data: exceeding the language limit raises a
        ``ValueError`` that suggests using fewer bits.
        """
        training_df = training_df.filter("lang IS NOT NULL AND text != ''")
        max_languages = MAX_CELLS >> hash_bits
        doc_counts = dict(
            training_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"{hash_bits} hash bits leave room for {max_languages} languages; use fewer bits."
            )

        count_features = partial(
            count_cells, languages=list(doc_counts), max_order=max_order, bits=hash_bits
        )
        partial_counts = training_df.selectExpr("lang", _VALID_TEXT_SQL).mapInArrow(
            count_features, "cell bigint, n bigint"
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

        counts = np.full((len(doc_counts), 1 << hash_bits), float(smoothing))
        counts.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
        counts /= counts.sum(axis=1, keepdims=True)
        priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
        return cls(
            list(doc_counts),
            np.log(priors),
            np.log(counts, out=counts).astype(np.float32),
            max_order,
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score)`` for each document, using only its full text.

        The score is the posterior probability of the predicted language; ties are broken
        alphabetically. The result is ``und`` with a score of 0 if the text is null or contains no
        letters, or if the model has no languages.
        """
        if not self.languages:
            return documents.selectExpr(
                DOC_ID, f"'{UNDETERMINED_LANGUAGE}' AS lang_pred", "0D AS score"
            )
        model = documents.sparkSession.sparkContext.broadcast(
            (self.languages, self.log_priors, self.log_likelihoods)
        )
        predictions = documents.selectExpr(DOC_ID, _VALID_TEXT_SQL).mapInArrow(
            partial(classify, model=model, max_order=self.max_order),
            "doc_id bigint, lang_pred string, score double",
        )
        return predictions.fillna({"lang_pred": UNDETERMINED_LANGUAGE, "score": 0.0})

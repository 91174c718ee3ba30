"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8, row_number, struct

from fraudspark.llm.batches import Columns, map_batches, apply_to_text
from fraudspark.llm.ragged import Ragged, character_starts, map_characters, ranges
from fraudspark.llm.tables import unpack_doc_with_columns

UNDETERMINED = "und"
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The most frequent character n-grams (n = 1 to 3) for each language.

    Entry ``i`` means that ``grams[i]`` has rank ``ranks[i]`` in language ``owners[i]``. Entries are sorted by n-gram.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def fit(cls, docs: DataFrame, size: int = 1000) -> "LanguageProfiles":
        """Count n-grams in the full ``text`` of each row with a ``lang``, and keep the top ``size`` per language.

        Frequency ties are broken by length, then by code points. Duplicate rows are counted separately. Counts are
        pre-aggregated within tasks, and only ``size`` entries per language are collected to the driver.
        """
        labelled = docs.select(
            col("lang").cast("string"), make_valid_utf8("text").alias("text")
        ).dropna()
        counts = map_batches(labelled, _count_ngrams, "lang string, gram long, n long")
        totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
        top_ngrams = (
            totals.withColumn("place", rank)
            .filter(col("place") <= size)
            .toArrow()
            .sort_by("gram")
        )

        sort_keys = [("n_sum", "descending"), ("lang", "ascending")]
        languages = (
            top_ngrams.group_by("lang")
            .aggregate([("n", "sum")])
            .sort_by(sort_keys)["lang"]
        )
        lang_indices = pc.index_in(top_ngrams["lang"], languages).to_numpy()
        return cls(
            tuple(languages.to_pylist()),
            top_ngrams["gram"].to_numpy(),
            lang_indices,
            top_ngrams["place"].to_numpy() - 1,
            size,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` (the language with the smallest out-of-place distance) and ``score``.

        The distance is the sum of absolute rank differences between the text's top n-grams and the language
        profile, with a penalty of ``size`` for each missing n-gram. ``score`` is ``1 - distance / max_distance``.
        Ties go to the language with more training text. Null texts and texts without letters get ``und`` with
        score 0, as do all texts if the model has no languages. Only ``text`` is read.
        """
        prediction = apply_to_text(
            docs.sparkSession, self._judge, "struct<lang: string, score: double>"
        )
        scored_docs = docs.select(struct("*").alias("doc"), prediction.alias("verdict"))
        return unpack_doc_with_columns(
            scored_docs, lang_pred=col("verdict.lang"), score=col("verdict.score")
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        predictions = [self._nearest(ngrams) for ngrams in _extract_ngrams(texts)]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    def _nearest(self, ngrams: np.ndarray) -> tuple[str, float]:
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        ngrams, counts = np.unique(ngrams, return_counts=True)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        match_starts = self.grams.searchsorted(profile)
        matches = ranges(
            match_starts, self.grams.searchsorted(profile, side="right") - match_starts
        )
        rank_similarities = self.size - np.abs(
            self.ranks[matches.values] - matches.owners()
        )
        scores = np.bincount(
            self.owners[matches.values], rank_similarities, len(self.languages)
        ) / (self.size * len(profile))
        return self.languages[scores.argmax()], scores.max()


def _extract_ngrams(column: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's n-grams as integers of bit-packed code points. Runs of non-letters collapse to one space."""
    texts = Ragged.of_bytes(column)
    code_points = map_characters(
        texts,
        lambda character: (
            ord(character.lower()[0]) if character.isalpha() else _SPACE_CODE_POINT
        ),
        int,
    )
    characters = Ragged(
        code_points, character_starts(texts).searchsorted(texts.offsets)
    )
    for index in range(characters.n_sequences):
        padded = np.concatenate(
            [[_SPACE_CODE_POINT], characters.sequence(index), [_SPACE_CODE_POINT]]
        )
        is_letter = padded != _SPACE_CODE_POINT
        collapsed = padded[is_letter | np.append(True, is_letter[:-1])]
        bigrams = collapsed[:-1] << _CODE_POINT_BITS | collapsed[1:]
        yield np.concatenate(
            [
                padded[is_letter],
                bigrams,
                bigrams[:-1] << _CODE_POINT_BITS | collapsed[2:],
            ]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngrams, counts = np.unique(
                np.concatenate(list(_extract_ngrams(texts))), return_counts=True
            )
            yield {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}

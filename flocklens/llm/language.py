"""Language identification by the cross-entropy of a text under one character model per language."""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm import char_model
from flocklens.llm.batches import annotate, normalize_text_column
from flocklens.llm.char_model import (
    CharModel,
    extract_ngrams,
    letters,
    ngram_probabilities,
)
from flocklens.sources.scratch import materialize

UNDETERMINED = "und"
_CALIBRATION_FOLDS = 16
_MIN_CALIBRATION_TEXTS = 20
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-8, 7)]
# Beyond this many characters, topic and style affect cross-entropy more than sampling noise does.
_ENTROPY_PLATEAU_LENGTH = 500


@dataclass(frozen=True)
class LanguageModels:
    """Fitted per-language character models and their calibration parameters."""

    models: dict[str, CharModel]
    order: int
    sharpness: float = 1.0
    usual_entropy: dict[str, float] = field(default_factory=dict)
    max_excess: float = math.inf

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy per language (bits per character) and its length."""
        ngrams, ngram_ids, bounds = extract_ngrams(
            letters(column.to_pylist()), self.order
        )
        lengths = np.diff(bounds)
        non_empty = np.flatnonzero(lengths)
        bits = np.zeros((len(column), len(self.models)))
        for lang_idx, probs in enumerate(
            ngram_probabilities(list(self.models.values()), ngrams)
        ):
            bits[non_empty, lang_idx] = np.add.reduceat(
                (-np.log2(probs)).take(ngram_ids), bounds[non_empty]
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def predict(self, column: pa.Array) -> tuple:
        """Compute the prediction columns added by ``identify_language``."""
        if not self.models:
            return tuple(
                [value] * len(column) for value in (UNDETERMINED, 0.0, None, True)
            )
        no_letter = ~pc.match_substring_regex(column, r"\pL").to_numpy(
            zero_copy_only=False
        )
        entropies, lengths = self.entropies(column)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        margins = (entropies - min_entropy[:, None]) * np.sqrt(lengths)[:, None]
        confidence = 1 / np.exp(-self.sharpness * margins).sum(axis=1)
        baselines = np.array(
            [self.usual_entropy.get(lang, math.inf) for lang in self.models]
        )
        excess = (min_entropy - baselines[best_idx]) / _expected_entropy_deviation(
            np.maximum(lengths, 1)
        )
        return (
            pa.array([*self.models, UNDETERMINED]).take(
                np.where(no_letter, len(baselines), best_idx)
            ),
            np.where(no_letter, 0.0, confidence),
            pa.array(min_entropy, mask=no_letter),
            no_letter | (excess > self.max_excess),
        )


def _expected_entropy_deviation(length):
    """Return the standard deviation of cross-entropy at this length, up to a constant factor."""
    return (1 / length + 1 / _ENTROPY_PLATEAU_LENGTH) ** 0.5


def fit_languages(
    docs: DataFrame,
    order: int = 5,
    max_grams: int = 600_000,
    false_rejection_rate: float = 0.01,
) -> LanguageModels:
    """Fit a model on all ``text`` of each non-null ``lang``; ``max_grams`` caps their total size.

    One text in 16 is first held out and scored by models fitted on the rest. The scores calibrate
    how cross-entropy margins map to confidence, and set the rejection threshold: the excess over a
    language's baseline cross-entropy that only ``false_rejection_rate`` of in-language texts
    exceed. Duplicate texts are held out together. With fewer than 20 holdout texts, rejection based
    on cross-entropy is disabled.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    is_holdout = (
        F.pmod(F.xxhash64(normalize_text_column()), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    split_df = labelled_df.withColumn(
        "label", F.concat(F.when(is_holdout, "-").otherwise("+"), "lang")
    )
    counts_df = materialize(char_model.count_ngrams(split_df, order)).selectExpr(
        "substr(label, 2) AS label", "startswith(label, '-') AS left_out", "gram", "n"
    )
    base_models = LanguageModels(
        char_model.fit_char_models(counts_df.filter("NOT left_out"), max_grams), order
    )
    holdout_df = labelled_df.filter(
        is_holdout & F.col("lang").isin(list(base_models.models))
    )
    calibrated = (
        _calibrate(base_models, holdout_df, false_rejection_rate)
        if base_models.models
        else base_models
    )
    return replace(calibrated, models=char_model.fit_char_models(counts_df, max_grams))


def identify_language(docs: DataFrame, languages: LanguageModels) -> DataFrame:
    """Predict the language whose model gives the lowest cross-entropy over the full ``text``.

    Adds ``lang_pred``, its probability ``score``, its ``cross_entropy``, and ``rejected`` (true if
    even the best language fits too poorly), overwriting existing columns with these names. Ties go
    to the first language by name. Texts that are null or have no letters are labelled ``und`` with
    score 0 and rejected, as are all texts if no model was fitted. Rows are scored independently, so
    duplicate rows, null ids, other columns and empty tables pass through.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return annotate(docs, languages.predict, schema)


def _calibrate(
    base_models: LanguageModels, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    lang_names = list(base_models.models)

    def score_batch(column: pa.Array, langs: pa.Array) -> tuple:
        entropies, lengths = base_models.entropies(column)
        label_entropy = entropies[
            np.arange(len(column)), [lang_names.index(n) for n in langs.to_pylist()]
        ]
        margins = (entropies - label_entropy[:, None]) * np.sqrt(lengths)[:, None]
        losses = np.logaddexp.reduce(
            -np.multiply.outer(margins, _SHARPNESS_GRID), axis=1
        )
        return label_entropy, lengths, losses.tolist()

    schema = "entropy double, length long, losses array<double>"
    scored_df = annotate(
        holdout_df, score_batch, schema, [normalize_text_column(), F.col("lang")]
    )
    scored_df = materialize(scored_df.drop("text").filter("length > 0"))
    mean_entropy = F.expr("round(sum(entropy * length) / sum(length), 6)")
    baselines = dict(scored_df.groupBy("lang").agg(mean_entropy).collect())
    if not baselines:
        return base_models
    expected = F.map_from_arrays(
        F.lit(list(baselines)), F.lit(list(baselines.values()))
    )[F.col("lang")]
    # Round so the exact percentile only has to keep a few thousand distinct values in memory.
    excess = (
        F.ceil(
            10
            * (F.col("entropy") - expected)
            / _expected_entropy_deviation(F.col("length"))
        )
        / 10
    )
    losses = (F.sum(F.col("losses")[i]) for i in range(len(_SHARPNESS_GRID)))
    count, threshold, *losses = scored_df.agg(
        F.count("*"), F.percentile(excess, 1 - false_rejection_rate), *losses
    ).first()
    if count < _MIN_CALIBRATION_TEXTS:
        return base_models
    # Weak regularization towards 1 keeps sharpness finite when no holdout text is misclassified.
    sharpness = _SHARPNESS_GRID[np.argmin(losses + np.log(_SHARPNESS_GRID) ** 2)]
    return replace(
        base_models, sharpness=sharpness, usual_entropy=baselines, max_excess=threshold
    )

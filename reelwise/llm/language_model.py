"""A language classifier based on Joulin et al. (2017), with calibrated rejection.

A text is represented by the mean embedding of its hashed subwords, and a linear softmax layer
predicts the language. Both layers are trained by stochastic gradient descent. Held-out texts are
then used to calibrate a length-dependent temperature, so that scores are probabilities, and the
thresholds below which a prediction is rejected.
"""

from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from reelwise.llm.pieces import as_objects, contains_pattern
from reelwise.llm.subwords import (
    BUCKET_BITS,
    NO_SUBWORD,
    normalize_letters,
    to_code_points,
    subword_ids,
    sum_vectors,
)

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, familiarity double, rejected boolean"
)

_SNIPPET_CHARACTERS = (8, 400)
_CALIBRATION_SAMPLE_INTERVAL = 5
_CALIBRATION_SNIPPETS = 3_000

# Averaging over hundreds of subwords shrinks the updates, so embeddings use a higher learning rate.
_EMBEDDING_RATE_FACTOR = 30


@dataclass(frozen=True)
class TrainingConfig:
    """SGD hyperparameters and calibration targets.

    ``precision`` is the target precision of accepted predictions. ``false_rejections`` is the
    maximum fraction of correct predictions that may be rejected to reach it.
    """

    dimensions: int = 16
    epochs: int = 5
    min_steps: int = 15_000
    learning_rate: float = 0.1
    precision: float = 0.98
    false_rejections: float = 0.005
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its calibration parameters.

    Each row of ``table`` holds a hash bucket's embedding, a constant 1 for counting subwords, and
    a seen-in-training flag. Logits are multiplied by ``sharpness * n_subwords ** length_power``.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Classify each full text and return structs matching ``PREDICTION_SCHEMA``."""
        sums = sum_vectors(texts, self.table)
        probabilities = self.chances(sums)
        has_letter = contains_pattern(texts, r"\pL")
        is_classifiable = has_letter & bool(self.languages)
        score = np.where(is_classifiable, probabilities.max(axis=1), 0.0)
        familiarity = _familiarity(sums)
        is_below_threshold = (score < self.min_score) | (
            familiarity < self.min_familiarity
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        fields = {
            "lang_pred": labels.take(
                np.where(is_classifiable, probabilities.argmax(axis=1), len(labels) - 1)
            ),
            "score": score,
            "familiarity": familiarity,
            "rejected": ~has_letter | is_below_threshold,
        }
        return pa.record_batch(fields).to_struct_array()

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """Compute the probability of each language from each text's summed ``table`` rows."""
        n_subwords = np.maximum(sums[:, -2:-1], 1).astype(float)
        logits = sums[:, :-2] / n_subwords @ self.weights
        return _softmax(logits * self.sharpness * n_subwords**self.length_power)


def fit(
    texts: pa.Array, labels: pa.Array, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on labelled texts, holding out every fifth text per language for calibration."""
    has_letter = contains_pattern(texts, r"\pL")
    normalized = as_objects(normalize_letters(texts.filter(has_letter)))
    encoded_texts = [to_code_points(text.split()) for text in normalized]
    label_names = labels.filter(has_letter).to_numpy(zero_copy_only=False)
    languages, targets = np.unique(label_names, return_inverse=True)
    if not encoded_texts:
        return LanguageModel(
            (), np.zeros((2**BUCKET_BITS, 3), np.float32), np.zeros((1, 1))
        )
    is_held_out = np.zeros(len(encoded_texts), bool)
    for language in range(len(languages)):
        rows = np.flatnonzero(targets == language)
        is_held_out[
            rows[_CALIBRATION_SAMPLE_INTERVAL - 1 :: _CALIBRATION_SAMPLE_INTERVAL]
        ] = True

    rng = np.random.default_rng(config.seed)
    examples = list(zip(encoded_texts, targets, strict=True))
    train_set = [examples[row] for row in np.flatnonzero(~is_held_out)]
    calibration_set = [examples[row] for row in np.flatnonzero(is_held_out)]
    model = LanguageModel(
        tuple(languages), *_run_sgd(train_set, len(languages), config, rng)
    )
    return _calibrate(model, calibration_set, config, rng) if calibration_set else model


def _run_sgd(
    examples: list[tuple[np.ndarray, int]],
    n_classes: int,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run SGD on one random snippet per step, decaying the learning rate linearly to zero."""
    table = np.zeros((2**BUCKET_BITS, config.dimensions + 2), np.float32)
    embeddings = table[:, :-2]
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, n_classes))
    n_steps = max(config.min_steps, config.epochs * len(examples))
    for step, row in enumerate(rng.integers(len(examples), size=n_steps)):
        code_points, target = examples[row]
        ids, counts = np.unique(_sample_snippet(code_points, rng), return_counts=True)
        frequencies = counts / counts.sum()
        mean_embedding = frequencies @ embeddings[ids]
        error = _softmax(mean_embedding @ weights)
        error[target] -= 1
        error *= config.learning_rate * (1 - step / n_steps)
        embeddings[ids] -= _EMBEDDING_RATE_FACTOR * np.outer(
            frequencies, weights @ error
        )
        weights -= np.outer(mean_embedding, error) / max(
            1.0, mean_embedding @ mean_embedding
        )
    table[:, -2] = 1
    for code_points, _ in examples:
        table[subword_ids(code_points), -1] = 1
    table[NO_SUBWORD] = 0
    return table, weights


def _calibrate(
    model: LanguageModel,
    examples: list[tuple[np.ndarray, int]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit the temperature by maximum likelihood, then set the rejection thresholds.

    The familiarity threshold is halfway between a low quantile of the calibration texts and the
    value expected for an unseen script, whose n-grams hit known buckets only by hash collision.
    """
    samples = [
        examples[row] for row in rng.integers(len(examples), size=_CALIBRATION_SNIPPETS)
    ]
    sums = np.array(
        [model.table[_sample_snippet(text, rng)].sum(axis=0) for text, _ in samples]
    )
    targets = np.array([target for _, target in samples])

    def log_loss(candidate: LanguageModel) -> float:
        # The epsilon prevents a few mislabelled examples from dominating the temperature fit.
        return -np.log(
            candidate.chances(sums)[np.arange(len(sums)), targets] + 1e-3
        ).mean()

    grid = product(np.geomspace(1 / 16, 4, 13), (0.0, 0.25, 0.5, 0.75))
    model = min(
        (replace(model, sharpness=a, length_power=b) for a, b in grid), key=log_loss
    )
    probabilities = model.chances(sums)
    familiarity_quantile = np.quantile(_familiarity(sums), config.false_rejections)
    return replace(
        model,
        min_score=_find_score_threshold(
            probabilities.max(axis=1), probabilities.argmax(axis=1) == targets, config
        ),
        min_familiarity=float(
            min(
                familiarity_quantile,
                (familiarity_quantile + model.table[:, -1].mean()) / 2,
            )
        ),
    )


def _find_score_threshold(
    scores: np.ndarray, is_correct: np.ndarray, config: TrainingConfig
) -> float:
    """Raise the threshold from 0.5 to meet target precision, within the false rejection limit."""
    for threshold, next_threshold in pairwise(np.linspace(0.5, 0.95, 10).tolist()):
        accepted = is_correct[scores >= threshold]
        meets_precision = accepted.sum() >= config.precision * len(accepted)
        next_false_rejections = is_correct[scores < next_threshold].sum()
        if (
            meets_precision
            or next_false_rejections > config.false_rejections * is_correct.sum()
        ):
            return threshold
    return next_threshold


def _sample_snippet(code_points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the subword ids of a random snippet with a log-uniformly distributed length."""
    min_length, max_length = _SNIPPET_CHARACTERS
    length = int(min_length * (max_length / min_length) ** rng.random())
    start = rng.integers(max(len(code_points) - length, 0) + 1)
    ids = subword_ids(code_points[start : start + length])
    return ids[ids != NO_SUBWORD]


def _familiarity(sums: np.ndarray) -> np.ndarray:
    return sums[:, -1].astype(float) / np.maximum(sums[:, -2], 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

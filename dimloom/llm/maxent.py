"""A class-factored softmax (Goodman, 2001) over hashed n-gram and skip-gram features (Mikolov et al., 2011).

There are `WIDTH` classes of `WIDTH` slots each. Each context feature indexes one row of the weight table for the
class logits. Slot and word features are also hashed with the class to index rows for the within-class logits.
Each token therefore reads and updates only a few short rows, regardless of the table size.
"""

from dataclasses import dataclass

import numpy as np

from dimloom.llm.arrays import Ragged, assign_buckets, mix64

# A row of weights fits in one cache line.
WIDTH = 16
SLOTS = WIDTH * WIDTH

# Each template is (feature type, lookback distances): slot bigram and skip bigram; word bigram, trigram and skip
# bigram; class 4-gram and skip trigram.
_FEATURE_TEMPLATES = (
    ("slot", (1,)),
    ("slot", (2,)),
    ("word", (1,)),
    ("word", (1, 2)),
    ("word", (2,)),
    ("class", (1, 2, 3)),
    ("class", (3, 4)),
)
_CONTEXT_LENGTH = max(max(distances) for _, distances in _FEATURE_TEMPLATES)
# Number of leading features that are also used to predict the slot within the class.
_SLOT_FEATURES = 5
_BATCH_TOKENS = 2048
_LEARNING_RATE = 0.6
_WARM_VISITS = 40
# Maximum update to any weight per batch, even for a text that repeats a single phrase.
_MAX_UPDATE = 1.0
_MAX_LOGIT = 40
_CLUSTER_DIMENSIONS = 8


def _bisect_slots(slots: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
    """Order slots into contiguous clusters of `WIDTH` by recursive bisection along the principal axis."""
    if len(slots) <= WIDTH:
        return slots
    centred = embeddings[slots] - embeddings[slots].mean(axis=0)
    sorted_slots = slots[
        np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable"
        )
    ]
    return np.concatenate(
        [_bisect_slots(half, embeddings) for half in np.split(sorted_slots, 2)]
    )


def _cluster_slots(pair_counts: np.ndarray) -> np.ndarray:
    """Order slots using correspondence analysis so that slots with similar contexts share a class."""
    # The square root prevents a frequently repeated line from dominating an axis.
    cooccurrence = np.sqrt(pair_counts + pair_counts.T)
    np.fill_diagonal(cooccurrence, 0)
    scale = np.sqrt(cooccurrence.sum(axis=0) + 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        cooccurrence / np.outer(scale, scale) - np.outer(scale, scale) / (scale @ scale)
    )
    top_axes = np.argsort(-np.abs(eigenvalues))[:_CLUSTER_DIMENSIONS]
    return _bisect_slots(
        np.arange(SLOTS),
        eigenvectors[:, top_axes] * eigenvalues[top_axes] / scale[:, None],
    )


def _flat_target_indexes(targets: np.ndarray) -> np.ndarray:
    """Return the index of each token's target in a flattened batch of rows."""
    return np.arange(0, len(targets) * WIDTH, WIDTH) + targets


@dataclass(frozen=True)
class Softmaxes:
    """Parameters of the class and within-class softmaxes.

    Attributes:
        places: each slot's position, encoded as its class times `WIDTH` plus its index within the class.
        priors: log frequencies used as logit biases: one row for each class's slots, then one for the classes.
        weights: the hashed table of logit rows.
        visits: the training token count per weight row; the row's learning rate decays with its square root.
    """

    places: np.ndarray
    priors: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(
        cls, pair_counts: np.ndarray, is_occupied: np.ndarray, num_rows: int
    ) -> "Softmaxes":
        """Initialise a unigram model from slot bigram counts and a mask of the slots that contain a word."""
        slot_order = _cluster_slots(pair_counts)
        counts = (pair_counts.sum(axis=0) + np.where(is_occupied, 1, 1e-12))[
            slot_order
        ].reshape(WIDTH, WIDTH)
        counts = np.vstack([counts, counts.sum(axis=1)])
        priors = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(
            np.argsort(slot_order),
            priors,
            np.zeros((num_rows, WIDTH), np.float32),
            np.zeros(num_rows),
        )

    def log_probabilities(self, tokens: Ragged, slots: np.ndarray) -> np.ndarray:
        """Return the natural logarithm of P(slot | history) for every token."""
        log_probs = np.zeros(len(slots))
        for weight_rows, prior_rows, targets in self._factors(tokens, slots):
            for start in range(0, len(slots), _BATCH_TOKENS):
                batch = slice(start, start + _BATCH_TOKENS)
                exp_logits, normalisers = self._odds(
                    self.weights.take(weight_rows[:, batch], axis=0), prior_rows[batch]
                )
                log_probs[batch] += np.log(
                    exp_logits.take(_flat_target_indexes(targets[batch])) / normalisers
                )
        return log_probs

    def learn(self, tokens: Ragged, slots: np.ndarray) -> None:
        """Run mini-batch gradient descent on the log loss, using strided batches to interleave the texts."""
        num_batches = -(-len(slots) // _BATCH_TOKENS)
        for weight_rows, prior_rows, targets in self._factors(tokens, slots):
            for start in range(num_batches):
                batch = slice(start, None, num_batches)
                self._step(
                    weight_rows[:, batch].copy(), prior_rows[batch], targets[batch]
                )

    def _factors(
        self, tokens: Ragged, slots: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return weight row indexes, prior row indexes and targets for the class and within-class softmaxes.

        The weight row indexes have shape (features, tokens).
        """
        classes, within_class_indexes = np.divmod(self.places[slots], WIDTH)
        positions = np.arange(len(slots)) + _CONTEXT_LENGTH * (tokens.rows() + 1)
        feature_values = {
            "word": tokens.values,
            "slot": slots + 1,
            "class": classes + 1,
        }
        padded = np.zeros(len(slots) + _CONTEXT_LENGTH * len(tokens), np.uint64)
        features = np.repeat(
            mix64(np.arange(len(_FEATURE_TEMPLATES)))[:, None], len(slots), axis=1
        )
        for feature, (feature_type, distances) in zip(
            features, _FEATURE_TEMPLATES, strict=True
        ):
            padded[positions] = feature_values[feature_type]
            for distance in distances:
                feature[:] = mix64(feature + padded[positions - distance])
        num_rows = len(self.weights)
        return [
            (assign_buckets(features, num_rows), np.full(len(slots), WIDTH), classes),
            (
                assign_buckets(
                    features[:_SLOT_FEATURES] + mix64(classes + WIDTH), num_rows
                ),
                classes,
                within_class_indexes,
            ),
        ]

    def _odds(
        self, feature_weights: np.ndarray, prior_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self.priors.take(prior_rows, axis=0)
        for weights in feature_weights:
            logits += weights
        exp_logits = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        return exp_logits, exp_logits @ np.ones(WIDTH, np.float32)

    def _step(
        self, weight_rows: np.ndarray, prior_rows: np.ndarray, targets: np.ndarray
    ) -> None:
        feature_weights = self.weights.take(weight_rows, axis=0)
        errors, normalisers = self._odds(feature_weights, prior_rows)
        errors *= (-1 / normalisers)[:, None]
        errors.ravel()[_flat_target_indexes(targets)] += 1
        previous_visits = self.visits.take(weight_rows)
        np.add.at(self.visits, weight_rows.ravel(), 1.0)
        batch_visits = self.visits.take(weight_rows) - previous_visits
        learning_rates = np.minimum(
            _LEARNING_RATE / np.sqrt(previous_visits + batch_visits + _WARM_VISITS),
            _MAX_UPDATE / batch_visits,
        )
        updates = learning_rates.astype(np.float32)[:, :, None] * errors
        # Scatter-add cost scales with the element count, so update each pair of weights as one complex number.
        pair_indexes = (
            weight_rows.reshape(-1, 1) * (WIDTH // 2) + np.arange(WIDTH // 2)
        ).ravel()
        np.add.at(
            self.weights.view(np.complex64).ravel(),
            pair_indexes,
            updates.view(np.complex64).ravel(),
        )

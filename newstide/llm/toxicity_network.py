"""A small convolutional text classifier (Kim, 2014) with k-max pooling (Kalchbrenner et al., 2014), in NumPy.

Texts are sequences of 64-bit word hashes. Pooling is sensitive to single words, so a hash collision must not give an
unrelated word a predictive word's embedding: each slot stores its word's full hash, and all other words map to one
extra out-of-vocabulary slot.
"""

import math
from dataclasses import dataclass

import numpy as np

# Long texts are convolved in slices of this many words.
SLICE_WORDS = 1 << 15


@dataclass(frozen=True)
class Hyperparameters:
    """Network architecture and training settings.

    Training runs for ``passes`` epochs; small datasets are repeated to reach a total of ``steps`` optimizer steps.
    """

    slots: int = 1 << 18
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    pooled: int = 4
    min_documents: int = 2
    steps: int = 400
    batch: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0
    passes: int = 2


class Network:
    """A CNN with embeddings, ``filters`` kernels per width, k-max pooling (k = ``pooled``) and a logistic output.

    Gradients reach only the words selected by pooling, which never include rare words after random initialization.
    The first embedding dimension is therefore frozen at the word's positive-class evidence; the others are trainable.
    """

    def __init__(self, settings: Hyperparameters):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters)
        self.hashes = np.zeros(settings.slots + 1, np.uint64)
        self.embeddings = rng.normal(
            0, 0.1, (settings.slots + 1, settings.dimensions)
        ).astype(np.float32)
        self.in_width = np.repeat(
            np.arange(widths.max()) < widths[:, None], settings.dimensions, axis=1
        )
        self.kernels = (rng.normal(0, 0.3, self.in_width.shape) * self.in_width).astype(
            np.float32
        )
        self.kernels[:, :: settings.dimensions] = np.abs(
            self.kernels[:, :: settings.dimensions]
        )
        self.biases = np.full(len(widths), 0.1, np.float32)
        self.output = np.zeros(len(widths) * settings.pooled + 2)

    def score(self, word_hashes: np.ndarray) -> float:
        """Return the positive-class probability for a full text."""
        return self._probability(self.slots(word_hashes), self.embeddings[:, 0])

    def score_as_unseen(
        self, slots: np.ndarray, label: int, evidence: np.ndarray
    ) -> float:
        """Score the slots of a labelled text using leave-one-out ``evidence``."""
        return self._probability(slots, evidence[label])

    def slots(self, word_hashes: np.ndarray) -> np.ndarray:
        """Map each word hash to its slot, or to the out-of-vocabulary slot if it is unknown."""
        slots = (word_hashes % self.settings.slots).astype(np.int32)
        return np.where(
            self.hashes.take(slots) == word_hashes, slots, self.settings.slots
        )

    def assign_slots(
        self, words: np.ndarray, positive: np.ndarray, total: np.ndarray, share: float
    ) -> np.ndarray:
        """Assign each slot its highest-evidence word, given document frequencies and the positive rate ``share``.

        Returns each slot's leave-one-out evidence for label 0 and for label 1, which prevents a training text's own
        label from leaking into its features. Until the network is fitted, every score equals ``share``.
        """

        def get_evidence(num_positive: np.ndarray, num_total: np.ndarray) -> np.ndarray:
            return word_evidence(num_positive, num_total, share) * (
                num_total >= self.settings.min_documents
            )

        ranked = np.lexsort([words, -total, -get_evidence(positive, total)])
        slots, first = np.unique(words[ranked] % self.settings.slots, return_index=True)
        counts = np.zeros((2, len(self.hashes)))
        self.hashes[slots], counts[:, slots] = words[ranked[first]], (
            positive[ranked[first]],
            total[ranked[first]],
        )
        self.embeddings[:, 0] = get_evidence(*counts)
        self.output[-1] = np.log(share / (1 - share))
        return np.array(
            [get_evidence(counts[0] - label, counts[1] - 1) for label in (0, 1)],
            np.float32,
        )

    def fit(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        evidence: np.ndarray,
        is_holdout: np.ndarray,
        progress: tuple[float, float] = (0, 1),
    ) -> None:
        """Train on the slot-encoded ``texts``, excluding those flagged by ``is_holdout``.

        ``progress`` gives the start and end of this call as fractions of the full training schedule.
        """
        if examples := [
            (texts[row], evidence[labels[row]], labels[row])
            for row in np.flatnonzero(~is_holdout)
        ]:
            self._descend(examples, *progress)

    def weights(self) -> np.ndarray:
        """Return a copy of all trainable parameters as a flat vector."""
        return np.concatenate([weights.ravel() for weights in self._learned()])

    def move(self, change: np.ndarray) -> None:
        """Add a flat update vector, laid out like ``weights``, to the trainable parameters in place."""
        for weights in self._learned():
            delta, change = np.split(change, [weights.size])
            weights += delta.reshape(weights.shape)

    def _learned(self) -> list[np.ndarray]:
        return [self.kernels, self.biases, self.output, self.embeddings[:, 1:]]

    def _probability(self, slots: np.ndarray, evidence: np.ndarray) -> float:
        top_k = np.zeros((len(self.biases), self.settings.pooled), np.float32)
        for start in range(0, len(slots), SLICE_WORDS):
            windows = self._windows(
                slots[start : start + SLICE_WORDS + max(self.settings.widths)], evidence
            )
            activations = self.kernels @ windows[:SLICE_WORDS].T + self.biases[:, None]
            top_k = np.sort(np.hstack([top_k, activations]))[:, -self.settings.pooled :]
        return _sigmoid(self.output @ _features(top_k, len(slots)))

    def _descend(
        self,
        examples: list[tuple[np.ndarray, np.ndarray, int]],
        start: float,
        end: float,
    ) -> None:
        """Minimize log loss with Adam, decaying the learning rate linearly to zero as progress reaches 1."""
        settings = self.settings
        dense_params = [self.kernels, self.biases, self.output]
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in dense_params] for _ in range(2)
        )
        order = np.random.default_rng(settings.seed).permutation(len(examples))
        steps = math.ceil(
            max(settings.steps * (end - start), len(examples) / settings.batch)
        )
        for step, batch in enumerate(
            np.resize(order, (steps, settings.batch)), start=1
        ):
            gradients = zip(*(self._backpropagate(*examples[index]) for index in batch))
            decay = 1 - start - (end - start) * (step - 1) / steps
            step_size = (
                settings.learning_rate
                * decay
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weights, m, v, gradient in zip(
                dense_params, first_moments, second_moments, map(sum, gradients)
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)

    def _backpropagate(
        self, slots: np.ndarray, evidence: np.ndarray, label: int
    ) -> list[np.ndarray]:
        """Update the embeddings selected by pooling for one text, and return the kernel, bias and output gradients."""
        k = self.settings.pooled
        dimensions = self.settings.dimensions
        windows = self._windows(slots, evidence)
        activations = np.pad(
            self.kernels @ windows.T + self.biases[:, None], [(0, 0), (0, k)]
        )
        top_k_idx = np.argsort(activations)[:, -k:]
        top_k = np.take_along_axis(activations, top_k_idx, 1)
        features = _features(top_k, len(slots))
        error = _sigmoid(self.output @ features) - label

        kernel_idx = np.nonzero(top_k > 0)[0]
        window_idx = top_k_idx[top_k > 0]
        activation_grads = np.zeros((len(self.biases), len(window_idx)), np.float32)
        activation_grads[kernel_idx, np.arange(len(window_idx))] = (
            error * self.output[:-2][top_k.ravel() > 0]
        )
        grads = (activation_grads.T @ self.kernels).reshape(-1, dimensions)
        word_idx = (window_idx[:, None] + np.arange(max(self.settings.widths))).ravel()
        valid = word_idx < len(slots)
        np.subtract.at(
            self.embeddings[:, 1:],
            slots[word_idx[valid]],
            self.settings.embedding_rate * grads[valid, 1:],
        )
        return [
            activation_grads @ windows[window_idx],
            activation_grads.sum(axis=1),
            error * features,
        ]

    def _windows(self, slots: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """Return a zero-padded sliding window of concatenated embeddings starting at each word."""
        vectors = self.embeddings.take(slots, 0)
        vectors[:, 0] = evidence[slots]
        windows = np.zeros(
            (len(vectors), max(self.settings.widths), self.settings.dimensions),
            np.float32,
        )
        for shift in range(min(windows.shape[:2])):
            windows[: len(vectors) - shift, shift] = vectors[shift:]
        return windows.reshape(len(vectors), self.kernels.shape[1])


def word_evidence(positive: np.ndarray, total: np.ndarray, share: float) -> np.ndarray:
    """Score each word by how far the Wilson lower bound of its positive rate exceeds the base rate ``share``."""
    total = np.maximum(total, 1)
    positive = np.clip(positive, 0, total)
    lower_bound = (
        positive + 2 - 2 * np.sqrt(positive * (total - positive) / total + 1)
    ) / (total + 4)
    return 5 * np.maximum(lower_bound - share, 0) / (1 - share)


def _features(top_k: np.ndarray, num_words: int) -> np.ndarray:
    """Append log length and a bias term to the pooled activations, which grow with length even for non-toxic text."""
    return np.concatenate([top_k.ravel(), [np.log1p(num_words / 256), 1]])


def _sigmoid(value: float) -> float:
    return 0.5 + 0.5 * np.tanh(value / 2)

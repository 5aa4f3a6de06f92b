"""A bidirectional LSTM that classifies each block of a page as article content or boilerplate.

A block's input is the sum of the embeddings of its HTML path tokens (``marks``), the mean of its hashed word
embeddings, and a few numeric features. Running in both directions provides whole-page context: a short line between
two paragraphs is a heading, and a fluent paragraph after "Comments" is not part of the article.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, sigmoid
from tillbook.llm.html_blocks import Block

MARK_BUCKETS, MARK_WIDTH = 1 << 16, 16
WORD_BUCKETS, WORD_WIDTH = 1 << 16, 8
N_NUMERIC_FEATURES = 4
HIDDEN_SIZE = 24
# Without clipping, the cell state could grow with page length until it saturates and misses the end of a long article.
CELL_CLIP = 2.0
PAGES_PER_STEP = 32
LEARNING_RATE = 0.12
DIRECTIONS = ("forwards", "backwards")

Weights = dict[str, np.ndarray]


class Pages(NamedTuple):
    """A batch of pages as flat arrays: hashed tokens with per-block counts, numeric features, and blocks per page."""

    marks: np.ndarray
    n_marks: np.ndarray
    words: np.ndarray
    n_words: np.ndarray
    measures: np.ndarray
    n_blocks: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> "Pages":
        blocks = [block for page in pages for block in page]
        marks = [
            " ".join([*block.path, f"in:{block.tag}"]).encode().split()
            for block in blocks
        ]
        words = [block.text.encode().lower().split() for block in blocks]
        (marks, n_marks), (words, n_words) = _hash_features(
            marks, MARK_BUCKETS
        ), _hash_features(words, WORD_BUCKETS)
        link_density = [4 * block.link_share for block in blocks]
        ends_sentence = [block.text[-1] in ".!?" for block in blocks]
        features = np.column_stack(
            [
                np.log(n_words).clip(max=5) - 2,
                link_density,
                ends_sentence,
                np.ones(len(blocks)),
            ]
        )
        return cls(
            marks,
            n_marks,
            words,
            n_words,
            features.astype(np.float32),
            np.array([len(page) for page in pages]),
        )

    @classmethod
    def joined(cls, batches: Sequence["Pages"]) -> "Pages":
        return cls(*map(np.concatenate, zip(*batches)))

    def reading_order(self, direction: str) -> list[np.ndarray]:
        """Return the block indices for each time step. Longer pages come first, so active pages form a prefix."""
        order = np.argsort(-self.n_blocks, kind="stable")
        starts = lengths_to_offsets(self.n_blocks)[order]
        lengths = self.n_blocks[order]
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0]))
        first_idx, stride = (
            (starts, 1) if direction == "forwards" else (starts + lengths - 1, -1)
        )
        return [
            first_idx[:n_pages] + step * stride
            for step, n_pages in enumerate(batch_sizes)
        ]


def predict_article_probabilities(weights: Weights, pages: Pages) -> np.ndarray:
    """Return the probability that each block is part of the article."""
    return (
        _read(weights, pages, _build_inputs(weights, pages))[0]
        if len(pages.n_words)
        else np.zeros(0)
    )


def train_labeller(
    examples: Sequence[tuple[Sequence[Block], Sequence[bool]]],
    shared_init_marks: Collection[str],
    epochs: int,
    seed: int = 0,
) -> Weights:
    """Train on pages with labelled blocks, minimising cross-entropy with AdaGrad and backpropagation through time.

    :param shared_init_marks: path tokens initialised to the same embedding, so that rare ones benefit from common ones.
    """
    rng = np.random.default_rng(seed)
    weights = initialize_weights(rng)
    weights["marks"][
        _hash_features([[mark.encode() for mark in shared_init_marks]], MARK_BUCKETS)[0]
    ] = rng.normal(0, 2, MARK_WIDTH)
    grad_sq_sums = {
        name: np.full_like(values, 1e-2) for name, values in weights.items()
    }
    encoded = [
        (Pages.of([blocks]), np.array(labels, np.float32))
        for blocks, labels in examples
    ]
    for _ in range(epochs):
        for batch_idx in np.array_split(
            rng.permutation(len(encoded)), -(-len(encoded) // PAGES_PER_STEP)
        ):
            pages, labels = zip(*(encoded[i] for i in batch_idx))
            for name, (rows, grad) in compute_gradients(
                weights, Pages.joined(pages), np.concatenate(labels)
            ).items():
                grad_sq_sums[name][rows] += grad**2
                weights[name][rows] -= (
                    LEARNING_RATE * grad / np.sqrt(grad_sq_sums[name][rows])
                )
    return weights


def initialize_weights(rng: np.random.Generator) -> Weights:
    """Create the initial weights. Embeddings start at zero so that tokens unseen in training contribute nothing."""
    n_inputs = MARK_WIDTH + WORD_WIDTH + N_NUMERIC_FEATURES
    weights = {
        "marks": np.zeros((MARK_BUCKETS, MARK_WIDTH)),
        "words": np.zeros((WORD_BUCKETS, WORD_WIDTH)),
        "output": rng.normal(0, 0.2, 2 * HIDDEN_SIZE),
        **{
            direction: rng.normal(0, 0.2, (n_inputs + HIDDEN_SIZE, 4 * HIDDEN_SIZE))
            for direction in DIRECTIONS
        },
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_gradients(
    weights: Weights, pages: Pages, labels: np.ndarray
) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
    """Return the affected rows of each weight array and the gradient of the summed cross-entropy for those rows."""
    inputs = _build_inputs(weights, pages)
    probabilities, states, traces = _read(weights, pages, inputs, keep_traces=True)
    grad_logits = probabilities - labels
    grads = {"output": (slice(None), grad_logits @ states)}
    grad_inputs = np.zeros_like(inputs)
    for direction, w_output in zip(DIRECTIONS, np.split(weights["output"], 2)):
        grad_gates, prev_states = _backpropagate_through_time(
            weights[direction], traces[direction], np.outer(grad_logits, w_output)
        )
        grads[direction] = slice(None), np.hstack([inputs, prev_states]).T @ grad_gates
        grad_inputs += grad_gates @ weights[direction][:-HIDDEN_SIZE].T
    grad_words = (
        grad_inputs[:, MARK_WIDTH : MARK_WIDTH + WORD_WIDTH] / pages.n_words[:, None]
    )
    grads["marks"] = _sum_gradients_by_bucket(
        pages.marks, pages.n_marks, grad_inputs[:, :MARK_WIDTH]
    )
    grads["words"] = _sum_gradients_by_bucket(pages.words, pages.n_words, grad_words)
    return grads


def _hash_features(
    token_lists: Sequence[Sequence[bytes]], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    buckets = (
        np.array([crc32(token) for tokens in token_lists for token in tokens], np.int64)
        % n_buckets
    )
    return buckets, np.array([len(tokens) for tokens in token_lists], np.int64)


def _build_inputs(weights: Weights, pages: Pages) -> np.ndarray:
    mark_sums = np.add.reduceat(
        weights["marks"][pages.marks], lengths_to_offsets(pages.n_marks)[:-1]
    )
    word_sums = np.add.reduceat(
        weights["words"][pages.words], lengths_to_offsets(pages.n_words)[:-1]
    )
    return np.hstack(
        [
            mark_sums,
            word_sums / pages.n_words[:, None].astype(word_sums.dtype),
            pages.measures,
        ]
    )


def _sum_gradients_by_bucket(
    buckets: np.ndarray, counts: np.ndarray, grad_blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_buckets, inverse = np.unique(buckets, return_inverse=True)
    return unique_buckets, np.column_stack(
        [np.bincount(inverse, np.repeat(column, counts)) for column in grad_blocks.T]
    )


def _read(
    weights: Weights, pages: Pages, inputs: np.ndarray, keep_traces: bool = False
) -> tuple[np.ndarray, np.ndarray, dict[str, list[tuple]]]:
    """Run the forward pass. Return block probabilities, both directions' hidden states, and backpropagation traces."""
    states = np.empty((len(inputs), 2, HIDDEN_SIZE), inputs.dtype)
    traces = {name: [] for name in DIRECTIONS}
    for direction_idx, direction in enumerate(DIRECTIONS):
        input_proj = inputs @ weights[direction][:-HIDDEN_SIZE]
        w_hidden = weights[direction][-HIDDEN_SIZE:]
        hidden = cell = np.zeros((len(pages.n_blocks), HIDDEN_SIZE), inputs.dtype)
        for blocks in pages.reading_order(direction):
            prev_hidden = hidden[: len(blocks)]
            prev_cell = cell[: len(blocks)]
            gates = (
                (input_proj[blocks] + prev_hidden @ w_hidden)
                .reshape(len(blocks), 4, HIDDEN_SIZE)
                .swapaxes(0, 1)
            )
            (in_gate, forget_gate, out_gate), candidate = sigmoid(gates[:3]), np.tanh(
                gates[3]
            )
            cell = (forget_gate * prev_cell + in_gate * candidate).clip(
                -CELL_CLIP, CELL_CLIP
            )
            states[blocks, direction_idx] = hidden = out_gate * np.tanh(cell)
            if keep_traces:
                traces[direction].append(
                    (
                        blocks,
                        prev_hidden,
                        prev_cell,
                        in_gate,
                        forget_gate,
                        out_gate,
                        candidate,
                        cell,
                    )
                )
    states = states.reshape(len(inputs), -1)
    return sigmoid(states @ weights["output"]), states, traces


def _backpropagate_through_time(
    w_gates: np.ndarray, trace: list[tuple], grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gate pre-activation gradients and the previous hidden state for each block."""
    grad_gates = np.empty((len(grad_states), 4 * HIDDEN_SIZE), w_gates.dtype)
    prev_states = np.empty_like(grad_states)
    grad_hidden_next, grad_cell_next = np.zeros(
        (2, len(trace[0][0]), HIDDEN_SIZE), w_gates.dtype
    )
    for (
        blocks,
        prev_hidden,
        prev_cell,
        in_gate,
        forget_gate,
        out_gate,
        candidate,
        cell,
    ) in reversed(trace):
        active = slice(len(blocks))
        tanh_cell = np.tanh(cell)
        grad_hidden = grad_states[blocks] + grad_hidden_next[active]
        grad_cell = (
            grad_hidden * out_gate * (1 - tanh_cell**2) + grad_cell_next[active]
        ) * (np.abs(cell) < CELL_CLIP)
        step_grads = np.hstack(
            [
                grad_cell * candidate * in_gate * (1 - in_gate),
                grad_cell * prev_cell * forget_gate * (1 - forget_gate),
                grad_hidden * tanh_cell * out_gate * (1 - out_gate),
                grad_cell * in_gate * (1 - candidate**2),
            ]
        )
        grad_gates[blocks], prev_states[blocks] = step_grads, prev_hidden
        grad_hidden_next[active], grad_cell_next[active] = (
            step_grads @ w_gates[-HIDDEN_SIZE:].T,
            grad_cell * forget_gate,
        )
    return grad_gates, prev_states

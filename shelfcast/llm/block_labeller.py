"""A bidirectional LSTM that labels each block of a page as article content or boilerplate.

A block's input concatenates the sum of its tag path embeddings, the mean of its hashed word
embeddings, and a few numeric features. One LSTM runs forward and one backward, so each label
depends on the whole page (based on Leonhardt et al., "Boilerplate Removal using a Neural Sequence
Labeling Model", 2020). A skip connection from input to output preserves strong markup signals even
when the hidden states drift. All pages in a batch are processed together, one block per time step,
without padding.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import lengths_to_offsets, lengths_to_row_indices
from shelfcast.llm.html_blocks import Block
from shelfcast.llm.words import hash_words

N_WORD_BUCKETS = 2048
PATH_WIDTH = 16
WORD_WIDTH = 8
N_MEASURES = 6
STATE_WIDTH = 24

_PAGES_PER_BATCH = 16
_LEARNING_RATE = 0.02
_WORD_DROPOUT_RATE = 0.3
# Mostly 0 or 1: frequent partial dropout would teach the model to ignore a path name's absence.
_PATH_DROPOUT_RATES = [0] * 7 + [0.3, 1, 1]
_DIRECTION_INDICES = np.arange(2)[:, None]

Weights = dict[str, np.ndarray]


class BlockFeatures(NamedTuple):
    """Features for a batch of pages. ``paths`` and ``words`` are ragged, with one row per block."""

    n_blocks: np.ndarray
    paths: np.ndarray
    n_paths: np.ndarray
    words: np.ndarray
    n_words: np.ndarray
    measures: np.ndarray


@dataclass(frozen=True)
class BlockLabeller:
    """A trained model. Path name ids start at 1; 0 is out of vocabulary and has no effect."""

    path_names: dict[str, int]
    weights: Weights

    def label(self, pages: Sequence[Sequence[Block]]) -> np.ndarray:
        """Predict whether each block is article content, as one flat mask in input order."""
        return forward(self.weights, extract_features(pages, self.path_names)) > 0


def fit_labeller(
    pages: Sequence[Sequence[Block]],
    labels: Sequence[Sequence[bool]],
    maskable_names: Collection[str],
    n_epochs: int = 4,
    seed: int = 0,
) -> BlockLabeller:
    """Train with Adam, applying per-page dropout to the path names in ``maskable_names``."""
    page_counts = Counter(
        name for page in pages for name in set().union(*(b.path for b in page))
    )
    names = sorted(name for name, count in page_counts.items() if count > 1)
    path_vocab = {name: path_id for path_id, name in enumerate(names, start=1)}
    is_maskable = np.array([False, *(name in maskable_names for name in names)])

    length_order = np.argsort([len(page) for page in pages], kind="stable")
    batches = [
        (
            extract_features([pages[i] for i in indices], path_vocab),
            np.concatenate([labels[i] for i in indices]),
        )
        for indices in np.array_split(length_order, -(-len(pages) // _PAGES_PER_BATCH))
    ]
    rng = np.random.default_rng(seed)
    weights = initialize_weights(len(is_maskable), rng)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    batch_order = np.concatenate(
        [rng.permutation(len(batches)) for _ in range(n_epochs)]
    )
    for step, batch_index in enumerate(batch_order, start=1):
        features, targets = batches[batch_index]
        lr = _LEARNING_RATE * (1 - step / len(batch_order)) * (1 - 0.99**step) ** 0.5
        for name, grad in compute_gradients(
            weights, _apply_feature_dropout(features, is_maskable, rng), targets
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return BlockLabeller(path_vocab, weights)


def extract_features(
    pages: Sequence[Sequence[Block]], path_vocab: dict[str, int]
) -> BlockFeatures:
    """Convert pages to the model's input features."""
    blocks = [block for page in pages for block in page]
    ids_by_path = {
        path: sorted(path_vocab.get(name, 0) for name in path)
        for path in {block.path for block in blocks}
    }
    words = hash_words(pa.array([block.text for block in blocks], pa.string()))
    numeric_features = np.array(
        [(b.link_share, b.text[-1] in ".!?", b.n_closed, b.n_opened) for b in blocks]
    ).reshape(-1, 4)
    numeric_features[:, 2:] = np.minimum(numeric_features[:, 2:], 4) - 1
    length_features = np.log(np.minimum(words.lengths, 150)) / 2 - 1, words.lengths <= 3
    return BlockFeatures(
        np.array([len(page) for page in pages], np.int64),
        np.array(
            [path_id for block in blocks for path_id in ids_by_path[block.path]],
            np.int64,
        ),
        np.array([len(block.path) for block in blocks], np.int64),
        (words.values % N_WORD_BUCKETS).astype(np.int64),
        words.lengths,
        np.column_stack([numeric_features, *length_features]).astype(np.float32),
    )


def initialize_weights(n_path_names: int, rng: np.random.Generator) -> Weights:
    """Create small random weights. The leading axis of size 2 indexes the LSTM direction."""
    n_inputs = PATH_WIDTH + WORD_WIDTH + N_MEASURES
    n_gates = 4 * STATE_WIDTH
    shapes = {
        "paths": (n_path_names, PATH_WIDTH),
        "words": (N_WORD_BUCKETS, WORD_WIDTH),
        "input": (2, n_inputs, n_gates),
        "state": (2, STATE_WIDTH, n_gates),
        "bias": (2, 1, n_gates),
        "output": (2, STATE_WIDTH, 1),
        "direct": (n_inputs,),
    }
    weights = {
        name: rng.normal(0, 0.1, shape).astype("f4") for name, shape in shapes.items()
    }
    weights["paths"][0] = 0
    return weights


def forward(
    weights: Weights, features: BlockFeatures, tape: list | None = None
) -> np.ndarray:
    """Return each block's logit of being article content.

    If ``tape`` is given, append the activations that ``compute_gradients`` needs to it.
    """
    inputs = _build_inputs(weights, features)
    input_proj = inputs @ weights["input"] + weights["bias"]
    states = np.zeros((2, input_proj.shape[1], STATE_WIDTH), input_proj.dtype)
    state = cell = np.zeros((2, len(features.n_blocks), STATE_WIDTH), input_proj.dtype)
    for blocks in _iter_bidirectional_steps(features.n_blocks):
        prev_state = state[:, : blocks.shape[1]]
        prev_cell = cell[:, : blocks.shape[1]]
        # sigmoid(2x) = (1 + tanh(x)) / 2, so a single tanh call covers all four gates.
        gates = np.tanh(
            input_proj[_DIRECTION_INDICES, blocks] + prev_state @ weights["state"]
        )
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        cell = forget_gate * prev_cell + input_gate * candidate
        state = states[_DIRECTION_INDICES, blocks] = output_gate * np.tanh(cell)
        if tape is not None:
            tape.append((blocks, prev_state, prev_cell, gates, cell, state))
    return (states @ weights["output"]).sum(axis=(0, 2)) + inputs @ weights["direct"]


def compute_gradients(
    weights: Weights, features: BlockFeatures, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
    tape = []
    logits = forward(weights, features, tape)
    d_logits = (((1 + np.tanh(logits / 2)) / 2 - labels) / len(labels)).astype(
        logits.dtype
    )
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    d_input_proj = np.zeros((2, len(labels), 4 * STATE_WIDTH), logits.dtype)
    d_state_next, d_cell_next = np.zeros(
        (2, 2, len(features.n_blocks), STATE_WIDTH), logits.dtype
    )
    for blocks, prev_state, prev_cell, gates, cell, state in reversed(tape):
        n_active = blocks.shape[1]
        d_output = d_logits[blocks][..., None]
        tanh_cell = np.tanh(cell)
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        d_state = d_state_next[:, :n_active] + d_output * weights["output"].mT
        d_cell = d_cell_next[:, :n_active] + d_state * output_gate * (1 - tanh_cell**2)
        d_gates = (
            d_cell * candidate / 2,
            d_cell * prev_cell / 2,
            d_state * tanh_cell / 2,
        )
        d_preact = np.concatenate([*d_gates, d_cell * input_gate], axis=2) * (
            1 - gates**2
        )
        d_input_proj[_DIRECTION_INDICES, blocks] = d_preact
        d_state_next[:, :n_active] = d_preact @ weights["state"].mT
        d_cell_next[:, :n_active] = d_cell * forget_gate
        grads["output"] += state.mT @ d_output
        grads["state"] += prev_state.mT @ d_preact
    inputs = _build_inputs(weights, features)
    grads["input"], grads["direct"] = inputs.T @ d_input_proj, d_logits @ inputs
    grads["bias"] = d_input_proj.sum(axis=1, keepdims=True)
    d_inputs = (d_input_proj @ weights["input"].mT).sum(axis=0) + np.outer(
        d_logits, weights["direct"]
    )
    d_paths, d_words, _ = np.split(
        d_inputs, [PATH_WIDTH, PATH_WIDTH + WORD_WIDTH], axis=1
    )
    d_words = d_words / features.n_words[:, None].astype(logits.dtype)
    np.add.at(
        grads["paths"], features.paths, np.repeat(d_paths, features.n_paths, axis=0)
    )
    np.add.at(
        grads["words"], features.words, np.repeat(d_words, features.n_words, axis=0)
    )
    grads["paths"][0] = 0
    return grads


def _build_inputs(weights: Weights, features: BlockFeatures) -> np.ndarray:
    def sum_embeddings(name: str, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights[name].take(ids, axis=0), lengths_to_offsets(lengths)[:-1]
        )

    paths = sum_embeddings("paths", features.paths, features.n_paths)
    words = (
        sum_embeddings("words", features.words, features.n_words)
        / features.n_words[:, None]
    )
    return np.hstack([paths, words, features.measures], dtype=paths.dtype)


def _iter_bidirectional_steps(n_blocks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward block indices of all unfinished pages at each time step."""
    longest_first = np.argsort(-n_blocks, kind="stable")
    lengths = n_blocks[longest_first]
    offsets = lengths_to_offsets(n_blocks)
    endpoints = np.stack([offsets[:-1], offsets[1:] - 1])[:, longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for step, n_active in enumerate(active_counts):
        yield endpoints[:, :n_active] + [[step], [-step]]


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    sigmoid_gates = (1 + gates[..., :-STATE_WIDTH]) / 2
    starts = range(0, 3 * STATE_WIDTH, STATE_WIDTH)
    return [
        *(sigmoid_gates[..., i : i + STATE_WIDTH] for i in starts),
        gates[..., -STATE_WIDTH:],
    ]


def _apply_feature_dropout(
    features: BlockFeatures, is_maskable: np.ndarray, rng: np.random.Generator
) -> BlockFeatures:
    """Mask none, some or all of each page's maskable path names, and randomize some words."""
    dropout_rates = rng.choice(_PATH_DROPOUT_RATES, size=(len(features.n_blocks), 1))
    is_masked = is_maskable & (
        rng.random((len(dropout_rates), len(is_maskable))) < dropout_rates
    )
    page_indices = np.repeat(
        lengths_to_row_indices(features.n_blocks), features.n_paths
    )
    is_replaced = rng.random(len(features.words)) < _WORD_DROPOUT_RATE
    return features._replace(
        paths=np.where(is_masked[page_indices, features.paths], 0, features.paths),
        words=np.where(
            is_replaced,
            rng.integers(N_WORD_BUCKETS, size=len(is_replaced)),
            features.words,
        ),
    )

"""Extract the main text of web pages by sequence labelling (based on Leonhardt, Anand and Khosla, 2020).

A page is a sequence of leaf blocks, each encoded from its tag path, hashed words and shape features. A bidirectional
LSTM classifies each block using the context before and after it, so the same paragraph can be labelled as main text
below the headline and as a reader comment below the article.

Inference needs no shuffle. Only the bounded training sample is shuffled, to the single task that fits the model.
"""

import io
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, length, size, xxhash64

from zonesift.llm.page_blocks import NUM_SHAPE_FEATURES, Blocks, page_blocks
from zonesift.llm.page_examples import build_labelled_examples
from zonesift.llm.words import (
    CASE_FOLDING_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)

PATH_SIZE, WORD_SIZE, STATE_SIZE = 24, 4, 24
WORD_BUCKETS = 1 << 14
# A tag or class name must appear in this many examples to get an embedding. Rarer names act as zero vectors.
MIN_EXAMPLES = 5
MAX_EXAMPLES = 5000
EPOCHS, BATCH_PAGES, LEARNING_RATE = 16, 32, 0.02
# Words far outnumber examples, so word embeddings are regularized with per-step weight decay and dropout.
WORD_DECAY, WORD_DROPOUT = 0.02, 0.5
EPSILON = 1e-12


def extracted_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as ``(page_id, url, text, n_chars)``, training on the pages' own markup."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    model = train_labeller(build_labelled_examples(pages))
    extracted = pages.select(
        "page_id", "url", extract_main_text(model, col("html")).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_main_text(model: "Labeller", html: Column) -> Column:
    """Concatenate the blocks that score at least 0.5, in page order and separated by blank lines.

    Null, empty and boilerplate-only pages return an empty string. See :func:`score_blocks` for parsing details.
    """
    content_blocks = F.filter(
        score_blocks(model, html), lambda block: block["score"] >= 0.5
    )
    return array_join(content_blocks["text"], "\n\n")


def score_blocks(model: "Labeller", html: Column) -> Column:
    """Return ``(text, score)`` for each visible block, where ``score`` is the probability that it is main text.

    Pages are never truncated. Character references are decoded and whitespace runs, including line breaks, collapse to
    one space. Scripts, styles, form controls, hidden elements and null or empty pages produce no blocks. Malformed
    markup is parsed much as a browser would, and invalid UTF-8 becomes the replacement character. The result depends
    only on the page, so identical pages get identical results regardless of other columns.
    """

    @arrow_udf("array<struct<text: string, score: float>>")
    def label_blocks(pages: pa.Array) -> pa.Array:
        results = [
            pa.array(
                [], pa.list_(pa.struct({"text": pa.string(), "score": pa.float32()}))
            )
        ]
        for chunk in slice_batches([pa.record_batch({"text": pages})]):
            batch = _Batch.of(_parse_pages(chunk["text"]), model.names)
            scores = model.forward(batch).scores
            blocks = pa.StructArray.from_arrays(
                [batch.texts, scores.astype(np.float32)], ["text", "score"]
            )
            results.append(pa.ListArray.from_arrays(batch.bounds, blocks))
        return pa.concat_arrays(results)

    return label_blocks(html.cast("string"))


def train_labeller(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> "Labeller":
    """Fit a model on at most ``max_examples`` rows of ``html`` and ``labels`` (one boolean per block).

    Rows are sampled in hash order, so the model does not depend on partitioning. Rows with nulls or no blocks are
    dropped. The job fails if no rows remain or if a page's label count does not match its block count.
    """
    valid_examples = (
        examples.select("html", "labels").dropna().where(size("labels") > 0)
    )
    sample = (
        valid_examples.orderBy(xxhash64("html", "labels"))
        .limit(max_examples)
        .coalesce(1)
    )
    (model_row,) = sample.mapInArrow(_fit, "model binary").collect()
    arrays = dict(np.load(io.BytesIO(model_row.model)))
    return Labeller(arrays.pop("names"), arrays)


def _parse_pages(pages: pa.Array) -> list[Blocks]:
    return [
        page_blocks((html or b"").decode(errors="replace"))
        for html in pages.cast(pa.large_binary()).to_pylist()
    ]


def _hash_mark_names(page: Blocks) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(name.encode()) for name, _, _ in page.marks],
        np.uint64,
    )


class _Batch(NamedTuple):
    """The concatenated blocks of a batch of pages. Page ``i`` spans blocks ``bounds[i]`` to ``bounds[i + 1]``.

    Each row of ``marks`` holds a tag or class name id, a start block and an end block. Pages are stored as packed
    sequences, longest first, to avoid padding: at timestep ``t`` the two directions process the blocks
    ``reading[:, steps[t] : steps[t + 1]]``.
    """

    texts: pa.Array
    bounds: np.ndarray
    shapes: np.ndarray
    marks: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray
    reading: np.ndarray
    steps: list[int]

    @classmethod
    def of(cls, pages: list[Blocks], name_hashes: np.ndarray) -> "_Batch":
        texts = pa.array([text for page in pages for text in page.texts], pa.string())
        offsets = lengths_to_offsets([len(page.texts) for page in pages])
        shapes = np.array(
            [shape for page in pages for shape in page.shapes], np.float32
        ).reshape(-1, NUM_SHAPE_FEATURES)
        words = TokenizedTexts(texts, CASE_FOLDING_TABLE)

        keys = np.concatenate([_hash_mark_names(page) for page in pages])
        name_ids = np.searchsorted(name_hashes, keys)
        spans = np.array(
            [mark[1:] for page in pages for mark in page.marks], np.int64
        ).reshape(-1, 2)
        spans += offsets[:-1].repeat([len(page.marks) for page in pages])[:, None]
        marks = np.column_stack([name_ids, spans])[
            np.searchsorted(name_hashes, keys, "right") > name_ids
        ]

        lengths = np.diff(offsets)
        batch_sizes = len(pages) - np.cumsum(np.bincount(lengths))[:-1]
        page_indices = np.argsort(-lengths, kind="stable").take(
            expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
        )
        timesteps = np.arange(len(batch_sizes)).repeat(batch_sizes)
        packed_indices = np.stack(
            [
                offsets[page_indices] + timesteps,
                offsets[page_indices + 1] - 1 - timesteps,
            ]
        )
        buckets = (words.hashes() % WORD_BUCKETS).view(np.int64)
        return cls(
            texts,
            offsets,
            shapes,
            marks,
            buckets,
            words.bounds,
            packed_indices,
            lengths_to_offsets(batch_sizes).tolist(),
        )


class _ForwardPass(NamedTuple):
    """Activations from a forward pass. ``gates``, ``cells`` and ``states`` are in packed sequence order."""

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    summaries: np.ndarray
    scores: np.ndarray


class Labeller(NamedTuple):
    """Bidirectional LSTM block classifier.

    ``names`` holds the sorted hashes of the tag and class names that have embeddings, and ``weights`` holds the network
    parameters. Both directions are computed together, stacked on the first axis. Gates are concatenated in the order
    input, forget, output, candidate. A block is scored from both hidden states and its own input features.
    """

    names: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, name_hashes: np.ndarray, rng: np.random.Generator) -> "Labeller":
        input_size = PATH_SIZE + WORD_SIZE + NUM_SHAPE_FEATURES
        weights = {
            "paths": rng.normal(0, 0.1, (len(name_hashes), PATH_SIZE)),
            "words": np.zeros((WORD_SIZE, WORD_BUCKETS)),
            "input": rng.normal(0, input_size**-0.5, (2, input_size, 4 * STATE_SIZE)),
            "recurrent": rng.normal(
                0, STATE_SIZE**-0.5, (2, STATE_SIZE, 4 * STATE_SIZE)
            ),
            "gate_bias": np.tile(np.repeat([0, 1, 0, 0], STATE_SIZE), (2, 1, 1)),
            "output": rng.normal(0, 0.1, 2 * STATE_SIZE + input_size),
            "bias": np.zeros(1),
        }
        return cls(
            name_hashes,
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    def forward(self, batch: _Batch, word_weight: float = 1) -> _ForwardPass:
        """Score every block."""
        weights, (name_ids, span_starts, span_ends) = self.weights, batch.marks.T
        # Difference array: add each name's embedding at the start of its span and subtract it at the end.
        path_deltas = np.zeros((len(batch.texts) + 1, PATH_SIZE))
        _scatter_add_rows(path_deltas, span_starts, weights["paths"][name_ids])
        _scatter_add_rows(path_deltas, span_ends, -weights["paths"][name_ids])
        word_sums = np.add.reduceat(
            weights["words"].take(batch.words, axis=1), batch.word_bounds[:-1], axis=1
        ).T
        word_means = word_weight * word_sums / np.diff(batch.word_bounds)[:, None]
        paths = np.tanh(path_deltas[:-1].cumsum(axis=0))
        inputs = np.hstack(
            [paths, word_means, batch.shapes], dtype=weights["input"].dtype
        )

        gates = inputs[batch.reading] @ weights["input"] + weights["gate_bias"]
        cells, states = np.zeros((2, 2, len(inputs), STATE_SIZE), inputs.dtype)
        cell = state = np.zeros((2, len(batch.bounds), STATE_SIZE), inputs.dtype)
        for start, stop in pairwise(batch.steps):
            step_gates = gates[:, start:stop]
            step_gates += state[:, : stop - start] @ weights["recurrent"]
            step_gates[..., : 3 * STATE_SIZE] = _sigmoid(
                step_gates[..., : 3 * STATE_SIZE]
            )
            in_gate, forget_gate, out_gate, candidate = _split_gates(step_gates)
            cell = cells[:, start:stop] = forget_gate * cell[
                :, : stop - start
            ] + in_gate * np.tanh(candidate, out=candidate)
            state = states[:, start:stop] = out_gate * np.tanh(cell)

        block_states = np.empty_like(states)
        block_states[[[0], [1]], batch.reading] = states
        features = np.hstack([*block_states, inputs])
        return _ForwardPass(
            inputs,
            gates,
            cells,
            states,
            features,
            _sigmoid(features @ weights["output"] + weights["bias"]),
        )

    def gradients(
        self, batch: _Batch, labels: np.ndarray, word_weight: float = 1
    ) -> dict[str, np.ndarray]:
        """Compute the weight gradients of the summed cross-entropy loss using backpropagation through time."""
        weights, (name_ids, span_starts, span_ends) = self.weights, batch.marks.T
        inputs, gates, cells, states, features, scores = self.forward(
            batch, word_weight
        )
        # Keep errors nonzero: across zero-error blocks, gradients decay into subnormal floats, which are very slow.
        errors = np.where(np.abs(scores - labels) < EPSILON, EPSILON, scores - labels)
        *grad_block_states, grad_inputs = np.split(
            np.outer(errors, weights["output"]), [STATE_SIZE, 2 * STATE_SIZE], axis=1
        )
        grad_states = np.stack(grad_block_states)[[[0], [1]], batch.reading]

        # Map each packed position to the same page's position at the previous timestep. The first timestep has none.
        batch_sizes = np.diff(batch.steps)
        later_steps = slice(batch_sizes[0], None)
        prev_indices = np.arange(len(inputs))[later_steps] - batch_sizes[:-1].repeat(
            batch_sizes[1:]
        )
        prev_cells = np.zeros_like(cells)
        prev_cells[:, later_steps] = cells[:, prev_indices]
        in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
        tanh_cells = np.tanh(cells)
        gate_derivs = [
            candidate * in_gate * (1 - in_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            tanh_cells * out_gate * (1 - out_gate),
        ]
        grad_gates = np.concatenate(
            [*gate_derivs, in_gate * (1 - candidate**2)], axis=2
        )
        dstate_dcell = out_gate * (1 - tanh_cells**2)

        grad_next_state = grad_next_cell = grad_states[:, :0]
        for start, stop in reversed(list(pairwise(batch.steps))):
            grad_state = grad_states[:, start:stop]
            next_batch_size = grad_next_cell.shape[1]
            grad_state[:, :next_batch_size] += grad_next_state
            grad_cell = grad_state * dstate_dcell[:, start:stop]
            grad_cell[:, :next_batch_size] += grad_next_cell
            grad_gates[:, start:stop] *= np.concatenate(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=2
            )
            grad_next_state = grad_gates[:, start:stop] @ weights["recurrent"].mT
            grad_next_cell = grad_cell * forget_gate[:, start:stop]

        for packed_indices, grad_packed_inputs in zip(
            batch.reading, grad_gates @ weights["input"].mT
        ):
            grad_inputs[packed_indices] += grad_packed_inputs
        grad_paths = grad_inputs[:, :PATH_SIZE] * (1 - inputs[:, :PATH_SIZE] ** 2)
        prefix_sums = np.pad(grad_paths.cumsum(axis=0), [(1, 0), (0, 0)])
        n_words = np.diff(batch.word_bounds)
        grad_per_word = (
            word_weight
            * grad_inputs[:, PATH_SIZE : PATH_SIZE + WORD_SIZE]
            / n_words[:, None]
        )
        grad_words = [
            np.bincount(batch.words, column.repeat(n_words), WORD_BUCKETS)
            for column in grad_per_word.T
            if word_weight
        ]
        return {
            "paths": _scatter_add_rows(
                np.zeros_like(weights["paths"]),
                name_ids,
                prefix_sums[span_ends] - prefix_sums[span_starts],
            ),
            "words": np.array(grad_words or 0, inputs.dtype),
            "input": inputs[batch.reading].mT @ grad_gates,
            "recurrent": states[:, prev_indices].mT @ grad_gates[:, later_steps],
            "gate_bias": grad_gates.sum(axis=1, keepdims=True),
            "output": errors @ features,
            "bias": errors.sum(keepdims=True),
        }


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train with Adam and linear learning rate decay on length-bucketed batches, then yield the serialized model."""
    # Allocate and free a large block so the C allocator reuses memory for each step's arrays instead of remapping it.
    np.empty(30 << 20, np.uint8)
    examples = pa.Table.from_batches(list(batches))
    pages = _parse_pages(examples["html"])
    labels = examples["labels"].to_pylist()
    if [len(page.texts) for page in pages] != list(map(len, labels)):
        raise ValueError("Each example needs exactly one label per block")
    keys, counts = np.unique(
        np.concatenate([np.unique(_hash_mark_names(page)) for page in pages]),
        return_counts=True,
    )
    rng = np.random.default_rng(0)
    model = Labeller.untrained(keys[counts >= MIN_EXAMPLES], rng)

    length_order = np.argsort(
        [len(page_labels) for page_labels in labels] * rng.uniform(1, 2, len(labels))
    )
    train_batches = [
        (
            _Batch.of([pages[row] for row in rows], model.names),
            np.concatenate([labels[row] for row in rows]),
        )
        for rows in np.split(length_order, range(BATCH_PAGES, len(pages), BATCH_PAGES))
    ]
    batch_order = np.concatenate(
        [rng.permutation(len(train_batches)) for _ in range(EPOCHS)]
    )
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in model.weights.items()
    }
    for step, batch_index in enumerate(batch_order, 1):
        lr = (
            LEARNING_RATE
            * (1 - (step - 1) / len(batch_order))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        model.weights["words"] *= 1 - WORD_DECAY
        for name, gradient in model.gradients(
            *train_batches[batch_index], rng.random() >= WORD_DROPOUT
        ).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            model.weights[name] -= lr * first_moment / (np.sqrt(second_moment) + 0.01)

    buffer = io.BytesIO()
    np.savez(buffer, names=model.names, **model.weights)
    yield pa.record_batch({"model": [buffer.getvalue()]})


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + STATE_SIZE]
        for start in range(0, 4 * STATE_SIZE, STATE_SIZE)
    ]


def _scatter_add_rows(
    table: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Scatter-add ``values`` into ``table[rows]`` in place. Uses flat indices, as ``np.add.at`` is only fast in 1-D."""
    flat_indices = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(
        table.ravel(),
        flat_indices.ravel(),
        values.astype(table.dtype, copy=False).ravel(),
    )
    return table

"""Data-parallel mini-batch training.

Mini-batches are too small to run as individual Spark jobs. Instead, each round trains one model
replica per shard and averages the parameters (McDonald, Hall and Mann 2010). Shards and rounds are
part of the network setting, so cluster size affects the runtime but never the trained model.

All networks in a search share the same passes over the data. Replicas with the same architecture
are updated together as stacked matrices, regardless of shard, fold or learning rate, and settings
that differ only in epoch count share one training run. Except on small inputs, the gradient steps
run in the Java UDF from ``compiled``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, chain, pairwise, product
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from fitloom.functions.numeric import finite_or_none
from fitloom.functions.values import ColumnLike, as_column
from fitloom.operators.blocks import (
    Block,
    Fit,
    AggregationPass,
    RowBlocks,
    Sharding,
    add,
    row_tiles,
    shard_bounds,
    shuffled_blocks,
    combine_fits,
)
from fitloom.operators.network.compiled import describe_lessons, teaching_function
from fitloom.operators.network.formulas import ACTIVATIONS, LOSSES
from fitloom.operators.network.model import Layer, Network, targets
from fitloom.operators.tuning import CANDIDATE
from fitloom.session import create_local_df, unless_set
from fitloom.sources.folders import OutputFolder

T = TypeVar("T")

OPTIMIZERS = ("sgd", "adam")

# Adam's decay rates and the epsilon that stabilises its denominator (Kingma and Ba 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7
# A stack with more state than this overflows the CPU cache on every step.
_STACK_BYTES = 3 * 2**19
# Below this row count, the seconds spent compiling and warming up the UDF outweigh the speedup.
_COMPILED_ROWS = 2**14
# Without this, each round's shuffled weights stay on disk until garbage collection runs.
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class NetworkSetting:
    """Network architecture (output layer last) and training hyperparameters."""

    layers: tuple[Layer, ...]
    loss: str
    epochs: int
    batch_size: int
    rate: float = 0.01
    optimizer: str = "sgd"
    seed: int = 0
    sharding: Sharding = Sharding()

    def __post_init__(self):
        choices = [(self.loss, LOSSES), (self.optimizer, OPTIMIZERS)]
        for name, allowed in choices + [
            (layer.activation, ACTIVATIONS) for layer in self.layers
        ]:
            if name not in allowed:
                raise ValueError(
                    f"unknown name {name!r}; choose from {', '.join(allowed)}"
                )


@dataclass(frozen=True)
class Progress:
    """Training state of a network, with the row count and mean loss of each completed epoch.

    The first row of ``state`` holds all weights; Adam adds a row for each of its two accumulators.
    """

    setting: NetworkSetting
    inputs: int
    state: np.ndarray
    updates: float = 0.0
    history: tuple[tuple[int, float | None], ...] = ()

    @classmethod
    def start(cls, setting: NetworkSetting, inputs: int) -> Progress:
        """Initialise with Glorot uniform weights (Glorot and Bengio 2010) and zero biases."""
        n_params = sum(
            rows * columns for rows, columns in _layer_shapes(setting, inputs)
        )
        state = np.zeros(
            (3 if setting.optimizer == "adam" else 1, n_params), np.float32
        )
        rng = np.random.default_rng(setting.seed)
        for matrix in _layer_views(state[0], setting, inputs):
            limit = np.sqrt(6 / (sum(matrix.shape) - 1))
            matrix[:-1] = rng.uniform(-limit, limit, matrix[:-1].shape)
        return cls(setting, inputs, state)

    @property
    def diverged(self) -> bool:
        """Whether the loss or the weights became NaN or infinite."""
        return not np.isfinite(self.state).all()

    @property
    def network(self) -> Network:
        """The network built from the current weights."""
        matrices = _layer_views(self.state[0].astype(float), self.setting, self.inputs)
        return Network([layer.activation for layer in self.setting.layers], matrices)

    def is_done(self, epochs: int) -> bool:
        """Return whether training has completed ``epochs`` epochs or diverged."""
        return len(self.history) >= epochs or self.diverged

    def loss_curve(self, spark: SparkSession) -> DataFrame:
        """Return ``n_rows`` and the mean ``loss`` observed during each training ``epoch``."""
        rows = [(epoch, *entry) for epoch, entry in enumerate(self.history, 1)]
        return create_local_df(spark, rows, "epoch int, n_rows bigint, loss double")


def fit_networks(
    train: DataFrame,
    id_col: str,
    vector: ColumnLike,
    inputs: int,
    label: str,
    settings: Sequence[NetworkSetting],
) -> list[Progress]:
    """Train one network per setting on feature vectors of length ``inputs``.

    A network that diverges stops training without affecting the others.
    """
    target_epochs: dict[NetworkSetting, set[int]] = {}
    for setting in settings:
        target_epochs.setdefault(replace(setting, epochs=0), set()).add(setting.epochs)
    trained = {}
    with training_blocks(
        train, id_col, settings, x=_to_float32(vector), label=label
    ) as blocks:

        def train_setting(base_setting: NetworkSetting) -> Fit[None]:
            progress = Progress.start(base_setting, inputs)
            for epochs in sorted(target_epochs[base_setting]):
                progress = yield from train_until(blocks, progress, epochs)
                trained[progress.setting] = progress

        train_all(blocks, list(target_epochs), map(train_setting, target_epochs))
    return [trained[setting] for setting in settings]


def cross_validate(
    df: DataFrame,
    id_col: str,
    vector: ColumnLike,
    inputs: int,
    label: str,
    settings: Sequence[NetworkSetting],
    fold_col: str,
    n_folds: int,
) -> DataFrame:
    """Return held-out ``accuracy`` and ``n_rows`` per binary classifier candidate and ``fold``."""
    runs = list(product(range(len(settings)), range(n_folds)))
    scores = []
    with training_blocks(
        df, id_col, settings, x=vector, label=label, fold=fold_col
    ) as blocks:

        def train_fold(candidate: int, fold: int) -> Fit[Progress]:
            progress = Progress.start(settings[candidate], inputs)
            return train_until(
                blocks, progress, progress.setting.epochs, held_out_fold=fold
            )

        def score_fold(run: tuple[int, int], progress: Progress) -> Fit[tuple]:
            n_rows, n_correct = yield AggregationPass(
                partial(_count_correct, progress.network, run[1])
            )
            return *run, n_rows, n_correct / n_rows if n_rows else None

        if blocks.n_rows:
            run_settings = [settings[candidate] for candidate, _ in runs]
            trained = train_all(
                blocks, run_settings, (train_fold(*run) for run in runs)
            )
            scores = blocks.run(combine_fits(map(score_fold, runs, trained)))
    schema = f"{CANDIDATE} int, fold int, n_rows bigint, accuracy double"
    return create_local_df(df.sparkSession, scores, schema)


def fit_resumably(
    train: DataFrame,
    id_col: str,
    vector: ColumnLike,
    inputs: int,
    label: str,
    setting: NetworkSetting,
    folder: OutputFolder,
    checkpoint_interval: int = 5,
) -> Progress:
    """Train up to ``setting.epochs``, resuming from the latest checkpoint in ``folder``.

    The result is identical to that of an uninterrupted run, regardless of cluster size.
    """
    progress = _load_latest_checkpoint(folder, setting, inputs) or Progress.start(
        setting, inputs
    )
    with training_blocks(
        train, id_col, [setting], x=_to_float32(vector), label=label
    ) as blocks:
        while blocks.n_rows and not progress.is_done(setting.epochs):
            epoch = min(len(progress.history) + checkpoint_interval, setting.epochs)
            (progress,) = train_all(
                blocks, [setting], [train_until(blocks, progress, epoch)]
            )
            _save_checkpoint(folder, progress)
    return progress


def training_blocks(
    df: DataFrame,
    id_col: str,
    settings: Sequence[NetworkSetting],
    **columns: ColumnLike,
) -> AbstractContextManager[RowBlocks]:
    """Partition the rows into shards. All settings must specify the same sharding."""
    shardings = {setting.sharding for setting in settings}
    if len(shardings) > 1:
        raise ValueError(
            "networks that are trained together must agree in their sharding"
        )
    return shuffled_blocks(df, id_col, *shardings, **columns)


def train_all(
    blocks: RowBlocks, settings: Sequence[NetworkSetting], fits: Iterable[Fit[T]]
) -> list[T]:
    """Run one fit per setting, training stacks concurrently if a pass leaves task slots idle."""

    def estimate_cost(indices: Sequence[int]) -> float:
        return sum(len(settings[i].layers) / settings[i].batch_size for i in indices)

    fits, stacks = list(fits), _group_stackable_settings(settings)
    fit_groups: list[list[int]] = [[] for _ in stacks[: blocks.lanes]]
    for stack in sorted(stacks, key=estimate_cost, reverse=True):
        min(fit_groups, key=estimate_cost).extend(stack)
    spark = blocks.frame.sparkSession
    udf = teaching_function(spark) if blocks.n_rows >= _COMPILED_ROWS else None
    task_handler = describe_lessons if udf else _train_all
    combined = [
        combine_fits((fits[i] for i in group), task_handler, udf)
        for group in fit_groups
    ]
    with unless_set(spark, _CLEANUP_SETTING, True):
        results = dict(
            zip(chain(*fit_groups), chain(*blocks.run_side_by_side(combined)))
        )
    return [results[i] for i in range(len(fits))]


def train_until(
    blocks: RowBlocks,
    progress: Progress,
    epochs: int,
    features_col: str = "x",
    held_out_fold: int | None = None,
) -> Fit[Progress]:
    """Train on the blocks' ``features_col`` and ``label`` until ``epochs`` epochs are complete."""
    progress = replace(progress, setting=replace(progress.setting, epochs=epochs))
    while blocks.n_rows and not progress.is_done(epochs):
        n_rows, loss = 0, 0.0
        for round_index in range(blocks.depth):
            task = _TrainingTask(progress, features_col, held_out_fold)
            n, state, updates, block_loss = yield AggregationPass(
                task, layer=round_index
            )
            if n:
                mean_state = state / n if np.isfinite(block_loss) else state * np.nan
                progress = replace(progress, state=mean_state, updates=updates / n)
            n_rows, loss = n_rows + n, loss + block_loss
        entry = n_rows, finite_or_none(loss / n_rows) if n_rows else None
        progress = replace(progress, history=(*progress.history, entry))
    return progress


def _to_float32(vector: ColumnLike) -> Column:
    """Cast the vector to training precision, halving the data shuffled, cached and read."""
    return as_column(vector).cast("array<float>")


def _layer_shapes(setting: NetworkSetting, inputs: int) -> list[tuple[int, int]]:
    widths = [inputs, *(layer.units for layer in setting.layers)]
    return [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(widths)]


def _layer_views(
    flat: np.ndarray, setting: NetworkSetting, inputs: int
) -> list[np.ndarray]:
    """Return per-layer matrix views of ``flat``, so one vector operation can update all layers."""
    shapes = _layer_shapes(setting, inputs)
    parts = np.split(
        flat, np.cumsum([rows * columns for rows, columns in shapes])[:-1], axis=-1
    )
    return [
        part.reshape(*flat.shape[:-1], *shape) for part, shape in zip(parts, shapes)
    ]


class _TrainingTask(NamedTuple):
    """A callable that trains one network on a block and weights the result by the rows used."""

    progress: Progress
    column: str
    held_out_fold: int | None

    def __call__(self, block: Block) -> tuple:
        return _train_group([self], block)[0]

    @property
    def order_key(self) -> tuple:
        """A key shared by tasks that process the same rows in the same ``order``."""
        return (
            self.progress.setting.seed,
            len(self.progress.history),
            self.held_out_fold,
        )

    def order(self, block: Block, start: int, stop: int) -> np.ndarray:
        """Return the shuffled training row indices for the shard ``[start, stop)``."""
        first_id = int(block["id"][start]) % 2**64
        seed = self.progress.setting.seed, len(self.progress.history), first_id
        indices = start + np.random.default_rng(seed).permutation(stop - start)
        if self.held_out_fold is None:
            return indices
        return indices[block["fold"][indices] != self.held_out_fold]


def _group_stackable_settings(settings: Iterable[NetworkSetting]) -> list[list[int]]:
    """Group the indices of settings whose networks can be trained as one stack."""
    stacks: dict[tuple, list[int]] = {}
    for i, setting in enumerate(settings):
        stack_key = setting.layers, setting.loss, setting.batch_size, setting.optimizer
        stacks.setdefault(stack_key, []).append(i)
    return list(stacks.values())


def _train_all(lessons: Sequence[_TrainingTask], block: Block) -> list[tuple]:
    results = {}
    for indices in _group_stackable_settings(task.progress.setting for task in lessons):
        for column in {lessons[i].column for i in indices}:
            stack = [i for i in indices if lessons[i].column == column]
            results.update(zip(stack, _train_group([lessons[i] for i in stack], block)))
    return [results[i] for i in range(len(lessons))]


def _train_group(lessons: Sequence[_TrainingTask], block: Block) -> list[tuple]:
    """Train a replica of each network on each shard of the block and sum results per network."""
    first_run = lessons[0].progress
    features = block[lessons[0].column].astype(np.float32)
    y_true = targets(block["label"], first_run.setting.layers[-1].units).astype(
        np.float32
    )
    shards = shard_bounds(block)
    replicas, results = list(product(lessons, shards)), []
    n_stacks = math.ceil(len(replicas) * first_run.state.nbytes / _STACK_BYTES)
    for stack in batched(replicas, math.ceil(len(replicas) / n_stacks)):
        runs = [task.progress for task, _ in stack]
        orders = [task.order(block, *shard) for task, shard in stack]
        results += _train_stack(runs, orders, features, y_true)
    return [reduce(add, task_results) for task_results in batched(results, len(shards))]


def _train_stack(
    runs: Sequence[Progress],
    orders: Sequence[np.ndarray],
    features: np.ndarray,
    y_true: np.ndarray,
) -> list[tuple]:
    """Train as one stack while every network has a full batch left, then finish each separately."""
    setting = runs[0].setting
    states = np.stack([run.state for run in runs])
    losses = np.zeros(len(runs))
    n_stacked_steps = (
        min(map(len, orders)) // setting.batch_size if len(runs) > 1 else 0
    )
    n_stacked_rows = n_stacked_steps * setting.batch_size

    results = []
    with np.errstate(all="ignore"):
        if n_stacked_steps:
            idx = np.stack([order[:n_stacked_rows] for order in orders])
            losses += _run_gradient_descent(runs, states, 0, features[idx], y_true[idx])
        for run, state, order, loss in zip(runs, states, orders, losses):
            idx, n_rows = order[n_stacked_rows:], len(order)
            loss += _run_gradient_descent(
                [run], state, n_stacked_steps, features[idx], y_true[idx]
            )
            updates = run.updates + math.ceil(n_rows / setting.batch_size)
            results.append((n_rows, state * n_rows, updates * n_rows, loss))
    return results


def _run_gradient_descent(
    runs: Sequence[Progress],
    state: np.ndarray,
    step_offset: int,
    features: np.ndarray,
    y_true: np.ndarray,
) -> np.ndarray:
    """Update ``state`` in place for each mini-batch and return the total loss.

    ``step_offset`` is the number of batches already processed. With multiple runs, every array has
    a leading axis with one entry per run.
    """
    setting = runs[0].setting
    weights = state[..., 0, :]
    outputs = np.empty_like(y_true)
    gradient = np.empty_like(weights)
    is_adam = setting.optimizer == "adam"
    rates = [run.setting.rate for run in runs]
    scale = (
        1.0
        if is_adam
        else rates[0] if len(runs) == 1 else np.float32(rates)[:, None, None]
    )
    backpropagate = _make_backprop_step(
        setting, runs[0].inputs, weights, gradient, scale
    )
    starts = range(0, features.shape[-2], setting.batch_size)
    adam_step = (
        _make_adam_step(runs, state, gradient, step_offset, len(starts))
        if is_adam
        else None
    )
    for step, start in enumerate(starts):
        batch = np.s_[..., start : start + setting.batch_size, :]
        outputs[batch] = backpropagate(features[batch], y_true[batch])
        if is_adam:
            adam_step(step)
        weights -= gradient
    return LOSSES[setting.loss][0](outputs.astype(float), y_true.astype(float)).sum(
        axis=-1
    )


def _make_backprop_step(
    setting: NetworkSetting,
    inputs: int,
    weights: np.ndarray,
    gradient: np.ndarray,
    scale: float | np.ndarray,
) -> Callable:
    """Build a function that returns batch outputs and fills ``gradient``, scaled by ``scale``."""
    loss_grad = LOSSES[setting.loss][1]
    matrices, grads = (
        _layer_views(flat, setting, inputs) for flat in (weights, gradient)
    )
    act_fns = [ACTIVATIONS[layer.activation] for layer in setting.layers]
    kernel = np.s_[..., :-1, :]
    biases = np.s_[..., -1:, :]
    forward_layers = [(f, m[kernel], m[biases]) for (f, _), m in zip(act_fns, matrices)]
    backward_layers = [
        (b, m[kernel].mT, g[kernel], g[biases])
        for (_, b), m, g in zip(act_fns, matrices, grads)
    ]
    ones = np.ones((1, setting.batch_size), weights.dtype)
    # Call overhead matters on matrices this small, and ``dot`` has less of it than ``matmul``.
    matmul = np.ndarray.dot if weights.ndim == 1 else np.matmul

    def backpropagate(features: np.ndarray, y_true: np.ndarray) -> np.ndarray:
        activations = [features]
        batch_size = features.shape[-2]
        for activate, matrix, bias in forward_layers:
            activations.append(activate(matmul(activations[-1], matrix) + bias))
        outputs = activations[-1]
        batch_ones = ones[:, :batch_size]
        delta = loss_grad(outputs, y_true) * (scale / batch_size)
        if not np.count_nonzero(delta):
            gradient.fill(0)
            return outputs
        for backward, transposed, kernel_grad, bias_grad in reversed(backward_layers):
            delta = backward(activations.pop(), delta)
            matmul(activations[-1].mT, delta, kernel_grad)
            matmul(batch_ones, delta, bias_grad)
            if len(activations) > 1:
                delta = matmul(delta, transposed)
        return outputs

    return backpropagate


def _make_adam_step(
    runs: Sequence[Progress],
    state: np.ndarray,
    gradient: np.ndarray,
    step_offset: int,
    n_steps: int,
) -> Callable[[int], None]:
    """Build a function that updates Adam's accumulators and replaces ``gradient`` with the step."""
    grad_sum = state[..., 1, :]
    sq_sum = state[..., 2, :]
    t = np.add.outer(
        np.arange(step_offset + 1, step_offset + n_steps + 1),
        [run.updates for run in runs],
    )
    mean_correction = (1 - _BETA_1**t) / (1 - _BETA_1)
    rms_correction = np.sqrt((1 - _BETA_2**t) / (1 - _BETA_2))
    rates = np.array([run.setting.rate for run in runs])
    shape = (n_steps, *gradient.shape[:-1], 1)
    epsilons = (_EPSILON * rms_correction).astype(gradient.dtype).reshape(shape)
    step_sizes = (
        (rates * rms_correction / mean_correction).astype(gradient.dtype).reshape(shape)
    )

    def adam_step(step: int) -> None:
        np.add(np.multiply(grad_sum, _BETA_1, grad_sum), gradient, grad_sum)
        np.add(
            np.multiply(sq_sum, _BETA_2, sq_sum), np.square(gradient, gradient), sq_sum
        )
        np.add(np.sqrt(sq_sum, gradient), epsilons[step], gradient)
        np.multiply(np.divide(grad_sum, gradient, gradient), step_sizes[step], gradient)

    return adam_step


def _count_correct(network: Network, fold: int, block: Block) -> tuple[int, int]:
    is_held_out = block["fold"] == fold
    features = block["x"][is_held_out]
    labels = block["label"][is_held_out]
    # A layer keeps its inputs, pre-activations and activations in memory at the same time.
    tiles = row_tiles(len(labels), 4 * max(map(len, network.matrices)))
    correct_masks = (
        (network.margin(features[tile]) > 0) == labels[tile] for tile in tiles
    )
    return len(labels), int(sum(map(np.count_nonzero, correct_masks)))


def _checkpoint_signature(setting: NetworkSetting, inputs: int) -> str:
    return f"{inputs} inputs, {replace(setting, epochs=0)}"


def _save_checkpoint(folder: OutputFolder, progress: Progress) -> None:
    n_rows, losses = map(list, zip(*progress.history))
    signature = _checkpoint_signature(progress.setting, progress.inputs)
    row = signature, progress.state.tolist(), progress.updates, n_rows, losses
    schema = (
        "setting string, state array<array<float>>, updates double, "
        "n_rows array<bigint>, losses array<double>"
    )
    folder.write_report(
        f"epoch-{len(losses):05d}", create_local_df(folder.spark, [row], schema)
    )


def _load_latest_checkpoint(
    folder: OutputFolder, setting: NetworkSetting, inputs: int
) -> Progress | None:
    for name in reversed(folder.names()):
        match = re.fullmatch(r"epoch-(\d+)", name)
        if match and int(match[1]) <= setting.epochs and folder.is_finished(name):
            row = folder.read(name).first()
            if row.setting != _checkpoint_signature(setting, inputs):
                raise ValueError(
                    f"{folder.path(name)} belongs to another network: {row.setting}"
                )
            history = tuple(zip(row.n_rows, row.losses))
            state = np.array(row.state, np.float32)
            return Progress(setting, inputs, state, row.updates, history)
    return None

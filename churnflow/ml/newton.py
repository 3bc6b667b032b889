"""Many logistic regressions on overlapping rows, fitted side by side.

Cross-validation fits one model per fold and candidate, and each row is in the
training part of most of them.  Here every pass over the rows serves all models:
a task adds up the slope and curvature of each model's loss over its rows, and
the driver, which only sees those sums, takes a Newton step.  A handful of passes
reaches the minimum, whatever the number of models.

The rows are kept once, as blocks of numbers with their gaps; a fold's own fill
values, codes and bin edges are applied to a block when it is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.ml.preprocess import (
    QuantileBinnerModel,
    Recipe,
    filler_of,
    stage_of,
    vocabulary,
)

#: A model's curvature has the square of its slots; wider models are for other solvers.
MOST_SLOTS = 200
#: The fold of inputs that are fitted on every row, as no row is in it.
EVERY_ROW = -1
#: Models are done when a step would lower the mean loss by less than this.
ENOUGH = 1e-12


@dataclass(frozen=True)
class FoldInputs:
    """One fold's preprocessing, for blocks of rows."""

    fold: int
    means: np.ndarray
    #: Per categorical: the fold's code of each shared code (-1 without one), the mode's last.
    codes: list[np.ndarray]
    #: Slots per categorical.
    slots: list[int]
    numerics: int
    edges: np.ndarray | None

    @property
    def width(self) -> int:
        return sum(self.slots) + self.numerics + (self.edges is not None)

    def read(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of the block's rows, and which rows have a code for every categorical."""
        at = 2 + len(self.means)
        values = np.where(np.isnan(block[:, 2:at]), self.means, block[:, 2:at])
        parts, coded = [], np.ones(len(block), bool)
        for i, (codes, slots) in enumerate(zip(self.codes, self.slots)):
            code = codes[block[:, at + i].astype(np.int64)]
            coded &= code >= 0
            parts.append((code[:, None] == np.arange(slots)).astype(float))
        parts.append(values[:, : self.numerics])
        if self.edges is not None:
            parts.append(np.searchsorted(self.edges, values[:, -1], "right")[:, None].astype(float))
        return np.concatenate(parts, axis=1), coded


@dataclass(frozen=True)
class Fit:
    """A model on standardised inputs; the intercept comes first."""

    inputs: int
    reg_param: float
    weights: np.ndarray


def fold_inputs(pre: PipelineModel, recipe: Recipe, fold: int, values: dict[str, list[str]]) -> FoldInputs:
    """``values`` lists the shared codes of each categorical."""
    fills, known, binner = filler_of(pre).fill_values(), vocabulary(pre), stage_of(pre, QuantileBinnerModel)
    codes = []
    for c in recipe.categoricals:
        place = {v: i for i, v in enumerate(known[c])}
        # Shared code -2 is a value that no fold knows, -1 a gap.
        codes.append(np.array([*(place.get(v, -1) for v in values[c]), -1, place[fills.modes[c]]]))
    return FoldInputs(
        fold, np.array([fills.means[c] for c in recipe.filled_numerics]), codes,
        [len(known[c]) - 1 for c in recipe.categoricals], len(recipe.numerics),
        None if binner is None else np.array(binner.distinct_edges()))


def row_blocks(df: DataFrame, recipe: Recipe, fold_col: str, values: dict[str, list[str]]) -> DataFrame:
    """Rows as blocks of doubles: fold, label, numerics (NaN for gaps), shared codes."""
    numerics = [F.col(c).cast("double").alias(f"n{i}") for i, c in enumerate(recipe.filled_numerics)]
    texts = [F.col(c).alias(f"c{i}") for i, c in enumerate(recipe.categoricals)]
    known = [pa.array(values[c], pa.string()) for c in recipe.categoricals]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = batch.num_columns - len(known)
            columns = [np.asarray(x.cast(pa.float64()).to_numpy(zero_copy_only=False)) for x in batch.columns[:plain]]
            for text, labels in zip(batch.columns[plain:], known):
                gap = pc.fill_null(pc.equal(text, ""), True)
                code = pc.if_else(gap, -1, pc.fill_null(pc.index_in(text, value_set=labels), -2))
                columns.append(code.to_numpy(zero_copy_only=False).astype(float))
            yield pa.RecordBatch.from_arrays([pa.array([np.stack(columns, axis=1).tobytes()], pa.binary())], names=["block"])

    return df.select(fold_col, "label", *numerics, *texts).mapInArrow(pack, "block binary")


def _summed(blocks: DataFrame, width: int, size: int, add) -> np.ndarray:
    """The sum over all blocks of what ``add`` puts into an array of ``size`` numbers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block in batch.column("block"):
                add(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, width), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["place", "part"])

    parts = blocks.mapInArrow(sums, "place long, part double").groupBy("place").agg(F.sum("part").alias("part"))
    table = parts.toArrow()
    out = np.zeros(size)
    out[table.column("place").to_numpy()] = table.column("part").to_numpy()
    return out


def _moments(blocks: DataFrame, width: int, folds: Sequence[FoldInputs]) -> list[tuple]:
    """Per fold: rows, share of label 1, and mean and sample deviation of each input, outside the fold."""
    size = 2 + 2 * max(f.width for f in folds)
    shifts = [np.concatenate([np.zeros(sum(f.slots)), f.means[: f.numerics], np.zeros(int(f.edges is not None))]) for f in folds]

    def add(block: np.ndarray, total: np.ndarray) -> None:
        for i, f in enumerate(folds):
            rows = block[block[:, 0] != f.fold]
            x = f.read(rows)[0] - shifts[i]
            found = np.concatenate([[len(rows), rows[:, 1].sum()], x.sum(axis=0), (x * x).sum(axis=0)])
            total[i * size : i * size + len(found)] += found

    total = _summed(blocks, width, size * len(folds), add).reshape(len(folds), size)
    out = []
    for f, shift, sums in zip(folds, shifts, total):
        n, mean = sums[0], sums[2 : 2 + f.width] / sums[0]
        spread = np.maximum(sums[2 + f.width : 2 + 2 * f.width] - n * mean**2, 0) / max(n - 1, 1)
        out.append((n, sums[1] / n, mean + shift, np.sqrt(spread)))
    return out


def _standard(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Standardised inputs after a column of ones; an input that never changes is 0."""
    out = np.ones((len(x), x.shape[1] + 1))
    np.subtract(x, mean, out=out[:, 1:])
    out[:, 1:] *= np.divide(1, spread, out=np.zeros_like(spread), where=spread > 0)
    return out


def _slopes(blocks: DataFrame, width: int, folds: Sequence[FoldInputs], moments: list[tuple], fits: Sequence[Fit]) -> list[tuple]:
    """Per fit the sums of loss, slope and curvature over the rows outside its fold."""
    sizes = [1 + len(f.weights) + len(f.weights) ** 2 for f in fits]
    starts = np.cumsum([0, *sizes])

    def add(block: np.ndarray, total: np.ndarray) -> None:
        for i in sorted({fit.inputs for fit in fits}):
            rows = block[block[:, 0] != folds[i].fold]
            x, y = _standard(folds[i].read(rows)[0], *moments[i][2:]), rows[:, 1]
            for start, fit in zip(starts, fits):
                if fit.inputs == i:
                    margin = x @ fit.weights
                    chance = 0.5 * (1 + np.tanh(margin / 2))
                    curve = x.T @ (x * (chance * (1 - chance))[:, None])
                    found = [[(np.logaddexp(0, margin) - y * margin).sum()], x.T @ (chance - y), curve.reshape(-1)]
                    total[start : start + 1 + len(fit.weights) + curve.size] += np.concatenate(found)

    total = _summed(blocks, width, int(starts[-1]), add)
    return [(total[s], total[s + 1 : s + 1 + len(f.weights)], total[s + 1 + len(f.weights) : e].reshape(len(f.weights), -1))
            for s, e, f in zip(starts, starts[1:], fits)]


def fit_all(blocks: DataFrame, width: int, folds: Sequence[FoldInputs], reg_params: Sequence[float],
            max_iter: int) -> tuple[list[Fit], list[tuple]]:
    """For each fold and L2 strength, the model of the rows outside the fold that minimises the
    mean log-loss plus half the strength times the squared weights of standardised inputs."""
    moments = _moments(blocks, width, folds)
    fits, active = [], []
    for i, f in enumerate(folds):
        share = moments[i][1]
        for reg in reg_params:
            weights = np.zeros(f.width + 1)
            if 0 < share < 1:
                weights[0] = np.log(share / (1 - share))
                active.append(len(fits))
            else:  # one class only: its answer is always the same
                weights[0] = np.inf if share else -np.inf
            fits.append(Fit(i, float(reg), weights))
    held = {}  # the loss and weights that a step started from
    for _ in range(max_iter):
        if not active:
            break
        found = _slopes(blocks, width, folds, moments, [fits[j] for j in active])
        still = []
        for j, (loss, slope, curve) in zip(active, found):
            fit, n = fits[j], moments[fits[j].inputs][0]
            penalty = np.full(len(fit.weights), fit.reg_param)
            penalty[0] = 0
            loss = loss / n + 0.5 * penalty @ fit.weights**2
            before = held.get(j)
            if before and loss > before[0] + ENOUGH:  # too far: go back half the way
                fits[j] = Fit(fit.inputs, fit.reg_param, (fit.weights + before[1]) / 2)
                still.append(j)
                continue
            held[j] = loss, fit.weights
            slope = slope / n + penalty * fit.weights
            step = np.linalg.lstsq(curve / n + np.diag(penalty), slope, rcond=1e-12)[0]
            fits[j] = Fit(fit.inputs, fit.reg_param, fit.weights - step)
            if slope @ step > 2 * ENOUGH:
                still.append(j)
        active = still
    return fits, moments


def saved_form(fit: Fit, moments: list[tuple]) -> LogisticRegressionModel:
    """The fit as MLlib's model of the inputs as they are, which scores tables and can be saved."""
    mean, spread = moments[fit.inputs][2:]
    weights = np.divide(fit.weights[1:], spread, out=np.zeros_like(spread), where=spread > 0)
    context = SparkSession.active().sparkContext
    model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel", f"LogisticRegression_{uuid.uuid4().hex[:12]}",
        _py2java(context, Vectors.dense(weights)), float(fit.weights[0] - weights @ mean))
    return model.copy({model.regParam: fit.reg_param})


def fold_cells(blocks: DataFrame, width: int, folds: Sequence[FoldInputs], fits: Sequence[Fit], moments: list[tuple]) -> np.ndarray:
    """Per fit, on the rows of its own fold: tp, fp, fn, tn of the coded ones, and all rows."""

    def add(block: np.ndarray, total: np.ndarray) -> None:
        for i, f in enumerate(folds):
            rows = block[block[:, 0] == f.fold]
            x, coded = f.read(rows)
            x, churned = _standard(x, *moments[i][2:])[coded], rows[coded, 1] == 1
            for j, fit in enumerate(fits):
                if fit.inputs == i:
                    warned = fit.weights[0] + x[:, 1:] @ fit.weights[1:] > 0
                    total[5 * j : 5 * j + 5] += [
                        (warned & churned).sum(), (warned & ~churned).sum(), (~warned & churned).sum(),
                        (~warned & ~churned).sum(), len(rows)]

    return _summed(blocks, width, 5 * len(fits), add).reshape(-1, 5).astype(np.int64)

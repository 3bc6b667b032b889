"""Preprocessing as MLlib pipeline stages that save and load with the model.

Stages, in order:

1. :class:`GapFiller` learns a mean per numeric column and a mode per
   categorical column and fills gaps (null or NaN; null or empty text).  Its
   fill values are saved with the model, so a request scores the same alone
   or in any batch.
2. ``StringIndexer`` codes each categorical by descending frequency, ties to
   the smaller value.
3. ``OneHotEncoder`` turns k codes into k-1 slots; the rarest level is all
   zeros.
4. :class:`QuantileBinner` cuts the binned numeric at its quartiles,
   approximately (one sketch pass) or exactly (distributed counts).
5. ``VectorAssembler`` concatenates plan slots, numerics and the bin.

Only fitted state (a value per column, a vocabulary per categorical, a few
edges) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators.cleaning import (
    FillValues,
    MissingValuesError,
    apply_fill_values,
    fit_fill_values,
)
from churnflow.operators.ordered import exact_quantiles
from churnflow.roles import Roles

BIN_OUTPUT = "acctlen_bin"
FEATURES = "features"


def index_col(c: str) -> str:
    return f"{c}Index"


def vector_col(c: str) -> str:
    return f"{c}catVec"


class _GapParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric columns to fill with means",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols",
                            "text columns to fill with modes",
                            typeConverter=TypeConverters.toListString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[])


class GapFiller(Estimator, _GapParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn fill values: mean of present numerics, mode of non-empty text."""

    @keyword_only
    def __init__(self, *, numericCols: Sequence[str] = (), categoricalCols: Sequence[str] = ()):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "GapFillerModel":
        fills = fit_fill_values(dataset, self.getOrDefault("numericCols"),
                                self.getOrDefault("categoricalCols"))
        return GapFillerModel.from_fill_values(fills)


class GapFillerModel(Model, _GapParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill gaps with saved values in one projection (JVM-side expressions)."""

    means = Param(Params._dummy(), "means", "fill value per numeric column",
                  typeConverter=TypeConverters.toListFloat)
    modes = Param(Params._dummy(), "modes", "fill value per categorical column",
                  typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, numericCols: Sequence[str] = (), categoricalCols: Sequence[str] = (),
                 means: Sequence[float] = (), modes: Sequence[str] = ()):
        super().__init__()
        self._setDefault(means=[], modes=[])
        self._set(**self._input_kwargs)

    @staticmethod
    def from_fill_values(fills: FillValues) -> "GapFillerModel":
        return GapFillerModel(
            numericCols=list(fills.means), categoricalCols=list(fills.modes),
            means=list(fills.means.values()), modes=list(fills.modes.values()),
        )

    def fill_values(self) -> FillValues:
        return FillValues(
            dict(zip(self.getOrDefault("numericCols"), self.getOrDefault("means"))),
            dict(zip(self.getOrDefault("categoricalCols"), self.getOrDefault("modes"))),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_fill_values(dataset, self.fill_values())


class _BinParams(HasInputCol, HasOutputCol):
    probabilities = Param(Params._dummy(), "probabilities", "quantiles used as bin edges",
                          typeConverter=TypeConverters.toListFloat)
    exact = Param(Params._dummy(), "exact", "exact edges instead of a sketch",
                  typeConverter=TypeConverters.toBoolean)
    relativeError = Param(Params._dummy(), "relativeError", "rank error of the sketch",
                          typeConverter=TypeConverters.toFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(probabilities=[0.25, 0.5, 0.75], exact=False, relativeError=0.001)


class QuantileBinner(Estimator, _BinParams, DefaultParamsReadable, DefaultParamsWritable):
    """Cut a numeric column at its quantiles into [lo, hi) bins with infinite
    outer edges; equal edges merge.

    ``exact=False`` takes edges from Spark's quantile sketch (one pass,
    bounded memory, rank error ``relativeError * n``).  ``exact=True``
    takes the smallest value whose cumulative share reaches each quantile,
    from per-value counts accumulated range by range."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None,
                 probabilities: Sequence[float] = (0.25, 0.5, 0.75), exact: bool = False,
                 relativeError: float = 0.001):
        super().__init__()
        self._set(**self._input_kwargs)

    @staticmethod
    def for_bins(inputCol: str, outputCol: str, bins: int, exact: bool) -> "QuantileBinner":
        probs = [i / bins for i in range(1, bins)]
        return QuantileBinner(inputCol=inputCol, outputCol=outputCol, probabilities=probs,
                              exact=exact)

    def _fit(self, dataset: DataFrame) -> "QuantileBinnerModel":
        col = self.getInputCol()
        probs = list(self.getOrDefault("probabilities"))
        values = dataset.select(F.col(col).cast("double").alias(col)).where(
            F.col(col).isNotNull() & ~F.isnan(F.col(col)))
        if self.getOrDefault("exact"):
            rows = exact_quantiles(values, col, probs).orderBy("edge_index").collect()
            edges = [r["edge"] for r in rows]
        else:
            edges = values.stat.approxQuantile(col, probs, self.getOrDefault("relativeError"))
        if not edges or any(e is None for e in edges):
            raise MissingValuesError([col], "no present value to compute bin edges")
        return QuantileBinnerModel(inputCol=col, outputCol=self.getOutputCol(),
                                   edges=[float(e) for e in edges])


class QuantileBinnerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable,
                          DefaultParamsWritable):
    """Bin number = how many distinct edges are <= the value."""

    edges = Param(Params._dummy(), "edges", "bin edges before merging",
                  typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None,
                 edges: Sequence[float] = ()):
        super().__init__()
        self._setDefault(edges=[])
        self._set(**self._input_kwargs)

    def distinct_edges(self) -> list[float]:
        return sorted(set(self.getOrDefault("edges")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        v = F.col(self.getInputCol()).cast("double")
        total = F.lit(0.0)
        for e in self.distinct_edges():
            total = total + F.when(v >= F.lit(e), F.lit(1.0)).otherwise(F.lit(0.0))
        return dataset.withColumn(self.getOutputCol(), F.when(v.isNotNull(), total))


@dataclass(frozen=True)
class Recipe:
    """Which inputs a feature vector holds, in order."""

    categoricals: tuple[str, ...]
    numerics: tuple[str, ...]          # entered as filled doubles, in this order
    binned: tuple[str, int] | None     # (column, bins), entered last as its bin
    exact_bins: bool = True

    @property
    def filled_numerics(self) -> tuple[str, ...]:
        extra = (self.binned[0],) if self.binned and self.binned[0] not in self.numerics else ()
        return self.numerics + extra


def full_recipe(roles: Roles, exact_bins: bool = True) -> Recipe:
    """Plans, the numerics other than the binned one in schema order, then the bin."""
    binned = next(iter(roles.binned.items()), None)
    return Recipe(roles.categoricals, roles.unbinned_numerics(), binned, exact_bins)


def reduced_recipe(roles: Roles) -> Recipe:
    """The hand-picked inputs: plans, then the reduced numerics in recipe order."""
    return Recipe(roles.reduced_categoricals(), roles.reduced_numerics(), None)


def preprocessing_pipeline(recipe: Recipe, handle_invalid: str = "skip") -> Pipeline:
    """Unfitted stages for ``recipe``.  Rows whose category has no code are
    dropped by the indexer (``skip``); callers report them beforehand."""
    cats = list(recipe.categoricals)
    stages: list = [GapFiller(numericCols=list(recipe.filled_numerics), categoricalCols=cats)]
    inputs = []
    if cats:
        stages.append(StringIndexer(
            inputCols=cats, outputCols=[index_col(c) for c in cats],
            stringOrderType="frequencyDesc", handleInvalid=handle_invalid))
        stages.append(OneHotEncoder(
            inputCols=[index_col(c) for c in cats], outputCols=[vector_col(c) for c in cats],
            dropLast=True))
        inputs += [vector_col(c) for c in cats]
    inputs += list(recipe.numerics)
    if recipe.binned:
        col, bins = recipe.binned
        stages.append(QuantileBinner.for_bins(col, BIN_OUTPUT, bins, recipe.exact_bins))
        inputs.append(BIN_OUTPUT)
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES))
    return Pipeline(stages=stages)


def fit_preprocessing(recipe: Recipe, df: DataFrame) -> PipelineModel:
    """Fit the stages in order, as ``Pipeline.fit`` does, checking after the
    indexer that every categorical has at least two levels (one level would
    leave it no slot); the error names the columns."""
    fitted = []
    current = df
    for stage in preprocessing_pipeline(recipe).getStages():
        model = stage.fit(current) if isinstance(stage, Estimator) else stage
        if isinstance(model, StringIndexerModel):
            single = [c for c, labels in zip(model.getInputCols(), model.labelsArray)
                      if len(labels) < 2]
            if single:
                raise ValueError(f"categorical columns with a single level: {', '.join(single)}")
        current = model.transform(current)
        fitted.append(model)
    return PipelineModel(stages=fitted)


def stage_of(model: PipelineModel, kind: type):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    return None


def vocabulary(model: PipelineModel) -> dict[str, list[str]]:
    """Learned codes per categorical: position in the list is the code.
    Gathers every indexer stage, single- or multi-column."""
    out: dict[str, list[str]] = {}
    for stage in model.stages:
        if not isinstance(stage, StringIndexerModel):
            continue
        if stage.isSet("inputCols"):
            out.update(zip(stage.getInputCols(), [list(x) for x in stage.labelsArray]))
        else:
            out[stage.getInputCol()] = list(stage.labelsArray[0])
    return out


def slot_sources(model: PipelineModel) -> list[tuple[str, str]]:
    """(slot name, source column) for every slot of the feature vector."""
    vocab = vocabulary(model)
    assembler = stage_of(model, VectorAssembler)
    binner = stage_of(model, QuantileBinnerModel)
    out = []
    for name in assembler.getInputCols():
        src = next((c for c in vocab if vector_col(c) == name), None)
        if src is not None:
            out += [(f"{src}={v}", src) for v in vocab[src][:-1]]
        elif binner is not None and name == binner.getOutputCol():
            out.append((name, binner.getInputCol()))
        else:
            out.append((name, name))
    return out


def unseen_condition(model: PipelineModel):
    """True where a categorical value has no code; apply it to filled rows.
    The value set is the saved vocabulary, applied as an ``InSet``
    expression, so no join is needed."""
    cond = F.lit(False)
    for c, labels in vocabulary(model).items():
        cond = cond | F.coalesce(~F.col(c).isin(*labels), F.lit(True))
    return cond


def filler_of(model: PipelineModel) -> GapFillerModel:
    return stage_of(model, GapFillerModel)


def state_rows(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The fitted state as rows: (kind, column_name, item, number)."""
    rows: list[tuple] = []
    fills = filler_of(model).fill_values()
    rows += [("mean", c, None, float(m)) for c, m in fills.means.items()]
    rows += [("mode", c, v, None) for c, v in fills.modes.items()]
    for c, labels in vocabulary(model).items():
        rows += [("code", c, v, float(i)) for i, v in enumerate(labels)]
    binner = stage_of(model, QuantileBinnerModel)
    if binner is not None:
        rows += [("edge", binner.getInputCol(), str(i + 1), float(e))
                 for i, e in enumerate(binner.getOrDefault("edges"))]
    return spark.createDataFrame(
        rows, "kind STRING, column_name STRING, item STRING, number DOUBLE")

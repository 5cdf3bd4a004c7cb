"""The feature preparation as a ``pyspark.ml`` estimator, so it can sit in a ``Pipeline``.

``FeaturePreparer.fit`` learns the state with ``fit_features`` (fit set only);
``FeaturePreparerModel.transform`` appends the features as an MLlib vector,
which is sparse where most features are 0. Both save and load like MLlib
stages; the fitted state is stored as JSON next to the parameters.
"""

from __future__ import annotations

import os

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tabspark.operators.features import PreparedFeatures, fit_features


class _PreparerParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric columns: median-imputed, scaled", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical columns: mode-imputed, one-hot", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "name of the feature vector column", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], outputCol="features")


class FeaturePreparer(Estimator, _PreparerParams, DefaultParamsWritable, DefaultParamsReadable):
    """Estimator: fits median, scale, mode and vocabulary on the rows it is given."""

    def __init__(self, numericCols=None, categoricalCols=None, outputCol="features") -> None:
        super().__init__()
        self._set(numericCols=list(numericCols or []), categoricalCols=list(categoricalCols or []), outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        state = fit_features(dataset, self.getOrDefault("numericCols"), self.getOrDefault("categoricalCols"))
        model = FeaturePreparerModel(state, self.getOrDefault("outputCol"))
        return self._copyValues(model)


class FeaturePreparerModel(Model, _PreparerParams, MLWritable, MLReadable):
    """Fitted preparation: appends the prepared features as a vector column."""

    def __init__(self, state: PreparedFeatures | None = None, outputCol: str = "features") -> None:
        super().__init__()
        self.state = state or PreparedFeatures()
        self._set(outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Categories become numbers, and those vectors with a single 1, or none for an unseen category."""
        output = self.getOrDefault("outputCol")
        numbers = {f"{self.uid}_{i}": x for i, x in enumerate(self.state.scaled())}
        codes, marked = [f"{self.uid}_code{i}" for i in range(len(self.state.categorical))], []
        rows = dataset.drop(output).withColumns(numbers)
        if codes:
            marked = [f"{code}_ones" for code in codes]
            sizes = [len(self.state.vocabulary[c]) for c in self.state.categorical]
            coded = {code: self.state.category_number(c).cast("double") for code, c in zip(codes, self.state.categorical, strict=True)}
            # The encoder drops the last number, which stands for unseen categories.
            last = dataset.sparkSession.createDataFrame([tuple(map(float, sizes))], codes)
            rows = OneHotEncoder(inputCols=codes, outputCols=marked).fit(last).transform(rows.withColumns(coded))
        return VectorAssembler(inputCols=[*numbers, *marked], outputCol=output).transform(rows).drop(*numbers, *codes, *marked)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)

    def save(self, path: str) -> None:
        self.write().save(path)

    @classmethod
    def load(cls, path: str) -> FeaturePreparerModel:
        return cls.read().load(path)


class _ModelWriter(MLWriter):
    def __init__(self, instance: FeaturePreparerModel) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sc)
        self.instance.state.save(os.path.join(path, "state"))


class _ModelReader(MLReader):
    def __init__(self, cls) -> None:
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> FeaturePreparerModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sc)
        model = self.cls(PreparedFeatures.load(os.path.join(path, "state")))
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


__all__ = ["FeaturePreparer", "FeaturePreparerModel"]

"""Fitted feature stages as ``pyspark.ml`` estimators: a sorted-vocabulary encoder, a median/mode imputer and a
standard scaler with the population deviation. Each saves and loads like any MLlib stage. Fill values and means are applied
as column expressions, vocabularies as a stored table that rows join.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLWritable)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.ranks import numbered
from offerlens.session import work_dir
from offerlens.sources.store import write_table


class _HasState(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


class _HasUnseen(Params):
    unseen = Param(Params._dummy(), "unseen", "what an unseen value becomes: 'error' or 'keep'",
                   typeConverter=TypeConverters.toString)


class SortedVocabularyEncoder(Estimator, HasInputCols, HasOutputCols, _HasUnseen, DefaultParamsReadable,
                              DefaultParamsWritable):
    """Codes each value by its 0-based position in the sorted distinct non-null values of the fitted rows.

    Nulls stay null. By default a value that was not seen in fitting makes the job fail instead of guessing a
    code; with ``unseen='keep'`` unseen values and nulls get one extra code after the last, for models that
    need a number in every row.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, unseen="error"):
        super().__init__()
        self._setDefault(unseen="error")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "SortedVocabularyEncoderModel":
        cols, spark = self.getInputCols(), df.sparkSession
        values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                               for c in cols])).alias("entry")).where("entry.value is not null").distinct()
        # All values in one order, column by column; a column's codes start at its first place.
        placed = numbered(values, "entry", "place")
        starts = {r.column: (r.start, r.n) for r in placed.groupBy("entry.column").agg(
            F.min("place").alias("start"), F.count(F.lit(1)).alias("n")).collect()}  # one row per column
        start = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(starts.get(c, (0, 0))[0]))])
        codes = placed.select("entry.column", "entry.value",
                              (F.col("place") - start[F.col("entry.column")]).cast("int").alias("code"))
        model = SortedVocabularyEncoderModel(
            inputCols=cols, outputCols=self.getOutputCols(), unseen=self.getOrDefault(self.unseen),
            state=json.dumps({c: starts.get(c, (0, 0))[1] for c in cols}))
        model.codes = write_table(codes, work_dir(spark, "vocabularies"))
        return self._copyValues(model)


class _WithCodes(DefaultParamsWriter):
    """Writes the table of codes beside the parameters."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.codes.write.parquet(f"{path}/codes")


class _ReadsCodes(DefaultParamsReader):
    def load(self, path: str) -> "SortedVocabularyEncoderModel":
        model = super().load(path)
        model.codes = self.sparkSession.read.parquet(f"{path}/codes")
        return model


class SortedVocabularyEncoderModel(Model, HasInputCols, HasOutputCols, _HasState, _HasUnseen, MLReadable, MLWritable):
    """``codes`` has a row for each ``column`` and ``value``; rows join it, so a column may have any number of values.
    Spark sends it to all tasks if its size allows."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, state=None, unseen="error"):
        super().__init__()
        self._setDefault(unseen="error")
        self._set(**self._input_kwargs)

    def write(self) -> _WithCodes:
        return _WithCodes(self)

    @classmethod
    def read(cls) -> _ReadsCodes:
        return _ReadsCodes(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        for c, o in zip(self.getInputCols(), self.getOutputCols()):
            own = self.codes.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
            x = F.col(c).cast("string")
            found = df.join(own, x == F.col("_value"), "left")
            if self.getOrDefault(self.unseen) == "keep":
                code = F.coalesce("_code", F.lit(self._state()[c]))
            else:
                code = F.when(x.isNotNull() & F.col("_code").isNull(), F.raise_error(
                    F.concat(F.lit(f"unseen value in {c}: "), x)).cast("int")).otherwise(F.col("_code"))
            df = found.withColumn(o, code).drop("_value", "_code")
        return df

    def decode(self, df: DataFrame, column: str, code_col: str, output: str) -> DataFrame:
        """The value of a code column, back from its code."""
        own = self.codes.where(F.col("column") == column).select(F.col("value").alias(output), F.col("code").alias("_code"))
        return df.join(own, F.col(code_col).cast("int") == F.col("_code"), "left").drop("_code")


class MedianModeImputer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls: numeric columns with the exact median of the fitted rows, categorical ones with the most
    frequent value (the smallest on ties). Columns listed in ``roundCols`` get their median rounded half to even.
    Statistics are over fitted rows, so a customer with many rows weighs more.
    """

    numericCols = Param(Params._dummy(), "numericCols", "columns filled with the median",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "columns filled with the mode",
                            typeConverter=TypeConverters.toListString)
    roundCols = Param(Params._dummy(), "roundCols", "median columns rounded half to even",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, roundCols=None):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], roundCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MedianModeImputerModel":
        num = self.getOrDefault(self.numericCols)
        cat = self.getOrDefault(self.categoricalCols)
        rnd = set(self.getOrDefault(self.roundCols))
        aggs = []
        for c in num:
            m = F.percentile(F.col(c).cast("double"), F.lit(0.5))
            aggs.append((F.bround(m, 0) if c in rnd else m).alias(c))
        for c in cat:
            aggs.append(F.mode(F.col(c), True).alias(c))
        row = df.agg(*aggs).first() if aggs else None
        fills = {c: row[c] for c in [*num, *cat]} if row is not None else {}
        model = MedianModeImputerModel(state=json.dumps(fills))
        return self._copyValues(model)


class MedianModeImputerModel(Model, _HasState, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def fills(self) -> dict:
        return self._state()

    def _transform(self, df: DataFrame) -> DataFrame:
        out = df
        for c, v in self.fills.items():
            if v is not None:
                out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)))
        return out


class PopulationScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """z-scores from the fitted mean and population standard deviation; a constant column is only centred."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
        stats = {c: [row[f"m_{c}"], row[f"s_{c}"]] for c in cols}
        return self._copyValues(PopulationScalerModel(inputCols=cols, outputCols=self.getOutputCols(),
                                                      state=json.dumps(stats)))


class PopulationScalerModel(Model, HasInputCols, HasOutputCols, _HasState, DefaultParamsReadable,
                            DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def stats(self) -> dict[str, list[float]]:
        return self._state()

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = []
        for c, o in zip(self.getInputCols(), self.getOutputCols()):
            mean, sd = self.stats[c]
            centred = F.col(c).cast("double") - F.lit(mean)
            cols.append((centred / F.lit(sd) if sd else centred).alias(o))
        return df.select("*", *cols)

"""Base class for fitted pipeline stages."""

from collections.abc import Mapping
from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from attrition.functions.sql_text import quote


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A model whose fitted state is a few numbers or SQL expressions per feature.

    It can be saved and loaded like any `pyspark.ml` model, alone or in a `PipelineModel`. The transform
    is a row-wise projection, so it never depends on other rows and also works on streaming DataFrames.
    """

    state = Param(
        Params._dummy(), "state", "what was learned, as JSON-compatible values"
    )

    def __init__(self, **state: Any):
        super().__init__()
        self._set(state=state)

    @property
    def learned(self) -> dict[str, Any]:
        return self.getOrDefault(self.state)


def rewrite_columns(
    df: DataFrame, replacements: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace columns with aliased SQL expressions in a single projection. Other columns are unchanged."""
    return df.selectExpr(
        *[
            f"{expression} AS {quote(alias)}"
            for name in df.columns
            for alias, expression in replacements.get(name, {name: quote(name)}).items()
        ]
    )

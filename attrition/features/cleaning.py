"""Dataset cleaning: apply each column family's rule, then fill the remaining nulls with a constant."""

from collections.abc import Collection, Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from attrition.columns import (
    group_columns_by_family,
    family,
    feature_columns,
    numeric_columns,
    require_columns,
)
from attrition.features.rules import (
    AgeByQuantile,
    AgeByRange,
    BinaryCategory,
    FillAndCap,
    OneHot,
    Ping,
    ReplaceOutside,
    Rule,
)
from attrition.features.stage import FittedStage, rewrite_columns
from attrition.functions.sql_text import literal, double_sql, quote
from attrition.operators.statistics import summarise_columns
from attrition.runtime import create_small_dataframe

# The game's audience types; any other player is of type Other.
AUDIENCE_TYPES = ("Core", "Returns", "Mantle")

DEFAULT_CLEANING_RULES: Mapping[str, Rule] = {
    "age": AgeByQuantile(),
    "gender": BinaryCategory(one="M", zero="F"),
    "days_between_reg_fl": ReplaceOutside(0, lower=0),
    "days_between_fl_df": ReplaceOutside(-1, lower=0),
    "avg_min_ping": Ping(),
    "core_type_nm": OneHot("type", (*AUDIENCE_TYPES, "Other"), null_as="Other"),
}


class _Excluded(Rule):
    name = "excluded"
    feeds_derived_features = False


class CleaningModel(FittedStage):
    """Cleans a dataset using statistics computed from the training data."""

    @property
    def derived_feature_inputs(self) -> list[str]:
        """The cleaned columns that may be used as inputs to clustering and PCA."""
        return self.learned["derived_feature_inputs"]

    @property
    def feature_groups(self) -> dict[str, list[str]]:
        """The cleaned columns grouped by source family, such as a metric's ranges or a category's one-hot columns."""
        outputs = self.learned["outputs"]
        families = group_columns_by_family(list(outputs))
        return {
            name: sorted(
                output for column in families[name] for output in outputs[column]
            )
            for name in families
        }

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, with one row per column whose rule requires quantiles."""
        schema = """
            column_name STRING, rule STRING, row_count BIGINT, null_count BIGINT,
            fill_value DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE"""
        return create_small_dataframe(spark, self.learned["statistics"], schema)

    def narrowed(self, features: Collection[str]) -> "CleaningModel":
        """Return a model that requires and transforms only the source columns of the given features."""
        outputs = {
            name: exprs
            for name, exprs in self.learned["outputs"].items()
            if exprs.keys() & set(features)
        }
        return CleaningModel(**self.learned | {"outputs": outputs})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.learned["outputs"], "cleaning")
        return rewrite_columns(dataset, self.learned["outputs"])


class Cleaner(Estimator):
    """Fits a cleaning rule for every feature column.

    A column's rule is looked up by its name and then by its family: first in `exclude`, which skips
    the column, then in `rules`, then in `built_in`. Unmatched numeric columns use `default_rule`;
    unmatched non-numeric columns are left unchanged.
    Remaining nulls in numeric features, including excluded ones, are set to `fill_value` unless it is `None`.
    A positive `rank_error` computes approximate quantiles in a single pass.
    """

    def __init__(
        self,
        rules: Mapping[str, Rule] | None = None,
        *,
        exclude: Collection[str] = (),
        fill_value: float | None = 0.0,
        built_in: Mapping[str, Rule] = DEFAULT_CLEANING_RULES,
        default_rule: Rule = FillAndCap(),
        rank_error: float = 0.0,
    ):
        super().__init__()
        self.rule_tables = (dict.fromkeys(exclude, _Excluded()), rules or {}, built_in)
        self.fill_value = fill_value
        self.default_rule = default_rule
        self.rank_error = rank_error

    def _fit(self, dataset: DataFrame) -> CleaningModel:
        numeric_cols = set(numeric_columns(dataset))
        rules = {
            name: self._rule_for(name, name in numeric_cols)
            for name in feature_columns(dataset)
        }
        return fit_rules(
            dataset, rules, fill_value=self.fill_value, rank_error=self.rank_error
        )

    def _rule_for(self, column: str, is_numeric: bool) -> Rule:
        matches = (
            table[key]
            for table in self.rule_tables
            for key in (column, family(column))
            if key in table
        )
        return next(matches, self.default_rule if is_numeric else _Excluded())


def build_minimal_cleaner(*, round_missing_age: bool = True) -> Cleaner:
    """Build a cleaner that fixes invalid values without capping outliers. Inactive weeks are filled with zeros."""
    rules = {
        "age": AgeByRange(round_missing=round_missing_age),
        "gender": DEFAULT_CLEANING_RULES["gender"],
        "days_between_fl_df": ReplaceOutside(-1, lower=-1),
        "avg_min_ping": Ping(negatives_count=False),
        "core_type_nm": OneHot("type", AUDIENCE_TYPES),
    }
    return Cleaner(built_in=rules, default_rule=Rule())


def fit_rules(
    df: DataFrame,
    rules: Mapping[str, Rule],
    *,
    fill_value: float | None = None,
    rank_error: float = 0.0,
) -> CleaningModel:
    """Fit rules for only the columns in `rules`. This scans the DataFrame several times."""
    numeric_cols = set(numeric_columns(df))
    summaries = summarise_columns(
        df, {name: rule.needs() for name, rule in rules.items()}, rank_error
    )
    outputs, statistics = {}, []
    for name, rule in rules.items():
        summary = summaries[name]
        params = rule.learn(summary)
        outputs[name] = rule.outputs(
            name, double_sql(name) if name in numeric_cols else quote(name), params
        )
        if rule.needs().quantiles:
            statistics.append(
                [name, rule.name, summary.count + summary.nulls, summary.nulls, *params]
            )

    cleaned_df = rewrite_columns(df, outputs)
    numeric_types = {
        name: cleaned_df.schema[name].dataType.simpleString()
        for name in numeric_columns(cleaned_df)
    }
    if fill_value is not None:
        outputs = {
            name: _fill_numeric_nulls(exprs, numeric_types, fill_value)
            for name, exprs in outputs.items()
        }
    derived_feature_inputs = [
        output
        for name, exprs in outputs.items()
        for output in exprs
        if rules[name].feeds_derived_features and output in numeric_types
    ]
    return CleaningModel(
        outputs=outputs,
        statistics=statistics,
        derived_feature_inputs=derived_feature_inputs,
    )


def apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Fit the rules on a DataFrame and apply them to that same DataFrame."""
    return fit_rules(df, rules).transform(df)


def _fill_numeric_nulls(
    exprs: Mapping[str, str], numeric_types: Mapping[str, str], value: float
) -> dict[str, str]:
    """Fill nulls in the numeric columns, preserving their types if the value is a whole number."""

    def cast_fill_value(name: str) -> str:
        return f"CAST({literal(value)} AS {numeric_types[name] if float(value).is_integer() else 'double'})"

    return {
        name: (
            f"coalesce({sql}, {cast_fill_value(name)})"
            if name in numeric_types
            else sql
        )
        for name, sql in exprs.items()
    }

"""Column cleaning rules: imputation, outlier handling and categorical encoding.

Each rule declares its required statistics up front, so the cleaner can compute them for all columns
together. It then defines its output columns as SQL expressions. To add a rule, subclass `Rule`.
"""

from dataclasses import dataclass
from typing import NamedTuple

from attrition.functions.sql_text import literal
from attrition.operators.statistics import StatisticsSpec, ColumnSummary

MEDIAN = 0.5


class RuleParams(NamedTuple):
    """A rule's fitted parameters for one column. `None` means undefined or unused."""

    fill_value: float | str | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None


class Rule:
    """Base class for cleaning rules. Used directly, it leaves the column unchanged."""

    name = "keep"

    # Whether the output columns are used as inputs to clustering and PCA.
    feeds_derived_features = True

    def needs(self) -> StatisticsSpec:
        return StatisticsSpec()

    def learn(self, summary: ColumnSummary) -> RuleParams:
        return RuleParams()

    def expression(self, expr: str, params: RuleParams) -> str:
        """Return SQL for the cleaned value, given the SQL expression `expr` for the raw value."""
        return expr

    def outputs(self, column: str, expr: str, params: RuleParams) -> dict[str, str]:
        """Return the names and SQL of the columns that replace `column`. Override to add or drop columns."""
        return {column: self.expression(expr, params)}


class Drop(Rule):
    """Drop the column."""

    name = "drop"

    def outputs(self, column: str, expr: str, params: RuleParams) -> dict[str, str]:
        return {}


@dataclass(frozen=True)
class Formula(Rule):
    """Apply a SQL expression template in which `{x}` is the placeholder for the value."""

    template: str
    feeds_derived_features: bool = True
    name = "formula"

    def expression(self, expr: str, params: RuleParams) -> str:
        return self.template.replace("{x}", expr)


@dataclass(frozen=True)
class Impute(Rule):
    """Fill nulls with the `median`, `mean` or `mode`, optionally flagging them in `<column>_missing`."""

    statistic: str = "median"
    flag_missing: bool = False
    name = "impute"

    def needs(self) -> StatisticsSpec:
        return _required_stats(self.statistic)

    def learn(self, summary: ColumnSummary) -> RuleParams:
        return RuleParams(_resolve_statistic(self.statistic, summary))

    def outputs(self, column: str, expr: str, params: RuleParams) -> dict[str, str]:
        indicator = (
            {f"{column}_missing": f"int({expr} IS NULL)"} if self.flag_missing else {}
        )
        return {column: _fill_null_sql(expr, params), **indicator}


@dataclass(frozen=True)
class ReplaceOutside(Rule):
    """Replace values strictly outside optional bounds with a constant. Nulls are preserved."""

    value: float
    lower: float | None = None
    upper: float | None = None
    name = "range"

    def learn(self, summary: ColumnSummary) -> RuleParams:
        return RuleParams(self.value, self.lower, self.upper)

    def expression(self, expr: str, params: RuleParams) -> str:
        return _replace_outliers_sql(expr, params)


@dataclass(frozen=True)
class ReplaceOutliers(Rule):
    """Replace values more than `factor` interquantile ranges outside `quantiles` with a statistic or a constant.

    If `flag` is set, the indicator column `<column>_replaced` marks the replaced values.
    """

    replacement: str | float = "median"
    quantiles: tuple[float, float] = (0.25, 0.75)
    factor: float = 1.5
    flag: bool = False
    name = "outliers"

    def needs(self) -> StatisticsSpec:
        return _required_stats(self.replacement, self.quantiles)

    def learn(self, summary: ColumnSummary) -> RuleParams:
        if summary.count == 0:
            return RuleParams()
        lower, upper = map(summary.quantile, self.quantiles)
        margin = self.factor * (upper - lower)
        return RuleParams(
            _resolve_statistic(self.replacement, summary),
            lower - margin,
            upper + margin,
        )

    def outputs(self, column: str, expr: str, params: RuleParams) -> dict[str, str]:
        indicator = (
            {f"{column}_replaced": f"coalesce({_is_outlier_sql(expr, params)}, false)"}
            if self.flag
            else {}
        )
        return {column: _replace_outliers_sql(expr, params), **indicator}


@dataclass(frozen=True)
class Winsorize(Rule):
    """Clip values at the `lower` quantile, then cap them at the `upper` quantile of the clipped column.

    `None` or 0 disables a bound. Nulls are preserved.
    """

    lower: float | None = 0.05
    upper: float | None = 0.95
    name = "winsorize"

    def needs(self) -> StatisticsSpec:
        return StatisticsSpec(quantiles=tuple(q for q in (self.lower, self.upper) if q))

    def learn(self, summary: ColumnSummary) -> RuleParams:
        floor = summary.quantile(self.lower) if self.lower else None
        return RuleParams(
            None,
            floor,
            summary.quantile(self.upper, raised_to=floor) if self.upper else None,
        )

    def expression(self, expr: str, params: RuleParams) -> str:
        clipped = f"least(greatest({expr}, {literal(params.lower_bound)}), {literal(params.upper_bound)})"
        return f"if({expr} IS NULL, NULL, {clipped})"


@dataclass(frozen=True)
class FillAndCap(Rule):
    """Fill nulls with the median, then cap at a quantile of the imputed column."""

    cap: float = 0.95
    name = "default"

    def needs(self) -> StatisticsSpec:
        return StatisticsSpec(quantiles=(MEDIAN,), filled_quantiles=(self.cap,))

    def learn(self, summary: ColumnSummary) -> RuleParams:
        median = summary.quantile(MEDIAN)
        return RuleParams(median, None, summary.filled_quantile(self.cap, median))

    def expression(self, expr: str, params: RuleParams) -> str:
        return f"least({_fill_null_sql(expr, params)}, {literal(params.upper_bound)})"


@dataclass(frozen=True)
class AgeByQuantile(Rule):
    """Replace missing ages, and ages outside two quantiles of the imputed column, with the rounded median."""

    quantiles: tuple[float, float] = (0.05, 0.95)
    name = "age"

    def needs(self) -> StatisticsSpec:
        return StatisticsSpec(quantiles=(MEDIAN,), filled_quantiles=self.quantiles)

    def learn(self, summary: ColumnSummary) -> RuleParams:
        if summary.count == 0:
            return RuleParams()
        median_age = float(round(summary.quantile(MEDIAN)))
        return RuleParams(
            median_age,
            *[summary.filled_quantile(q, median_age) for q in self.quantiles],
        )

    def expression(self, expr: str, params: RuleParams) -> str:
        return _fill_null_sql(_replace_outliers_sql(expr, params), params)


@dataclass(frozen=True)
class AgeByRange(Rule):
    """Replace missing and out-of-range ages with the rounded median.

    If `round_missing` is false, missing ages are filled with the unrounded median.
    """

    youngest: int = 7
    oldest: int = 80
    round_missing: bool = True
    name = "age"

    def needs(self) -> StatisticsSpec:
        return StatisticsSpec(quantiles=(MEDIAN,))

    def learn(self, summary: ColumnSummary) -> RuleParams:
        return RuleParams(summary.quantile(MEDIAN), self.youngest, self.oldest)

    def expression(self, expr: str, params: RuleParams) -> str:
        median = params.fill_value
        rounded_params = params._replace(
            fill_value=None if median is None else round(median)
        )
        return _fill_null_sql(
            _replace_outliers_sql(expr, rounded_params),
            rounded_params if self.round_missing else params,
        )


@dataclass(frozen=True)
class Ping(Rule):
    """Replace missing and negative pings with the median, which includes negatives only if `negatives_count` is set."""

    negatives_count: bool = True
    name = "ping"

    def needs(self) -> StatisticsSpec:
        return StatisticsSpec(
            quantiles=(MEDIAN,), at_least=None if self.negatives_count else 0.0
        )

    def learn(self, summary: ColumnSummary) -> RuleParams:
        return RuleParams(summary.quantile(MEDIAN), 0.0)

    def expression(self, expr: str, params: RuleParams) -> str:
        all_null_at_fit = params.fill_value is None and self.negatives_count
        return (
            expr
            if all_null_at_fit
            else _fill_null_sql(_replace_outliers_sql(expr, params), params)
        )


@dataclass(frozen=True)
class BinaryCategory(Rule):
    """Encode two categories as 1 and 0. Other values get the mode's encoding, or null if the mode is neither."""

    one: str
    zero: str
    name = "binary"

    def needs(self) -> StatisticsSpec:
        return StatisticsSpec(mode=True)

    def learn(self, summary: ColumnSummary) -> RuleParams:
        return RuleParams(summary.mode)

    def expression(self, expr: str, params: RuleParams) -> str:
        fallback = literal({self.one: 1.0, self.zero: 0.0}.get(params.fill_value))
        cases = f"WHEN {literal(self.one)} THEN 1D WHEN {literal(self.zero)} THEN 0D"
        return f"CASE string({expr}) {cases} ELSE {fallback} END"


@dataclass(frozen=True)
class OneHot(Rule):
    """One-hot encode a string column as a 0/1 column `<prefix>_<category>` for each listed category."""

    prefix: str
    categories: tuple[str, ...]
    null_as: str | None = None
    name = "one_hot"
    feeds_derived_features = False

    def outputs(self, column: str, expr: str, params: RuleParams) -> dict[str, str]:
        filled = f"coalesce(string({expr}), {literal(self.null_as)})"
        return {
            f"{self.prefix}_{value.lower()}": f"int({filled} <=> {literal(value)})"
            for value in self.categories
        }


def _fill_null_sql(expr: str, params: RuleParams) -> str:
    return f"coalesce({expr}, {literal(params.fill_value)})"


def _is_outlier_sql(expr: str, params: RuleParams) -> str:
    return f"({expr} < {literal(params.lower_bound)} OR {expr} > {literal(params.upper_bound)})"


def _replace_outliers_sql(expr: str, params: RuleParams) -> str:
    return f"if({_is_outlier_sql(expr, params)}, {literal(params.fill_value)}, {expr})"


def _required_stats(
    statistic: str | float, quantiles: tuple[float, ...] = ()
) -> StatisticsSpec:
    if isinstance(statistic, str) and statistic not in ("median", "mean", "mode"):
        raise ValueError(f"Unknown statistic {statistic!r}; use median, mean or mode")
    median = (MEDIAN,) if statistic == "median" else ()
    return StatisticsSpec(
        quantiles=(*quantiles, *median),
        mean=statistic == "mean",
        mode=statistic == "mode",
    )


def _resolve_statistic(
    statistic: str | float, summary: ColumnSummary
) -> float | str | None:
    if statistic == "median":
        return summary.quantile(MEDIAN)
    return {"mean": summary.mean, "mode": summary.mode}.get(statistic, statistic)

"""Row-wise statistics across columns, ignoring nulls.

The statistics use plain arithmetic expressions, which support Spark code generation. A higher-order
`aggregate` over an array of the values would be interpreted instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.sqltext import double_array_sql, quoted
from foldsmith.operators.cleaning import with_expressions


def _total(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def row_null_count(columns: Sequence[str]) -> Column:
    return F.expr(_total(f"int({quoted(name)} IS NULL)" for name in columns))


def with_row_statistics(
    df: DataFrame, columns: Sequence[str], prefix: str, statistics: Sequence[str]
) -> DataFrame:
    """Add `<prefix>_<statistic>` for any of the following. If all values are null, `sum` is 0 and the rest are null.

    - `sum`, `mean`, `min`, `max`, `prod` and `median`
    - `mad`, the mean absolute deviation from the mean
    - `std`, the sample standard deviation, which needs at least two values
    - `kurt`, the bias-corrected excess kurtosis, which needs at least four values and is 0 if all are equal
    """
    value_exprs = [f"double({quoted(name)})" for name in columns]
    array_sql = double_array_sql(columns)

    def sum_deviations(template: str) -> str:
        return _total(
            f"coalesce({template.format(f'({expr} - _mean)')}, 0)"
            for expr in value_exprs
        )

    intermediate_steps = [
        {
            "_n": f"double({_total(f'int({expr} IS NOT NULL)' for expr in value_exprs)})",
            "_sum": _total(f"coalesce({expr}, 0)" for expr in value_exprs),
            "_values": array_sql,
        },
        {"_mean": "try_divide(_sum, _n)", "_falling": "sort_array(_values, false)"},
        {
            "_squares": sum_deviations("pow({}, 2)"),
            "_fourths": sum_deviations("pow(pow({}, 2), 2)"),
        },
    ]
    formulas = {
        "sum": "_sum",
        "mean": "_mean",
        "min": "array_min(_values)",
        "max": "array_max(_values)",
        "prod": f"if(_n > 0, {' * '.join(f'coalesce({expr}, 1)' for expr in value_exprs)}, NULL)",
        "median": "(_falling[int((_n - 1) / 2)] + _falling[int(_n / 2)]) / 2",
        "mad": f"try_divide({sum_deviations('abs({})')}, _n)",
        "std": "if(_n > 1, sqrt(try_divide(_squares, _n - 1)), NULL)",
        "kurt": """CASE WHEN _n < 4 THEN NULL
                        WHEN array_min(_values) = array_max(_values) THEN 0
                        ELSE (_n * (_n + 1) * try_divide(_fourths, pow(_squares, 2)) - 3 * (_n - 1))
                             * try_divide(_n - 1, (_n - 2) * (_n - 3)) END""",
    }
    for step in [
        *intermediate_steps,
        {f"{prefix}_{name}": formulas[name] for name in statistics},
    ]:
        df = with_expressions(df, step)
    return df.drop(*(name for step in intermediate_steps for name in step))

"""Top-N selection with deterministic ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

DEFAULT_TOP_N = 10


def descending_order(metric: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return sort keys: ``metric`` descending, then ``tiebreakers`` ascending, all nulls last."""
    return [F.desc_nulls_last(metric), *map(F.asc_nulls_last, tiebreakers)]


def top_n_rows(
    df: DataFrame, metric: str, tiebreakers: Sequence[str], n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``n`` rows with the highest ``metric``. Each task keeps only its local top N."""
    return df.orderBy(*descending_order(metric, tiebreakers)).limit(n)


def top_n_values(value: Column, n: int) -> Column:
    """Aggregate the ``n`` largest values of a group in descending order, including duplicates.

    The buffer is bounded to ``n`` values, so it can serve as streaming state, where window
    functions are unsupported. Spark uses this aggregate internally for MLlib and the pandas API,
    but does not expose it as a public function.
    """
    return InternalFunction.collect_top_k(value, n, False)

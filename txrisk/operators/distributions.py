"""Compute moments, exact percentiles and split points without sorting or shuffling the rows.

Spark's exact ``percentile`` keeps all distinct values of a group in one buffer. Here each scan
builds a bounded histogram, and the next refines only the bins that contain a requested position.
Each scan narrows the bins by a factor of thousands, so a trillion values take about four scans.
"""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txrisk.functions.sql import array_of, literal, literal_array, to_aliased_columns

# The value range is unknown on the first scan, so its bins are logarithmic; later scans use
# equal-width bins. Doubles span about 2,100 powers of two on each side of zero, which bounds the
# histogram size for any input.
BINS_PER_DOUBLING = 64
BINS_PER_REFINEMENT = 8192

# Every non-zero double has a magnitude greater than 2 ** -_LOWEST_EXPONENT.
_LOWEST_EXPONENT = 1075

_BIN_AGGREGATES = {"size": "count(*)", "low": "min(value)", "high": "max(value)"}
_MOMENT_AGGREGATES = {"mean": "avg(value)", "variance": "var_pop(value)"}

SeriesPosition = tuple[Hashable, int]


class Moments(NamedTuple):
    """The minimum, maximum, mean and sum of squared deviations of a series."""

    low: float
    high: float
    mean: float
    squares: float


class _Bin(NamedTuple):
    """A histogram bin covering a contiguous range of one series' sorted values."""

    series: Hashable
    start: int
    size: int
    low: float
    high: float


class Distributions:
    """Order statistics for several series of one DataFrame, computed in shared scans.

    A series is a SQL expression whose values are finite or null. The series must be all double or
    all bigint. ``rows`` is the total row count and ``sizes`` the non-null count of each series.
    ``df`` is scanned several times, so it should be cheap to read.
    """

    def __init__(
        self,
        df: DataFrame,
        series: Mapping[Hashable, str],
        bins_per_doubling: int = BINS_PER_DOUBLING,
        bins_per_refinement: int = BINS_PER_REFINEMENT,
    ) -> None:
        self._frame = df
        self._series = dict(series)
        self._bins = bins_per_refinement
        exponent_expr = (
            f"ln(abs(double(value))) / {literal(math.log(2))} + {_LOWEST_EXPONENT}"
        )
        log_bin_expr = f"IF(value = 0, 0, int(signum(value) * {bins_per_doubling} * ({exponent_expr})))"
        histograms = self._count(
            list(series.values()), log_bin_expr, "TRUE", **_MOMENT_AGGREGATES
        )
        self.rows = _total_size(histograms[0])
        self._coarse = {
            name: bins.drop_null()
            for name, bins in zip(series, histograms, strict=True)
        }
        self.sizes = {name: _total_size(bins) for name, bins in self._coarse.items()}

    def moments(self, name: Hashable) -> Moments:
        """Combine the per-bin moments from the first scan. The series must not be empty."""
        sizes, lows, highs, means, variances = (
            self._coarse[name][column].to_numpy()
            for column in (*_BIN_AGGREGATES, *_MOMENT_AGGREGATES)
        )
        mean = np.average(means, weights=sizes)
        sum_of_squares = sizes @ (variances + (means - mean) ** 2)
        return Moments(
            lows[0].item(), highs[-1].item(), float(mean), float(sum_of_squares)
        )

    def values_at(
        self, positions: Iterable[SeriesPosition], rank_error: float = 0.0
    ) -> dict[SeriesPosition, float]:
        """Return the value at each ``(series, position)``, a zero-based rank in sorted order.

        ``rank_error`` is the allowed error in rank, as a fraction of the series size. A non-zero
        tolerance usually avoids all further scans.
        """
        pending = {
            (name, rank): _find_bin(self._coarse[name], name, 0, rank)
            for name, rank in positions
        }
        values = {}
        while True:
            for (name, rank), bin_ in list(pending.items()):
                tolerance = rank_error * self.sizes[name]
                if rank - bin_.start <= tolerance or bin_.low == bin_.high:
                    values[name, rank] = pending.pop((name, rank)).low
                elif bin_.start + bin_.size - 1 - rank <= tolerance:
                    values[name, rank] = pending.pop((name, rank)).high
            if not pending:
                return values
            refined_bins = self._refine(list(dict.fromkeys(pending.values())))
            pending = {
                (name, rank): _find_bin(refined_bins[bin_], name, bin_.start, rank)
                for (name, rank), bin_ in pending.items()
            }

    def quantiles(self, probabilities: Sequence[float]) -> dict[Hashable, list[float]]:
        """Return the linearly interpolated quantiles of every non-empty series."""
        ranks = {
            name: [probability * (size - 1) for probability in probabilities]
            for name, size in self.sizes.items()
            if size
        }
        values = self.values_at(
            (name, round_fn(rank))
            for name in ranks
            for rank in ranks[name]
            for round_fn in (math.floor, math.ceil)
        )

        def interpolate(name: Hashable, rank: float) -> float:
            lower = values[name, math.floor(rank)]
            upper = values[name, math.ceil(rank)]
            weight = rank % 1
            return lower if lower == upper else lower * (1 - weight) + upper * weight

        return {
            name: [interpolate(name, rank) for rank in ranks[name]] for name in ranks
        }

    def medians(self) -> dict[Hashable, float]:
        """Return the median of every non-empty series."""
        return {name: median for name, (median,) in self.quantiles([0.5]).items()}

    def _refine(self, coarse_bins: list[_Bin]) -> dict[_Bin, pa.Table]:
        """Split each bin into equal-width sub-bins, or by distinct value if it is small enough."""
        is_small = literal_array(bin_.size <= self._bins for bin_ in coarse_bins)
        low = f"{literal_array(bin_.low for bin_ in coarse_bins)}[slot]"
        high = f"{literal_array(bin_.high for bin_ in coarse_bins)}[slot]"
        sub_bin_expr = f"floor((value - {low}) / ({high} - {low}) * {self._bins})"
        histograms = self._count(
            [self._series[bin_.series] for bin_ in coarse_bins],
            f"IF({is_small}[slot], value, {sub_bin_expr})",
            f"value >= {low} AND value <= {high}",
        )
        return dict(zip(coarse_bins, histograms, strict=True))

    def _count(
        self,
        expressions: list[str],
        bin_expr: str,
        condition: str,
        **extra_aggregates: str,
    ) -> list[pa.Table]:
        """Return one histogram per expression, with its bins in ascending order."""
        bins = (
            self._frame.selectExpr(
                f"posexplode({array_of(expressions)}) AS (slot, value)"
            )
            .where(condition)
            .groupBy("slot", *to_aliased_columns(bin=bin_expr))
            .agg(*to_aliased_columns(**_BIN_AGGREGATES, **extra_aggregates))
            .toArrow()
            .sort_by("low")
        )
        return [
            bins.filter(pc.equal(bins["slot"], slot))
            for slot in range(len(expressions))
        ]


def _total_size(bins: pa.Table) -> int:
    return int(bins["size"].to_numpy().sum())


def _find_bin(bins: pa.Table, series: Hashable, start: int, position: int) -> _Bin:
    """Return the bin containing ``position``, where the first bin begins at ``start``."""
    ends = start + np.cumsum(bins["size"].to_numpy())
    index = int(np.searchsorted(ends, position, side="right"))
    size, low, high = (bins[column][index].as_py() for column in _BIN_AGGREGATES)
    return _Bin(series, int(ends[index]) - size, size, low, high)

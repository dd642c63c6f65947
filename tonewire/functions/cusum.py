"""Two-sided CUSUM change detection over hourly sentiment, with per-term streaming state. Runs on executors."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ChangePoint(NamedTuple):
    """A change detected at ``hour``, ending the segment that began at ``first_hour``. Both are epoch hours."""

    hour: int
    direction: str
    strength: float
    baseline: float
    first_hour: int


@dataclass(frozen=True)
class CusumDetector:
    """Detects level shifts in hourly sentiment.

    After the first ``warm_up`` hours of a segment, each hour is compared with the segment's running mean. Deviations,
    measured in standard errors, are accumulated in each direction after subtracting ``slack``. A change point is
    emitted when either sum reaches ``threshold``, and the next hour starts a new segment.
    """

    warm_up: int = 24
    slack: float = 0.5
    threshold: float = 4.0

    def __post_init__(self):
        if self.warm_up < 1:
            raise ValueError("A baseline needs at least one hour.")

    def changes(self, hourly_counts: Iterable[Iterable[int]]) -> Iterator[ChangePoint]:
        """Yield change points from rows of (hour, tweet count, positive minus negative count) in ascending hour order."""
        segment_length = 0
        for hour, tweet_count, net_count in hourly_counts:
            if segment_length == 0:
                first_hour = hour
                total_tweets = 0
                total_net = 0
                upper_sum = 0.0
                lower_sum = 0.0
            if segment_length >= self.warm_up:
                baseline = total_net / total_tweets
                deviation = (net_count - tweet_count * baseline) / math.sqrt(
                    tweet_count
                )
                upper_sum = max(0.0, upper_sum + deviation - self.slack)
                lower_sum = max(0.0, lower_sum - deviation - self.slack)
                if round(max(upper_sum, lower_sum), 9) >= self.threshold:
                    yield ChangePoint(
                        hour,
                        "up" if upper_sum >= lower_sum else "down",
                        max(upper_sum, lower_sum),
                        baseline,
                        first_hour,
                    )
                    segment_length = 0
                    continue
            segment_length = segment_length + 1
            total_tweets = total_tweets + tweet_count
            total_net = total_net + net_count

    def revise(
        self,
        hourly_counts: np.ndarray,
        changes: list[ChangePoint],
        new_rows: np.ndarray,
    ) -> tuple[np.ndarray, list[ChangePoint]]:
        """Merge new rows into the hourly counts and recompute change points from the earliest affected segment."""
        combined = np.concatenate([hourly_counts, new_rows])
        combined = combined[np.argsort(combined[:, 0], kind="stable")]
        distinct_hours, starts = np.unique(combined[:, 0], return_index=True)
        hourly_counts = np.column_stack(
            [distinct_hours, np.add.reduceat(combined[:, 1:], starts)]
        )
        earliest_new_hour = new_rows[:, 0].min()
        unaffected = [change for change in changes if change.hour < earliest_new_hour]
        replay_rows = (
            hourly_counts[distinct_hours > unaffected[-1].hour]
            if unaffected
            else hourly_counts
        )
        return hourly_counts, [*unaffected, *self.changes(replay_rows.tolist())]

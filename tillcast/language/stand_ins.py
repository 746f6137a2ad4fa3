"""Rule-based fake clients for running the jobs without an LLM.

Like a real model, they see only the prompt and can omit items, return free-form text or fail. They
exercise the jobs' error handling but do not indicate the quality of a real model's replies.
"""

import json
import re

from tillcast.columns import ARCHETYPES
from tillcast.functions.prompts import NO_EVENT, NO_HISTORY

STAPLE, HIGH_TICKET, VOLATILE, SLOW_MOVING = ARCHETYPES

# Fake clients respond in microseconds, so a task can handle many more calls than with a real model.
CALLS_PER_TASK = 5_000

_PROFILE_LINE = re.compile(
    r"^- item (.*?) \| mean (\S+) \| deviation (\S+) \| zero days \S+ \| price (\S+)$",
    re.MULTILINE | re.DOTALL,
)
_LISTING_LINE = re.compile(
    r"^- item (.*?) \| department .*? \| launch price (\S+|not given)$",
    re.MULTILINE | re.DOTALL,
)
_LAG_LINES = re.compile(
    r"^Sales one week before: (\d+)\nSales four weeks before: (\d+)$", re.MULTILINE
)


def label_by_profile(prompt: str) -> str:
    """Label items by volume, then volatility, then price. Items with zero mean sales are omitted."""

    def classify(mean: float, stddev: float, price: float) -> str:
        if mean >= 2:
            return STAPLE
        if stddev >= 2:
            return VOLATILE
        return HIGH_TICKET if price >= 10 else SLOW_MOVING

    profiles = {
        item: [float(value) for value in stats]
        for item, *stats in _PROFILE_LINE.findall(prompt)
    }
    return json.dumps(
        {item: classify(*stats) for item, stats in profiles.items() if stats[0] != 0}
    )


def label_with_outages(prompt: str) -> str:
    """Like :func:`label_by_profile`, but every fifth batch fails."""
    if int(re.match(r"Batch (\d+)", prompt)[1]) % 5 == 4:
        raise ConnectionError("rehearsed outage")
    return label_by_profile(prompt)


def label_by_listing(prompt: str) -> str:
    """Label new items by launch price, assuming cheaper items sell more often. Unpriced items are omitted."""

    def classify(price: float) -> str:
        if price < 3:
            return STAPLE
        return HIGH_TICKET if price >= 10 else SLOW_MOVING

    prices = _LISTING_LINE.findall(prompt)
    return json.dumps(
        {item: classify(float(price)) for item, price in prices if price != "not given"}
    )


def forecast_by_lags(prompt: str) -> str:
    """Reply with the mean of the two lags. Raise if there is no history, and give no number on event days."""
    if prompt.split("\n", 2)[1] == NO_HISTORY:
        raise ValueError("no history to go by")
    if f"\n{NO_EVENT}\n" not in prompt:
        return "With an event that day, it is hard to say."
    lag_7, lag_28 = map(int, _LAG_LINES.findall(prompt)[-1])
    return f"I expect {(lag_7 + lag_28) // 2} units to sell."

"""Domain constants and default settings shared by all jobs."""

from dataclasses import dataclass
from datetime import datetime

from cartcast.functions import literals

SEED = 42

# Minimum probability at which a user is predicted to purchase.
DECISION_THRESHOLD = 0.5

# Event types recorded in the event log.
EVENT_TYPES = ("view", "cart", "purchase", "remove_from_cart")

# Category codes covered by the production model.
MODELLED_CATEGORIES = (
    "electronics.smartphone",
    "electronics.audio.headphone",
    "electronics.video.tv",
    "electronics.clocks",
    "computers.notebook",
)

# Sessions this long indicate an idle browser tab rather than an active visit.
LONG_SESSION_SECONDS = 18 * 3600


@dataclass(frozen=True)
class Windows:
    """Observation and prediction windows: features use events before `cut`, labels use [`cut`, `end`).

    Naive datetimes are treated as UTC. If `end` is None, the prediction window is unbounded.
    """

    cut: datetime = datetime(2019, 10, 6)
    end: datetime | None = datetime(2019, 10, 8)

    def __post_init__(self) -> None:
        object.__setattr__(self, "cut", literals.zoneless(self.cut))
        object.__setattr__(self, "end", self.end and literals.zoneless(self.end))
        if self.end is not None and self.end <= self.cut:
            raise ValueError(
                f"the prediction window must end after the cut, got {self.cut} to {self.end}"
            )

    @property
    def observation(self) -> str:
        """SQL predicate for the events used to compute features."""
        return f"(event_time < {literals.timestamp(self.cut)})"

    @property
    def prediction(self) -> str:
        """SQL predicate for the events used to compute labels."""
        before_end = (
            "true"
            if self.end is None
            else f"event_time < {literals.timestamp(self.end)}"
        )
        return f"(NOT {self.observation} AND {before_end})"

    @property
    def name(self) -> str:
        """SQL expression for the name of the window containing an event."""
        return (
            f"CASE WHEN {self.observation} THEN 'observation' "
            f"WHEN {self.prediction} THEN 'prediction' ELSE 'later' END"
        )


TWO_DAY_WINDOWS = Windows()
OPEN_WINDOWS = Windows(end=None)

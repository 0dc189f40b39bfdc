"""Analysis parameters and the two rule presets.

``LITERAL`` computes motion and safety with the established monitoring formulas as they
stand, including ones whose names promise something else (a "lane change" flag that is
true when the lane is unchanged, 0.1 s padded onto every interval, a headway constant
of two microseconds), so published numbers stay comparable over time. ``CORRECTED``
implements what those formulas are meant to measure. Every switch is a
separate field, so a user can mix them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rules:
    # Seconds added to every interval before dividing (0 means true intervals).
    epsilon_s: float = 0.1
    # Speed and lane flag are NULL when the previous reading was on another road.
    road_aware: bool = False
    # Acceleration as (speed - previous speed) / dt instead of a second difference
    # of positions over a padded interval.
    acceleration_from_speeds: bool = False
    # True: the lane flag marks an actual change. False: it marks an unchanged lane.
    lane_flag_is_change: bool = False
    # Seconds of headway when judging collision risk.
    headway_s: float = 0.000002
    # Judge a reversing vehicle by the vehicle in front of it.
    reverse_looks_ahead: bool = False
    # Compare absolute speed (and acceleration) with the limits everywhere.
    absolute_speed: bool = False
    # Count an accident only when a vehicle comes to a stop, not every stationary row.
    accidents_on_stop: bool = False

    live_s: float = 60.0
    ban_window_s: float = 10.0
    ban_min_onsets: int = 10
    safe_speed: float = 100.0
    safe_acceleration: float = 100.0
    risk_lookback_s: float = 10000.0
    risk_window_s: float = 100.0
    risk_gap_s: float = 1.0
    risk_min_score: int = 6
    top_k: int = 100
    history_points: int = 1024
    preview_rows: int = 5

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


LITERAL = Rules()

CORRECTED = Rules(
    epsilon_s=0.0,
    road_aware=True,
    acceleration_from_speeds=True,
    lane_flag_is_change=True,
    headway_s=2.0,
    reverse_looks_ahead=True,
    absolute_speed=True,
    accidents_on_stop=True,
)

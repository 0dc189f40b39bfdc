"""roadwatch: highway telemetry analytics on Spark.

Vehicles report positions along roads. From those readings roadwatch derives each
vehicle's speed, acceleration and lane behaviour, then answers live questions (active
roads and vehicles, speeding, collision risk) and historical ones (most-travelled
vehicles, repeat-speeding bans, dangerous driving, per-road statistics), in batch and
as Structured Streaming jobs.

Every operator is a ``DataFrame -> DataFrame`` function that takes an explicit
``as_of`` instead of reading the wall clock, so results are reproducible.
"""

from roadwatch.rules import CORRECTED, LITERAL, Rules

__all__ = ["CORRECTED", "LITERAL", "Rules"]

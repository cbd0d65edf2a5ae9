"""Device availability analytics on Spark.

Reads event logs of a device fleet (connects, disconnects and other events),
rebuilds each device's outages, cuts them at calendar-month boundaries and
reports uptime per device, type, manufacturer, intersection and month.
Every step is a function from DataFrame to DataFrame built from Spark's own
expressions, so Catalyst plans the whole job and the work scales out with the
cluster.
"""

from outagekit.config import AnalysisConfig

__all__ = ["AnalysisConfig"]

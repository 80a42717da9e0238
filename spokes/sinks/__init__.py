"""Writers for reports and trip tables."""

from spokes.sinks.writers import publish_partitioned, save_report

__all__ = ["publish_partitioned", "save_report"]

"""Sinks: console previews, JDBC appends and topic publishing."""

from clickflow.sinks.outputs import append_jdbc, preview, publish_messages, publish_stream

__all__ = ["append_jdbc", "preview", "publish_messages", "publish_stream"]

"""Column expressions: temporal labels, sheet addresses and message rendering."""

from tallygrid.functions.addresses import column_letters, range_address
from tallygrid.functions.labels import temporal_label
from tallygrid.functions.messages import MessageRule, build_messages, buttons, render

__all__ = ["MessageRule", "build_messages", "buttons", "column_letters", "range_address", "render", "temporal_label"]

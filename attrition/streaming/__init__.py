"""Tables that are updated incrementally from batch or streaming input."""

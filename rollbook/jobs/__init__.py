"""Job entry points that take directory paths, run operators and publish snapshot versions."""

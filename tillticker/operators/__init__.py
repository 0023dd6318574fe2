"""DataFrame -> DataFrame operators.  Each is written once and serves both
batch replays and, where Spark allows the same plan, streams."""

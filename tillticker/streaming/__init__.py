"""Structured Streaming forms of the jobs.

Each job takes a streaming DataFrame of a landed log (see
``tillticker.sources.logs.stream_log``) plus the folders for its outputs
and its checkpoint, and starts one ``StreamingQuery``.  Read positions and
operator state live in the checkpoint, so a stopped query resumes where
it stopped; outputs are written per micro-batch id, so a batch replayed
after a failure rewrites the same files instead of adding rows twice.
"""

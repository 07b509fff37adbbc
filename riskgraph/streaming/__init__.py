"""Structured Streaming jobs over arriving contact-link files.

Every job reads link records from a folder as a file stream with a declared
schema and records its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Outputs are written per micro-batch into a
``batch_id=<n>`` partition with overwrite semantics: a batch replayed after
a failure replaces its own output instead of adding to it, which makes every
sink exactly-once.
"""

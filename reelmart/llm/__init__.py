"""Operators that turn web pages and raw documents into training data for language models.

All operators follow these conventions unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full, without truncation.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite columns of the same name and pass all others through.
- Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor reruns only its
  tasks.

Nothing else in the library imports this package.
"""

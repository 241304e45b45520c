"""Operators that turn a corpus of documents and web pages into language-model training data.

Nothing else in the library imports this package. All operators follow these conventions, and each
documents its own additional edge cases:

- Null text is treated as empty. Texts are processed in full, and offsets are in code points.
- An empty input produces an empty result with the same output schema.
- Operators read only the columns named in their arguments. Those that add columns overwrite any
  with the same name and pass the others through; the rest return only their own output columns.
- Intermediate tables are written to `spark.checkpoint.dir`, so they survive executor failures.
"""

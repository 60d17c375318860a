"""Corpus preparation for language-model training: extract, filter, deduplicate, mix and pack.

The operators are DataFrame transformations that share these conventions:

- Null text is treated as empty, and texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that add columns pass the others through and overwrite any with the same name.
  Operators that return a new table ignore the columns they do not read.
- Intermediate tables are written to the shared checkpoint directory, so losing an executor only
  reruns that executor's tasks.

Nothing else in the library depends on this package.
"""

"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have ``doc_id`` and ``text`` columns. Text is always processed in full.
- Operators that add columns preserve all rows and other columns, and overwrite columns with the same names.
- Intermediate results are materialized as Parquet tables in the shared directory, so they survive executor loss.
"""

from wirefold.session import pickle_module_by_value

pickle_module_by_value(__name__)

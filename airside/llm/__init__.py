"""Training corpus preparation: filtering, deduplication, scoring, mixing, tokenisation and archiving.

Operators take DataFrames or columns; :mod:`airside.llm.queries` applies each to a table in a data directory.
Nothing else in the library depends on this package.
"""

from airside.session import register_pickle_by_value

register_pickle_by_value(__name__)

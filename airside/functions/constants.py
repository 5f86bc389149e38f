"""Array and map literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(values: Sequence | Mapping, data_type: str) -> Column:
    """Build a single typed literal from a list or dict, even if empty. ``F.lit`` creates an expression per element."""
    return from_json(lit(json.dumps(values)), data_type)

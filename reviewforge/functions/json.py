"""Fields pulled out of JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def extract_json_fields(text: Column | str, fields: Sequence[str]) -> Column:
    """A struct of the named fields of a JSON object, each as text; a field
    that is absent (or text that is not an object) gives NULL."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, schema, {"mode": "PERMISSIVE"})

"""Fixed-size row hashes, for when only a row's identity needs to be shuffled or stored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType

from tillbook.schema import quoted


def row_digest(schema: StructType) -> Column:
    """Return the SHA-256 hash of the columns in ``schema``. Nulls hash equally and differ from empty strings."""
    return F.unhex(F.sha2(F.to_json(F.array(*map(_to_canonical_string, schema))), 256))


def _to_canonical_string(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    # Add 0 to normalize -0.0 to 0.0: they are equal but would cast to different strings.
    return (value + 0 if isinstance(field.dataType, FractionalType) else value).cast(
        "string"
    )

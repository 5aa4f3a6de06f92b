"""Column header normalization: strip whitespace, lowercase and replace spaces with underscores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import strip_and_lower


def normalize_heading(heading: str) -> str:
    """Normalize a column name from a schema."""
    return heading.strip().lower().replace(" ", "_")


def heading_name(heading: Column) -> Column:
    """Normalize a header value read as data from the first row of a delivered file."""
    return F.translate(strip_and_lower(heading), " ", "_")

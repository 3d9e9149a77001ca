"""Column expressions for cleaning category names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.defaults import UNKNOWN_CATEGORY


def fill_unknown(category: Column | str) -> Column:
    """Replace a null category with `UNKNOWN_CATEGORY`.

    Apply before grouping, so that nulls and sales that already have that label form one group.
    """
    return F.coalesce(category, F.lit(UNKNOWN_CATEGORY))


def normalise_category(category: Column | str) -> Column:
    """Lowercase the category, strip accents, and trim and collapse whitespace."""
    # Spark has no function for canonical decomposition, so call its bundled ICU library.
    icu_method = map(F.lit, ("com.ibm.icu.text.Normalizer", "decompose"))
    decomposed = F.when(
        F.isnotnull(category), F.java_method(*icu_method, category, F.lit(False))
    )
    unaccented = F.lower(F.regexp_replace(decomposed, "[\u0300-\u036f]", ""))
    return F.trim(F.regexp_replace(unaccented, r"\p{IsWhite_Space}+", " "))

"""Unicode-aware text cleaning."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, regexp_replace, when

from ticketlake.functions.columns import ColumnOrName, as_column


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only U+0020."""
    return regexp_replace(as_column(text), r"(?U)\A\s+|(?<!\s)\s++\z", "")


def fold_accents(text: ColumnOrName) -> Column:
    """Normalize the text to NFKD and remove its accents.

    Spark has no Unicode normalization function, but it bundles ICU, so this still runs in the JVM.
    """
    text = as_column(text)
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    return when(text.isNotNull(), regexp_replace(decomposed, r"\p{Mn}+", ""))


def fold_accents_str(text: str) -> str:
    """Apply the ``fold_accents`` logic to a Python string, such as a job parameter."""
    return "".join(
        char
        for char in unicodedata.normalize("NFKD", text)
        if unicodedata.category(char) != "Mn"
    )


def slugify(name: str) -> str:
    """Convert to a column name that needs no quoting: lowercase, with underscores and no leading digit."""
    slug = re.sub(r"[^a-z0-9_]", "", "_".join(re.split(r"[ -]+", name.lower())))
    return f"_{slug}" if slug[:1].isdigit() else slug

"""Category vocabularies.

A vocabulary is an ordered list of category names held in the ``categories``
table; position 6 is its fallback for unknown categories. A vocabulary is the list
that people choose from in a form and that goes into each request to the receipt extractor. So it is
brought to the driver once, whatever its length, and used as a literal set, which keeps membership tests inside generated code
with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FALLBACK_POSITION = 6


@dataclass(frozen=True)
class Vocabulary:
    name: str
    categories: tuple[str, ...]

    @property
    def fallback(self) -> str:
        return self.categories[FALLBACK_POSITION]

    def contains(self, category):
        """Exact, case- and space-sensitive membership; null is never a member."""
        return F.coalesce(category.isin(*self.categories), F.lit(False))

    def resolve(self, category):
        """The category when it is a member, else the fallback."""
        return F.when(self.contains(category), category).otherwise(F.lit(self.fallback))


def load_vocabulary(categories: DataFrame, name: str = "personal") -> Vocabulary:
    rows = (categories.filter(F.col("vocabulary") == name)
            .select("ordinal", "category").distinct()
            .orderBy("ordinal").collect())
    if len(rows) <= FALLBACK_POSITION:
        raise ValueError(f"vocabulary {name!r} has no fallback at position {FALLBACK_POSITION}")
    ordinals = [r.ordinal for r in rows]
    if ordinals != list(range(len(rows))):
        raise ValueError(f"vocabulary {name!r} positions are not 0..{len(rows) - 1}")
    return Vocabulary(name, tuple(r.category for r in rows))

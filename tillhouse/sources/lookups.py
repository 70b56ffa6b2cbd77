"""Load the two lookup tables as configuration so that rules can use their values as literals.

These tables are maintained manually and do not grow with data volume, but a row limit is still enforced.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from tillhouse.datasets import ACCEPTED_VALUES, PRODUCT_CATALOG, Dataset
from tillhouse.execution import collect_bounded
from tillhouse.sources.exports import Source

MAX_LOOKUP_ROWS = 100_000


@dataclass(frozen=True)
class CodeLists:
    """Accepted values and their aliases for each coded field."""

    aliases: dict[str, dict[str, list[str]]]

    def accepted(self, field: str) -> list[str]:
        return sorted(self.aliases.get(field, ()))

    def fields_of(self, dataset: Dataset) -> list[str]:
        """Return the dataset's columns that have a code list."""
        return [name for name in dataset.columns if name in self.aliases]


def load_code_lists(source: Source) -> CodeLists:
    """Load the source's ``accepted_values`` table, grouped by field."""
    aliases: dict[str, dict[str, list[str]]] = defaultdict(dict)
    for row in collect_bounded(source.read(ACCEPTED_VALUES), MAX_LOOKUP_ROWS):
        value_aliases = aliases[row.field_name].setdefault(row.accepted_value, [])
        value_aliases.extend(alias for alias in row.aliases or () if alias is not None)
    return CodeLists(dict(aliases))


def load_catalog(source: Source) -> dict[str, str]:
    """Load the product catalog as a subcategory-to-category mapping, sorted by subcategory."""
    rows = collect_bounded(source.read(PRODUCT_CATALOG), MAX_LOOKUP_ROWS)
    return dict(sorted((row.subcategory, row.category) for row in rows))

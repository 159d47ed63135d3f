"""Column selection and renaming rules for a task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ColumnRules:
    """The columns that a load selects, excludes and renames.

    Rules are applied in field order and match source column names exactly. An empty ``select``
    keeps all columns. ``exclude`` also applies to the target. Unknown names in ``exclude`` and
    ``rename`` are ignored, so one set of rules can be reused across tables.
    """

    select: Sequence[str] = ()
    exclude: Sequence[str] = ()
    rename: Mapping[str, str] = field(default_factory=dict)

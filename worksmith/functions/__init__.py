"""Column expressions and schema helpers."""

from worksmith.functions.flags import any_flag, reliable_label
from worksmith.functions.spec import (
    SPEC_TYPES,
    column_spec_schema,
    flag_names,
    project_to_schema,
    release_schema,
    spec_columns,
)

__all__ = [
    "any_flag",
    "reliable_label",
    "SPEC_TYPES",
    "column_spec_schema",
    "flag_names",
    "project_to_schema",
    "release_schema",
    "spec_columns",
]

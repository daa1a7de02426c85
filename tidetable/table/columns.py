"""Schema versioning and column mapping.

Each column has a permanent physical name in the Parquet files that is never reused. Renaming or
dropping a column therefore rewrites no data, and a dropped column's values cannot reappear in a
later column with the same logical name.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import DataType, StructField, StructType

from tidetable.operators.evolution import SchemaError, merge_schemas, merge_types
from tidetable.operators.merge import SYSTEM_COLUMNS


class ColumnAlteration(NamedTuple):
    """A column change: added, dropped, renamed or widened. Inapplicable fields are ``None``."""

    change_kind: str
    old_name: str | None
    old_type: str | None
    new_name: str | None
    new_type: str | None


@dataclass(frozen=True)
class SchemaVersion:
    """The schema in effect from version ``since``, with its logical-to-physical name mapping."""

    since: int
    schema: StructType
    stored_as: Mapping[str, str]

    @property
    def file_schema(self) -> StructType:
        """The schema with physical column names."""
        return StructType(
            [
                StructField(self.stored_as[field.name], field.dataType)
                for field in self.schema
            ]
        )

    def widened(
        self, version: int, incoming: StructType, reserved_names: Collection[str]
    ) -> SchemaVersion:
        """Merge in a batch's schema. New columns get physical names not in ``reserved_names``."""
        schema = merge_schemas(self.schema, incoming)
        stored_as = dict(self.stored_as)
        used_names = {name.lower() for name in reserved_names}
        for name in schema.names[len(self.schema) :]:
            stored_as[name] = name
            while stored_as[name].lower() in used_names:
                stored_as[name] += f"_v{version}"
            used_names.add(stored_as[name].lower())
        return SchemaVersion(version, schema, stored_as)

    def altered(
        self,
        version: int,
        rename: Mapping[str, str],
        widen: Mapping[str, DataType],
        drop: Collection[str],
    ) -> SchemaVersion:
        """Return a schema version with columns renamed, widened and dropped by current name."""
        if unknown_columns := {*rename, *widen, *drop} - set(self.schema.names):
            raise SchemaError(f"no such columns: {sorted(unknown_columns)}")
        schema, stored_as = StructType(), {}
        for field in self.schema:
            if field.name in drop:
                continue
            name = rename.get(field.name, field.name)
            data_type = widen.get(field.name, field.dataType)
            if merge_types(data_type, field.dataType) != data_type:
                raise SchemaError(
                    f"{field.name}: {data_type.simpleString()} could lose values"
                )
            if name.lower() in map(str.lower, [*stored_as, *SYSTEM_COLUMNS]):
                raise SchemaError(f"two columns would be called {name}")
            schema.add(name, data_type)
            stored_as[name] = self.stored_as[field.name]
        return SchemaVersion(version, schema, stored_as)

    def alterations_since(self, earlier: SchemaVersion) -> list[ColumnAlteration]:
        """Diff the schemas by physical name, so a rename isn't reported as a drop and an add."""
        before = earlier._by_stored_name()
        after = self._by_stored_name()
        alterations = []
        for physical_name in before | after:
            old, new = before.get(physical_name, (None, None)), after.get(
                physical_name, (None, None)
            )
            if physical_name in before and physical_name in after:
                change_kinds = [
                    kind
                    for kind, a, b in zip(("renamed", "widened"), old, new)
                    if a != b
                ]
            else:
                change_kinds = ["added" if physical_name in after else "dropped"]
            alterations += (ColumnAlteration(kind, *old, *new) for kind in change_kinds)
        return alterations

    def _by_stored_name(self) -> dict[str, tuple[str, str]]:
        return {
            self.stored_as[f.name]: (f.name, f.dataType.simpleString())
            for f in self.schema
        }

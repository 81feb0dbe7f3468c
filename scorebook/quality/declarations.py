"""Declarations: the columns, types and key that a table must have, kept by name in a JSON file."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from scorebook.errors import DeclarationError

# The type names that a declaration may use.
TYPES = {
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "bigint": LongType(),
}


@dataclass(frozen=True)
class TableContract:
    """A table's type name per column, in order, and its key. No column may hold a null."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]

    def __post_init__(self) -> None:
        for column, type_name in self.columns.items():
            if type_name not in TYPES:
                raise DeclarationError(
                    f"{self.name}.{column} is declared as {type_name!r}; use one of {list(TYPES)}"
                )
        if not self.key or not set(self.key) <= set(self.columns):
            raise DeclarationError(
                f"The key of {self.name} must be some of its columns"
            )

    @property
    def schema(self) -> StructType:
        """The declared columns as a schema to read with."""
        schema = StructType()
        for column, type_name in self.columns.items():
            schema.add(column, TYPES[type_name], nullable=False)
        return schema


def load_contract(name: str, path: str | Path | None = None) -> TableContract:
    """Look `name` up in the JSON file at `path`, by default the one in this package."""
    file = Path(path) if path else resources.files(__package__) / "declarations.json"
    try:
        entry = json.loads(file.read_text(encoding="utf-8")).get(name)
    except (OSError, json.JSONDecodeError) as error:
        raise DeclarationError(
            f"Cannot read the declarations in {file}: {error}"
        ) from error
    if entry is None:
        raise DeclarationError(f"{name!r} is not declared in {file}")
    return TableContract(name, entry.get("columns", {}), tuple(entry.get("key", ())))

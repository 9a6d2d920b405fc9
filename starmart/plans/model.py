"""Declarative description of a star schema: tables, columns, keys and links.

The model is written once and drives table creation, type conformance, load
order, teardown order and the key checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class ColumnSpec:
    """One column: its Spark SQL type and, for text, the declared maximum length."""

    name: str
    type: str
    max_length: int | None = None

    @property
    def ddl_type(self) -> str:
        return f"VARCHAR({self.max_length})" if self.max_length else self.type.upper()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table; the first column is its primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    replicated: bool = False

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c.name, _parse_datatype_string(c.type), True) for c in self.columns]
        )

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.ddl_type}" for c in self.columns)


@dataclass(frozen=True)
class StarModel:
    """Tables of one star, in an order where every parent precedes its children."""

    tables: tuple[TableSpec, ...]
    name: str = "star"

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.tables]

    def load_order(self) -> list[str]:
        """Parents before children (a topological order of the foreign keys)."""
        done: list[str] = []
        pending = list(self.tables)
        while pending:
            progressed = False
            for t in list(pending):
                parents = {fk.parent for fk in t.foreign_keys if fk.parent != t.name}
                if parents <= set(done):
                    done.append(t.name)
                    pending.remove(t)
                    progressed = True
            if not progressed:
                raise ValueError("foreign keys form a cycle")
        return done

    def drop_order(self) -> list[str]:
        """Children before parents.

        A table goes once no remaining table references it; among those, tables
        that themselves reference others go first, then declaration order.
        """
        done: list[str] = []
        pending = list(self.tables)
        while pending:
            free = [
                t for t in pending
                if not any(fk.parent == t.name for o in pending if o is not t for fk in o.foreign_keys)
            ]
            if not free:
                raise ValueError("foreign keys form a cycle")
            pick = max(free, key=lambda t: (len(t.foreign_keys), -pending.index(t)))
            done.append(pick.name)
            pending.remove(pick)
        return done

    def children_of(self, name: str) -> list[str]:
        return [t.name for t in self.tables if any(fk.parent == name for fk in t.foreign_keys)]

    def foreign_keys(self) -> list[tuple[str, ForeignKey]]:
        return [(t.name, fk) for t in self.tables for fk in t.foreign_keys]

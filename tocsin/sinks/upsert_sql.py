"""Dialect-specific SQL for merging a staging table into a target table."""

from __future__ import annotations

import re
from collections.abc import Sequence

from tocsin.sinks.keyed import DELETED, PrimaryKey


class Dialect:
    """Standard SQL. In every statement, `s` is the staging table and `t` the target."""

    # Whether the upsert tolerates duplicate rows in the staging table.
    takes_repeats = False

    def quote(self, name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    def unique_index(self, table: str, key_cols: Sequence[str]) -> str:
        index = re.sub(r"\W", "_", table) + "_key"
        return f"CREATE UNIQUE INDEX {self.quote(index)} ON {table} ({self._each('{0}', key_cols)})"

    def upsert(
        self,
        table: str,
        staging: str,
        cols: Sequence[str],
        key_cols: Sequence[str],
        pk: PrimaryKey,
    ) -> str:
        """Build SQL to upsert `cols`, matching on `key_cols` and using the version rule of `pk`."""
        return (
            f"MERGE INTO {table} t USING {staging} s"
            f" ON {self._each('t.{0} = s.{0}', key_cols, ' AND ')}"
            f" WHEN MATCHED AND {self._wins('s', pk)}"
            f" THEN UPDATE SET {self._each('{0} = s.{0}', _columns_to_update(cols, key_cols))}"
            f" WHEN NOT MATCHED THEN INSERT ({self._each('{0}', cols)})"
            f" VALUES ({self._each('s.{0}', cols)})"
        )

    def removal(
        self, table: str, staging: str, key_cols: Sequence[str], pk: PrimaryKey
    ) -> str:
        """Build the post-upsert DELETE for staged tombstones that pass the version check."""
        predicate = self._removed(key_cols, pk)
        return f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {predicate})"

    def _removed(self, key_cols: Sequence[str], pk: PrimaryKey) -> str:
        join_condition = self._each("t.{0} = s.{0}", key_cols, " AND ")
        return f"{join_condition} AND s.{self.quote(DELETED)} = 1 AND {self._wins('s', pk)}"

    def _each(self, template: str, cols: Sequence[str], separator: str = ", ") -> str:
        return separator.join(template.format(self.quote(name)) for name in cols)

    def _wins(self, source_alias: str, pk: PrimaryKey) -> str:
        """Build the condition under which the incoming row replaces the existing row."""
        operator = "<" if pk.keep_oldest else ">"
        condition = "1 = 1"
        for name in map(self.quote, reversed(pk.version)):
            new, old = f"{source_alias}.{name}", f"t.{name}"
            supersedes = (
                f"{new} {operator} {old} OR {old} IS NULL AND {new} IS NOT NULL"
            )
            equal = f"{new} = {old} OR {old} IS NULL AND {new} IS NULL"
            condition = f"({supersedes} OR ({equal}) AND {condition})"
        return condition


class PostgreSql(Dialect):
    """PostgreSQL dialect, which upserts with INSERT ... ON CONFLICT."""

    takes_repeats = True

    def upsert(
        self,
        table: str,
        staging: str,
        cols: Sequence[str],
        key_cols: Sequence[str],
        pk: PrimaryKey,
    ) -> str:
        return (
            f"INSERT INTO {table} AS t ({self._each('{0}', cols)})"
            f" SELECT DISTINCT {self._each('{0}', cols)} FROM {staging}"
            f" ON CONFLICT ({self._each('{0}', key_cols)})"
            f" DO UPDATE SET {self._each('{0} = excluded.{0}', _columns_to_update(cols, key_cols))}"
            f" WHERE {self._wins('excluded', pk)}"
        )


class MySql(Dialect):
    """INSERT ... ON DUPLICATE KEY UPDATE, which MariaDB understands too."""

    takes_repeats = True

    def quote(self, name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    def upsert(
        self,
        table: str,
        staging: str,
        cols: Sequence[str],
        key_cols: Sequence[str],
        pk: PrimaryKey,
    ) -> str:
        # ON DUPLICATE KEY UPDATE has no WHERE clause, so apply the version check in a join first.
        return (
            f"INSERT INTO {table} ({self._each('{0}', cols)}) SELECT * FROM ("
            f"SELECT {self._each('s.{0}', cols)} FROM {staging} s"
            f" LEFT JOIN {table} t ON {self._each('t.{0} = s.{0}', key_cols, ' AND ')}"
            f" WHERE {self._wins('s', pk)}) AS winner"
            f" ON DUPLICATE KEY UPDATE {self._each('{0} = winner.{0}', _columns_to_update(cols, key_cols))}"
        )

    def removal(
        self, table: str, staging: str, key_cols: Sequence[str], pk: PrimaryKey
    ) -> str:
        return (
            f"DELETE t FROM {table} t JOIN {staging} s ON {self._removed(key_cols, pk)}"
        )


def _columns_to_update(cols: Sequence[str], key_cols: Sequence[str]) -> Sequence[str]:
    return [name for name in cols if name not in key_cols] or key_cols


def dialect_for(url: str) -> Dialect:
    """Return the SQL dialect for a JDBC URL."""
    vendor = url.split(":")[1].lower()
    return {"mysql": MySql, "mariadb": MySql, "postgresql": PostgreSql}.get(
        vendor, Dialect
    )()

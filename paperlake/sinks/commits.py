"""Commit metadata stored in a keyed table's transaction log."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Increment:
    """Idempotency key for a numbered write, such as a micro-batch. A table applies each once."""

    writer: str
    number: int

    @property
    def name(self) -> str:
        """Name for the increment's other outputs, stable across replays."""
        return f"{self.writer}-{self.number}"


@dataclass(frozen=True)
class Commit:
    """A transaction log entry: the table's schema, data directories and operation metadata."""

    columns: dict[str, str]
    keys: list[str]
    null_keys: bool

    snapshot: str = ""
    buckets: int = 0
    change_sets: list[str] = field(default_factory=list)
    table_rows: int = 0
    changed_rows: int = 0

    commit_no: int = -1
    operation: str = ""
    committed_at: str = ""
    metrics: dict[str, int] = field(default_factory=dict)
    increments: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def same_key(self) -> str:
        """The SQL join condition that matches `source` and `target` on the key columns."""
        operator = "<=>" if self.null_keys else "="
        return " AND ".join(
            f"source.{key} {operator} target.{key}" for key in self.keys
        )

    def includes(self, increment: Increment) -> bool:
        """Return whether the increment was applied by this commit or an earlier one."""
        last_applied = self.increments.get(increment.writer)
        return last_applied is not None and last_applied >= increment.number

"""Deterministic keys derived from a row's own values, with no join or shuffle required."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_id(date_col: str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def month_index(date_col: str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def fingerprint(columns: Iterable[str]) -> Column:
    """Hash the column values into a 32-byte digest that replaces them in shuffles and state.

    The separator and null marker are bytes that never occur in UTF-8, so two rows have the same
    SHA-256 input only if all their values are equal. Column names do not affect the hash.
    """
    value_exprs = ", ".join(f"string({name})" for name in columns)
    return F.expr(
        f"unhex(sha2(array_join(array({value_exprs}), string(X'FF'), string(X'FE')), 256))"
    )


def surrogate_key(columns: Iterable[str]) -> Column:
    """Hash the column values into a 16-byte key that is stable across loads.

    This is several times cheaper than :func:`fingerprint`. Accidental collisions are extremely
    unlikely, but the hash is not resistant to deliberate ones.
    """
    # xxhash64 skips nulls, so each value is followed by an IS NULL flag.
    value_exprs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    hash_exprs = ", ".join(
        f"lpad(hex(xxhash64({seed}, {value_exprs})), 16, '0')" for seed in (1, 2)
    )
    return F.expr(f"unhex(concat({hash_exprs}))")


def min_struct(columns: Iterable[str]) -> Column:
    """Aggregate to the group's first row in ascending order of ``columns``, nulls last.

    The result is a struct with a field per column. Partial aggregation runs before the shuffle,
    so a hot key contributes only one row per task.
    """
    fields = ", ".join(
        f"`{name}` IS NULL AS `{name}_is_null`, `{name}`" for name in columns
    )
    return F.expr(f"min(struct({fields}))")

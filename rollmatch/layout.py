"""Schema definition for a register: column order, types, widths and cleaning options."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A register's schema: integer columns, starting with the key ``rec_no``, then text columns.

    ``widths`` gives each text column's maximum length in characters, or ``None`` for no limit.
    Cleaning converts blanks to null in the ``nullified`` columns and drops the ``raw_only`` ones.
    """

    integers: Mapping[str, str]
    widths: Mapping[str, int | None]
    nullified: tuple[str, ...] = ()
    raw_only: tuple[str, ...] = ()
    cleaned_to_text: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.integers, *self.widths]

    @property
    def clean_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.raw_only]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {self.integers.get(name, 'string')}" for name in self.columns
        )

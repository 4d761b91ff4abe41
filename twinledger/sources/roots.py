"""Output root folders of the two systems, and the path mapping that matches their files."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, when

from twinledger.functions.sides import NEW, is_side

# Where file_name alone must be unique, duplicates are qualified as NAME@/relative/folder/, which no real file is named.
LOCATION_SEPARATOR = "@"

# SQL for ``file_name`` without the folder suffix that `qualified_file_name` may have added.
BARE_NAME_SQL = f"if(endswith(file_name, '/'), substring_index(file_name, '{LOCATION_SEPARATOR}/', 1), file_name)"


@dataclass(frozen=True)
class Roots:
    """Output root folders of the two systems. Only the new system has a subfolder per region."""

    outbound: str = "/data/outbound"
    baseline: str = "/data/baseline"
    regions: tuple[str, ...] = ("AsiaPacific", "Europe")

    def baseline_path(self, path: Column | str) -> Column:
        """Map the path of a file in the new system to its counterpart in the old system."""
        regional_root = f"{re.escape(self.outbound.rstrip('/'))}/+{self._region}"
        return regexp_replace(
            path, regional_root, re.sub(r"[\\$]", r"\\\g<0>", self.baseline.rstrip("/"))
        )

    def place(self) -> Column:
        """Return ``folder`` relative to its root and region, which is the same for both copies of a file."""
        outbound, baseline = (
            re.escape(root.rstrip("/")) for root in (self.outbound, self.baseline)
        )
        new_folder, old_folder = (
            regexp_replace("folder", rf"\A{root}(?=/)", "")
            for root in (f"{outbound}(/+{self._region})?", baseline)
        )
        return regexp_replace(
            concat(
                lit("/"), when(is_side(NEW), new_folder).otherwise(old_folder), lit("/")
            ),
            "/+",
            "/",
        )

    @property
    def _region(self) -> str:
        return f"(?:{'|'.join(map(re.escape, self.regions))})"


DEFAULT_ROOTS = Roots()


def qualified_file_name(location_col: str) -> Column:
    """Append a location column to ``file_name`` to disambiguate files with the same name."""
    return concat("file_name", lit(LOCATION_SEPARATOR), location_col)

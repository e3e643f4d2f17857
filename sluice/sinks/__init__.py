"""Writers: Parquet table replacement, versions of table groups, bulk CSV export and an all-or-nothing JDBC table swap."""

from sluice.sinks.parquet import replace_parquet
from sluice.sinks.versions import current_version, expired_versions, new_version

__all__ = ["replace_parquet", "current_version", "expired_versions", "new_version"]

"""Table sources: Parquet roots and JDBC databases, read with declared schemas."""

from lapsekit.sources.tables import ParquetSource, TableSource
from lapsekit.sources.jdbc import JdbcSource, RangeSplit

__all__ = ["ParquetSource", "TableSource", "JdbcSource", "RangeSplit"]

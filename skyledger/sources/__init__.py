"""Source readers, declared schemas, date normalisation and CSV export."""

from skyledger.sources.catalog import Sources, read_declared, source_path
from skyledger.sources.schemas import SOURCE_SCHEMAS

__all__ = ["Sources", "read_declared", "source_path", "SOURCE_SCHEMAS"]

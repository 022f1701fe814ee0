"""Column layouts of the firewall log tables.

Three layouts meet in this library:

* the loader layout, 26 columns, as exported by the firewall and stored by the
  CSV loader;
* the documented layout, 11 columns, as exported by the second session tool;
* the canonical layout, which every analysis operator takes as input and which
  :func:`trafficlens.operators.normalize.normalize_logs` builds from either.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Loader layout: column names and types in stored order.
LOADER_COLUMNS: list[tuple[str, str]] = [
    ("date", "string"),
    ("time", "string"),
    ("eventtime", "string"),
    ("logid", "string"),
    ("srcip", "string"),
    ("srcname", "string"),
    ("srcport", "bigint"),
    ("dstip", "string"),
    ("dstport", "bigint"),
    ("proto", "bigint"),
    ("action", "string"),
    ("policyname", "string"),
    ("service", "string"),
    ("transport", "string"),
    ("appid", "string"),
    ("app", "string"),
    ("appcat", "string"),
    ("apprisk", "string"),
    ("duration", "bigint"),
    ("sentbyte", "bigint"),
    ("rcvdbyte", "bigint"),
    ("sentpkt", "bigint"),
    ("rcvdpkt", "bigint"),
    ("shapersentname", "string"),
    ("osname", "string"),
    ("mastersrcmac", "string"),
]

LOADER_NAMES = [name for name, _ in LOADER_COLUMNS]
LOADER_INTEGER_NAMES = [name for name, kind in LOADER_COLUMNS if kind == "bigint"]

# Documented layout: the 11 columns of the session export.
DOCUMENTED_COLUMNS: list[tuple[str, str]] = [
    ("date", "string"),
    ("srcname", "string"),
    ("app", "string"),
    ("duration", "bigint"),
    ("bytes_sent", "bigint"),
    ("bytes_received", "bigint"),
    ("category", "string"),
    ("srcip", "string"),
    ("dstip", "string"),
    ("mastersrcmac", "string"),
    ("apprisk", "string"),
]

DOCUMENTED_NAMES = [name for name, _ in DOCUMENTED_COLUMNS]

# Canonical layout produced by normalize_logs.
CANONICAL_COLUMNS: list[tuple[str, str]] = [
    ("ts", "timestamp_ntz"),
    ("log_date", "date"),
    ("srcname", "string"),
    ("app", "string"),
    ("category", "string"),
    ("apprisk", "string"),
    ("duration_ms", "bigint"),
    ("bytes_sent", "bigint"),
    ("bytes_received", "bigint"),
    ("srcip", "string"),
    ("dstip", "string"),
    ("mastersrcmac", "string"),
    ("srcport", "bigint"),
    ("dstport", "bigint"),
    ("proto", "bigint"),
    ("sentpkt", "bigint"),
    ("rcvdpkt", "bigint"),
    ("eventtime", "string"),
    ("logid", "string"),
    ("action", "string"),
    ("policyname", "string"),
    ("service", "string"),
    ("transport", "string"),
    ("appid", "string"),
    ("shapersentname", "string"),
    ("osname", "string"),
    ("source", "string"),
]

CANONICAL_NAMES = [name for name, _ in CANONICAL_COLUMNS]

_SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType for a list of (name, type name) pairs."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in columns])


def ddl_of(columns: list[tuple[str, str]]) -> str:
    """DDL text for a list of (name, type name) pairs."""
    return ", ".join(f"`{n}` {k}" for n, k in columns)


LOADER_SCHEMA = struct_of(LOADER_COLUMNS)
DOCUMENTED_SCHEMA = struct_of(DOCUMENTED_COLUMNS)
CANONICAL_SCHEMA = struct_of(CANONICAL_COLUMNS)

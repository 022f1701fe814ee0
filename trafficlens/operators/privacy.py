"""Log copies for outsiders: people, devices and addresses behind keyed pseudonyms.

A pseudonym is a keyed digest (HMAC-SHA-256), computed by Spark's own functions.
Without the key, trying all possible names or addresses finds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Which columns hold which kind of name. Columns of one kind share their pseudonyms.
NAMED_COLUMNS = {"srcname": "user", "srcip": "address", "dstip": "address", "mastersrcmac": "device"}
SHARED_COLUMNS = ["ts", "srcname", "app", "duration_ms", "bytes_sent", "bytes_received", "category", "srcip", "dstip", "mastersrcmac", "apprisk"]
BLOCK_BYTES = 64


def keyed_digest(text: Column, key: str) -> Column:
    """HMAC-SHA-256 of the text in hexadecimal; NULL stays NULL."""
    padded = key.encode()
    if len(padded) > BLOCK_BYTES:
        raise ValueError(f"the key may have at most {BLOCK_BYTES} bytes")
    padded = padded.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def _pseudonym(column: str, key: str) -> Column:
    return keyed_digest(F.concat(F.lit(f"{NAMED_COLUMNS[column]}:"), F.upper(column)), key)


def pseudonymize_logs(logs: DataFrame, key: str) -> DataFrame:
    """The rows with pseudonyms for names, addresses and devices; values that differ in letter case share one."""
    return logs.select(*[_pseudonym(c, key).alias(c) if c in NAMED_COLUMNS else F.col(c) for c in SHARED_COLUMNS])


def pseudonym_owners(logs: DataFrame, key: str) -> DataFrame:
    """Rows (kind, pseudonym, value): the way back, for the owner only. The logs are read once."""
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), F.upper(c).alias("value"), F.lit(c).alias("column")) for c, kind in NAMED_COLUMNS.items()])
    values = logs.select(F.inline(found)).where("value IS NOT NULL").select("kind", "value").distinct()
    return values.select("kind", keyed_digest(F.concat("kind", F.lit(":"), "value"), key).alias("pseudonym"), "value")

"""External keys: the business keys that the CRM uses to match existing records on upsert.

Key formats must match the records already in the CRM, despite their known flaws. Address parts are
concatenated without separators, so ('AB', 'C') and ('A', 'BC') produce the same key.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions import ColumnOrName
from loadbay.functions.text import to_text

# Key prefixes for distributor ship-to addresses, distributor mail-to addresses and job addresses.
SHIP_TO_PREFIX = "D-"
MAIL_TO_PREFIX = "DCW_M_"
JOB_PREFIX = "J-"

# Business IDs are truncated to this many characters when used in a foreign key.
LINKED_ID_WIDTH = 30


def concat_key(*parts: ColumnOrName, separator: str = "", prefix: str = "") -> Column:
    """Concatenate the prefix and parts into a key. Return null if any part is null."""
    columns = [F.lit(prefix), to_text(parts[0])]
    for part in parts[1:]:
        columns += [F.lit(separator), to_text(part)]
    return F.concat(*columns)


def ship_address_key(
    first_line: ColumnOrName,
    optional_parts: Sequence[ColumnOrName],
    channel_id: ColumnOrName,
) -> Column:
    """Build a distributor's ship-to address key, or null if the first line or channel ID is null."""
    optional_text = F.concat_ws("", *optional_parts)
    return F.concat(F.lit(SHIP_TO_PREFIX), first_line, optional_text, channel_id)


def job_address_key(parts: Sequence[ColumnOrName]) -> Column:
    """Build a job address key from its trimmed parts. Return null if any part is null."""
    return F.concat(F.lit(JOB_PREFIX), *(F.trim(part) for part in parts))

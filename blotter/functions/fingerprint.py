"""128-bit row fingerprints, so that comparing rows shuffles 16 bytes instead of 28 columns.

The probability of any collision among a trillion distinct rows is below 1e-12.
The hash is not cryptographic: it protects against accidental collisions, not crafted ones.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from blotter.schema import LONG, SOURCE_COLUMNS, make_schema

FINGERPRINT_SCHEMA = make_schema(fingerprint_a=LONG, fingerprint_b=LONG)
FINGERPRINT_COLUMNS = tuple(FINGERPRINT_SCHEMA.names)


def null_mask_sql(expressions: Iterable[str]) -> str:
    """Build SQL for a bitmask with bit ``i`` set if expression ``i`` is null (63 at most)."""
    return " | ".join(
        f"if({sql} IS NULL, {1 << bit}L, 0L)" for bit, sql in enumerate(expressions)
    )


def fingerprint_hashes() -> list[Column]:
    """Return two differently seeded hashes of the source columns, named by `FINGERPRINT_COLUMNS`.

    ``xxhash64`` skips nulls, so the null bitmask is hashed too; otherwise moving a value to an
    adjacent null column would not change the hash.
    """
    hash_inputs = ", ".join([null_mask_sql(SOURCE_COLUMNS), *SOURCE_COLUMNS])
    return [
        expr(f"xxhash64({seed}, {hash_inputs})").alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]

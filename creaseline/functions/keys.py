"""Surrogate keys, bitmap key encoding and row hashes."""

from collections.abc import Iterable, Sequence

from creaseline.functions.expressions import quote_identifier

# The null placeholder and separator define the surrogate key format. Keys already stored in
# existing warehouses depend on both.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def concat_key_parts(*parts: str) -> str:
    """Concatenate key parts into the string that a surrogate key hashes.

    Joining on this string is equivalent to joining on the surrogate key and saves an MD5 per row.
    """
    part_exprs = ", ".join(
        f"coalesce(CAST({part} AS STRING), '{NULL_PLACEHOLDER}')" for part in parts
    )
    return f"concat_ws('{SEPARATOR}', {part_exprs})"


def surrogate_key(*parts: str) -> str:
    """Return the hex MD5 of the parts concatenated in order. The result is never null.

    Parts are not escaped, so ``('a-b', 'c')`` and ``('a', 'b-c')`` collide.
    """
    return f"md5({concat_key_parts(*parts)})"


def row_digest(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash of the columns, for comparing wide rows without shuffling them.

    ``xxhash64`` skips nulls, so the null mask is hashed as well.
    """
    quoted_cols = list(map(quote_identifier, columns))
    return f"xxhash64({', '.join(quoted_cols)}, array({', '.join(f'{column} IS NULL' for column in quoted_cols)}))"


def bitmap_bucket(key_cols: Sequence[str]) -> dict[str, str]:
    """Return the named expressions that identify a key's bitmap bucket, which has 64 bit positions.

    The last two key columns must be integers, such as over and ball, and a bucket covers an 8x8 block of their
    values. The bucket and :func:`bitmap_bit` uniquely identify a key, even one with null or negative values.
    """
    parts = [
        *map(quote_identifier, key_cols[:-2]),
        *(f"shiftright({quote_identifier(column)}, 3)" for column in key_cols[-2:]),
    ]
    return {f"_word_{index}": part for index, part in enumerate(parts)}


def bitmap_bit(key_cols: Sequence[str]) -> str:
    """Return the single-bit mask for a key within its :func:`bitmap_bucket`."""
    high_bits, low_bits = (
        f"(nvl({quote_identifier(column)}, 0) & 7)" for column in key_cols[-2:]
    )
    return f"shiftleft(1L, int({high_bits} * 8 + {low_bits}))"

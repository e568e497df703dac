"""Identifiers derived by hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, unix_millis

from viewtide.functions.columns import ColumnOrName


def user_token(user_id: ColumnOrName, salt: str) -> Column:
    """Pseudonymize a user ID as the hex SHA-256 of the salt followed by the ID. Nulls are preserved."""
    if not salt:
        raise ValueError(
            "A salt is required: without one, a token can be reversed by hashing known names"
        )
    return sha2(concat(lit(salt), user_id), 256)


def anomaly_id(content_id: ColumnOrName, window_end: ColumnOrName) -> Column:
    """Derive a deterministic ID from the content and window, so a replayed alert is logged only once."""
    return sha2(
        concat(content_id, lit(":"), unix_millis(window_end).cast("string")), 256
    )

"""Column encryption with Fernet tokens, as DataFrame operators.

``encrypt_columns`` replaces string columns by randomised, authenticated
tokens; ``decrypt_columns`` verifies and restores them, failing the job on
any token that does not verify; ``reencrypt_columns`` rotates tokens from one
key to another without the plaintext ever leaving the expression.

Keys are passed as one-row DataFrames (for example the current row of a key
table); the key is read by a scalar subquery at execution time, so it is
neither in the plan text nor in the output.  Everything runs as JVM
built-ins inside the projection: no Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.functions import fernet
from nestflow.operators.nested import q


def current_key(keys: DataFrame) -> DataFrame:
    """The key row still in use (``retired_at`` is NULL)."""
    return keys.where(F.col("retired_at").isNull()).select("key")


def key_by_id(keys: DataFrame, key_id: int) -> DataFrame:
    return keys.where(F.col("key_id") == F.lit(key_id)).select("key")


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: DataFrame) -> DataFrame:
    """Replace each string column by its Fernet token under ``key``; NULL stays NULL.

    Equal plaintexts get different tokens (random IV per row and column).
    """
    k = fernet.KeyColumns.from_keys(key)
    bodies = {c: f"__body_{i}" for i, c in enumerate(columns)}
    staged = df.select("*", *[fernet.sealed_body(F.col(q(c)), k).alias(b) for c, b in bodies.items()])
    out = [fernet.seal(F.col(bodies[c]), k).alias(c) if c in bodies else F.col(q(c)) for c in df.columns]
    return staged.select(out)


def decrypt_columns(df: DataFrame, columns: Sequence[str], key: DataFrame) -> DataFrame:
    """Replace each token column by its verified plaintext; NULL stays NULL.

    A token that fails verification (wrong key, changed byte, truncated, not
    base64, bad padding) raises an error and fails the job.
    """
    k = fernet.KeyColumns.from_keys(key)
    raws = {c: f"__raw_{i}" for i, c in enumerate(columns)}
    staged = df.select("*", *[fernet.token_bytes(F.col(q(c))).alias(r) for c, r in raws.items()])
    return staged.select([fernet.decrypt(F.col(q(c)), F.col(raws[c]), k, c).alias(c) if c in raws else F.col(q(c))
                          for c in df.columns])


def reencrypt_columns(df: DataFrame, columns: Sequence[str], old_key: DataFrame,
                      new_key: DataFrame) -> DataFrame:
    """Rotate tokens from ``old_key`` to ``new_key``; failing tokens fail the job."""
    return encrypt_columns(decrypt_columns(df, columns, old_key), columns, new_key)

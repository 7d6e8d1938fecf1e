"""Fernet tokens built from Spark built-in expressions.

Token layout (the public Fernet specification)::

    base64url( 0x80 | 8-byte big-endian seconds | 16-byte IV
               | AES-128-CBC/PKCS7 ciphertext | HMAC-SHA256 of all preceding bytes )

The 32-byte key (URL-safe base64) signs with its first 16 bytes and encrypts
with its last 16.  HMAC (RFC 2104) is ``H(k^opad | H(k^ipad | message))``
with the signing key zero-padded to the 64-byte SHA-256 block.

Key material enters the plan only through scalar subqueries over a one-row
key DataFrame (see ``KeyColumns``), so it is neither a literal in the plan
text nor constant-folded into a single token for every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes
_SIGN_LEN = 16


def _urlsafe_b64decode(text: Column) -> Column:
    standard = F.replace(F.replace(text, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/"))
    return F.try_to_binary(standard, F.lit("base64"))


def _urlsafe_b64encode(data: Column) -> Column:
    # Spark may wrap base64 output every 76 characters.
    text = F.replace(F.base64(data), F.lit("\r\n"), F.lit(""))
    return F.replace(F.replace(text, F.lit("+"), F.lit("-")), F.lit("/"), F.lit("_"))


def _xor_bytes(data: Column, byte: int, length: int) -> Column:
    """XOR every byte of a binary value of ``length`` bytes with ``byte``, 4 bytes at a time."""
    mask = int.from_bytes(bytes([byte]) * 4, "big")
    words = []
    for i in range(0, length, 4):
        word = F.conv(F.hex(F.substring(data, i + 1, 4)), 16, 10).cast("bigint")
        words.append(F.lpad(F.hex(word.bitwiseXOR(F.lit(mask))), 8, "0"))
    return F.unhex(F.concat(*words))


def key_material(keys: DataFrame, key_column: str = "key") -> DataFrame:
    """Derive ``ipad``, ``opad`` and ``enc_key`` columns from a column of Fernet keys."""
    raw = _urlsafe_b64decode(F.col(key_column))
    sign = F.substring(raw, 1, _SIGN_LEN)
    enc = F.substring(raw, _SIGN_LEN + 1, 16)
    fill_i = F.unhex(F.lit("36" * (_BLOCK - _SIGN_LEN)))
    fill_o = F.unhex(F.lit("5c" * (_BLOCK - _SIGN_LEN)))
    return keys.select(
        F.when(F.length(raw) == 32, F.concat(_xor_bytes(sign, 0x36, _SIGN_LEN), fill_i)).alias("ipad"),
        F.when(F.length(raw) == 32, F.concat(_xor_bytes(sign, 0x5C, _SIGN_LEN), fill_o)).alias("opad"),
        F.when(F.length(raw) == 32, enc).alias("enc_key"),
    )


@dataclass(frozen=True)
class KeyColumns:
    """The three key-derived values as scalar-subquery columns."""

    ipad: Column
    opad: Column
    enc_key: Column

    @classmethod
    def from_keys(cls, one_key: DataFrame, key_column: str = "key") -> "KeyColumns":
        """``one_key`` must hold exactly one row; its key is read at execution time."""
        m = key_material(one_key, key_column)
        return cls(m.select("ipad").scalar(), m.select("opad").scalar(), m.select("enc_key").scalar())


def hmac_sha256(message: Column, k: KeyColumns) -> Column:
    inner = F.unhex(F.sha2(F.concat(k.ipad, message), 256))
    return F.unhex(F.sha2(F.concat(k.opad, inner), 256))


def sealed_body(text: Column, k: KeyColumns, at_seconds: Column | None = None) -> Column:
    """Version byte, time stamp, random IV and ciphertext of the UTF-8 bytes of ``text``.

    The AES call draws a random IV each time it is evaluated, yet Catalyst
    treats it as deterministic and may inline it into several expressions.
    The guard ``rand() >= 0`` (always true) marks the expression
    non-deterministic, so once it is projected into a column it is evaluated
    exactly once per row and can be both signed and emitted.
    """
    secs = at_seconds if at_seconds is not None else F.unix_seconds(F.current_timestamp())
    stamp = F.unhex(F.lpad(F.hex(secs.cast("bigint")), 16, "0"))
    body = F.concat(F.unhex(F.lit("80")), stamp,
                    F.aes_encrypt(F.encode(text, "UTF-8"), k.enc_key, F.lit("CBC"), F.lit("PKCS")))
    return F.when(text.isNotNull() & (F.rand() >= 0), body)


def seal(body: Column, k: KeyColumns) -> Column:
    """Token text of a projected body: body plus its HMAC, URL-safe base64."""
    return _urlsafe_b64encode(F.concat(body, hmac_sha256(body, k)))


def token_bytes(token: Column) -> Column:
    """The bytes of a token, NULL if it is not base64; project them into a column before ``decrypt``,
    which reads them many times."""
    return _urlsafe_b64decode(token)


def _verified_text(raw: Column, k: KeyColumns) -> Column:
    """The decrypted UTF-8 text of a token's bytes, NULL unless version, length and MAC verify
    and the padding is valid."""
    n = F.length(raw)
    shape_ok = (raw.isNotNull() & (n >= 73) & (((n - 57) % 16) == 0)
                & (F.substring(raw, 1, 1) == F.unhex(F.lit("80"))))
    head = F.substring(raw, F.lit(1), n - 32)
    mac = F.substring(raw, n - 31, F.lit(32))
    iv_ct = F.substring(raw, F.lit(10), n - 9 - 32)
    plain = F.try_aes_decrypt(iv_ct, k.enc_key, F.lit("CBC"), F.lit("PKCS"))
    return F.when(shape_ok & (hmac_sha256(head, k) == mac), F.decode(plain, "UTF-8"))


def decrypt(token: Column, raw: Column, k: KeyColumns, column_name: str = "token") -> Column:
    """Plaintext of a verified token with the bytes ``raw``; NULL stays NULL; any token that fails
    verification raises an error, which fails the job."""
    failed = F.raise_error(F.lit(f"invalid token in column {column_name}"))
    return F.when(token.isNotNull(), F.coalesce(_verified_text(raw, k), failed))

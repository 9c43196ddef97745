"""Patient ID normalization and pseudonymization."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, unhex, when

from wardline.functions.text import strip
from wardline.schemas import PLACEHOLDER_PATIENT_IDS

# HMAC inner and outer padding bytes (ipad and opad).
_HMAC_PADS = (0x36, 0x5C)


def normalize_patient_id(patient_id: Column) -> Column:
    """Trim whitespace from a patient ID, returning null for empty or placeholder IDs."""
    stripped = strip(patient_id)
    return when(~stripped.isin("", *PLACEHOLDER_PATIENT_IDS), stripped)


def hmac_pseudonym(text: Column, secret: str) -> Column:
    """Return the lowercase hex HMAC-SHA-256 of ``text`` keyed with ``secret``, or null for null input."""
    inner_key, outer_key = map(lit, derive_hmac_keys(secret))
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, text.cast("binary")), 256))), 256
    )


def derive_hmac_keys(secret: str) -> list[bytes]:
    """Derive the inner and outer padded keys for HMAC-SHA-256."""
    key, block_size = secret.encode(), hashlib.sha256().block_size
    key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    return [bytes(byte ^ pad for byte in key) for pad in _HMAC_PADS]
